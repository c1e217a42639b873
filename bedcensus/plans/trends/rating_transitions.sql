WITH rated AS (FROM hospital_quality WHERE quality_rating IS NOT NULL),
moves AS (
    SELECT later.record_date, earlier.quality_rating AS from_rating, later.quality_rating AS to_rating,
           count(*) AS hospital_count
    FROM rated later
    ASOF LEFT JOIN rated earlier ON later.hospital_pk = earlier.hospital_pk AND later.record_date > earlier.record_date
    GROUP BY ALL
)
SELECT *, hospital_count / sum(hospital_count) OVER (PARTITION BY record_date, from_rating) AS share FROM moves
