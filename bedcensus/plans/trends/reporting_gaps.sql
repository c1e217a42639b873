WITH reports AS (
    SELECT hospital_pk, collection_week AS reported_week,
           lead(collection_week) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS resumed_week
    FROM hospital_beds
)
SELECT hospital_pk, min(missed) AS gap_start, max(missed) AS gap_end, count(*) AS weeks_missed, resumed_week
FROM reports, (SELECT DISTINCT collection_week AS missed FROM hospital_beds)
WHERE missed > reported_week AND (missed < resumed_week OR resumed_week IS NULL)
GROUP BY hospital_pk, reported_week, resumed_week
