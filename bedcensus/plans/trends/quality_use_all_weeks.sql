SELECT collection_week, quality_rating, count(*) AS hospital_count, count(beds_in_use) AS with_ratio,
       avg(beds_in_use) AS mean_use, median(beds_in_use) AS median_use
FROM $rated_hospital_weeks
WHERE adult_beds > 0 AND quality_rating IS NOT NULL
GROUP BY ALL
