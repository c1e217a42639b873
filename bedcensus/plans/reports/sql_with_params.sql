SELECT state, quality_rating, count(*) AS hospital_count, sum(covid_used)::DOUBLE AS covid_cases
FROM $rated_hospital_weeks
WHERE collection_week = DATE '2022-10-07'
GROUP BY ALL
