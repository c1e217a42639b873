SELECT collection_week, (sum(adult_used) + sum(ped_used))::DOUBLE AS beds_used, sum(covid_used)::DOUBLE AS covid_beds_used
FROM $known_hospital_weeks
GROUP BY ALL
ORDER BY collection_week
