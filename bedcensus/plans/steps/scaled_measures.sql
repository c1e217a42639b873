SELECT hospital_pk, collection_week, CASE WHEN covid_used >= 0 THEN 1.5 * sqrt(covid_used) END AS covid_size,
       beds_in_use ** 3 AS utilization_size
FROM $hospital_weeks
