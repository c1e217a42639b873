SELECT collection_week,
       round(sum(adult_beds))::BIGINT AS adult_beds_available,
       round(sum(ped_beds))::BIGINT AS pediatric_beds_available,
       round(sum(adult_used))::BIGINT AS adult_beds_used,
       round(sum(ped_used))::BIGINT AS pediatric_beds_used,
       round(sum(covid_used))::BIGINT AS confirmed_covid
FROM $hospital_weeks
WHERE collection_week BETWEEN DATE '2022-09-16' AND DATE '2022-10-07'
GROUP BY ALL
ORDER BY collection_week DESC
