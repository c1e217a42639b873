SELECT collection_week, state, count(*) AS hospital_count,
       (sum(adult_used) + sum(ped_used))::DOUBLE AS beds_used,
       (sum(adult_beds) + sum(ped_beds))::DOUBLE AS beds_available,
       beds_used / (beds_used + beds_available) AS utilization
FROM $known_hospital_weeks
GROUP BY collection_week, state
HAVING beds_used + beds_available > 0
ORDER BY collection_week
