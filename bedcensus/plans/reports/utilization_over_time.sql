WITH cities AS (
    SELECT collection_week, state, city, avg(lat) AS lat, avg(long) AS long,
           sum(adult_used) + sum(ped_used) AS used, sum(adult_beds) + sum(ped_beds) AS available
    FROM $known_hospital_weeks
    GROUP BY ALL
)
SELECT * EXCLUDE (used, available), used::DOUBLE / (used + available)::DOUBLE AS utilization,
       city || ', ' || state AS addr, utilization ** 3 AS size
FROM cities
WHERE used + available > 0
ORDER BY collection_week
