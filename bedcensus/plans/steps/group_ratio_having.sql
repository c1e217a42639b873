WITH counties AS (
    SELECT collection_week, state, county,
           sum(adult_used) + sum(ped_used) AS used, sum(adult_beds) + sum(ped_beds) AS available
    FROM $known_hospital_weeks
    GROUP BY ALL
)
SELECT collection_week, state, county, used::DOUBLE / (used + available)::DOUBLE AS utilization
FROM counties
WHERE used + available > 0
