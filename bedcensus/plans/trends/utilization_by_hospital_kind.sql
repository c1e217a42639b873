WITH weeks AS (
    SELECT * REPLACE (CASE ems_provided WHEN true THEN 'Yes' WHEN false THEN 'No' END AS ems_provided)
    FROM $known_hospital_weeks
), kinds AS (
    SELECT collection_week, variable, kind, count(*) AS hospital_count,
           sum(adult_used) + sum(ped_used) AS used, sum(adult_beds) + sum(ped_beds) AS available
    FROM weeks UNPIVOT INCLUDE NULLS (kind FOR variable IN (hospital_type, hospital_owner, ems_provided))
    GROUP BY ALL
)
SELECT * EXCLUDE (used, available),
       CASE WHEN used + available > 0 THEN used::DOUBLE / (used + available)::DOUBLE END AS utilization
FROM kinds
