WITH texts AS (
    SELECT * REPLACE (zip::VARCHAR AS zip, CASE ems_provided WHEN true THEN 'Yes' WHEN false THEN 'No' END AS ems_provided)
    FROM (FROM $clean_cms_feed WHERE NOT is_bad AND NOT bad_flag UNION ALL BY NAME FROM hospitals)
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (content FOR variable IN (
        hospital_name, address, city, state, zip, county, hospital_type, hospital_owner, ems_provided))
)
SELECT delivered.row_id, variable, delivered.file_id, hospital_pk, stored.content AS old_val, delivered.content AS new_val
FROM cells delivered JOIN cells stored USING (hospital_pk, variable)
WHERE delivered.row_id IS NOT NULL AND stored.row_id IS NULL AND stored.content IS DISTINCT FROM delivered.content
