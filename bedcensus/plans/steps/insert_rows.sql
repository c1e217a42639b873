FROM hospitals
UNION ALL BY NAME
SELECT hospital_pk, hospital_name, address, city, state, zip, fips_code, lat, long
FROM $clean_hhs_feed ANTI JOIN hospitals USING (hospital_pk)
WHERE NOT is_bad AND hospital_pk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY file_id, row_id) = 1
