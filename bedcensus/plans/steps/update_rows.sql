WITH newest AS (
    SELECT hospital_pk, hospital_name, address, city, state, zip, county, hospital_type, hospital_owner, ems_provided
    FROM $clean_cms_feed
    WHERE NOT is_bad AND NOT bad_flag
    QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY file_id DESC, row_id DESC) = 1
)
FROM hospitals ANTI JOIN newest USING (hospital_pk)
UNION ALL BY NAME
SELECT newest.*, fips_code, lat, long FROM newest JOIN hospitals USING (hospital_pk)
