WITH digits AS (
    SELECT nullif(COLUMNS('hospital_pk|collection_week|state|hospital_name|address|city|zip|fips_code')::VARCHAR, ''),
           regexp_replace(COLUMNS('^lat|^long|_7_day_avg')::VARCHAR, '(\.[0-9]+?)0*\z', '\1')
    FROM hospital_beds JOIN hospitals USING (hospital_pk)
)
SELECT hospital_pk, collection_week, state, hospital_name, address, city, zip, fips_code,
       coalesce('POINT (' || long || ' ' || lat || ')', 'NA') AS geocoded_hospital_address,
       COLUMNS('_7_day_avg')
FROM digits
