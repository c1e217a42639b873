WITH digits AS (
    SELECT hospital_pk, regexp_replace(COLUMNS('^lat|^long')::VARCHAR, '(\.[0-9]+?)0*\z', '\1') FROM hospitals
)
SELECT hospital_pk, coalesce('POINT (' || long || ' ' || lat || ')', 'NA') AS geocoded_hospital_address FROM digits
