-- Every field of the weekly rows in `raw`, read as each type and judged by the type that it should have.
WITH cells AS (
    FROM raw UNPIVOT INCLUDE NULLS (content FOR field IN (* EXCLUDE (row_id, file_id)))
), trimmed AS (
    SELECT *, trim(content, ' ') AS bare, regexp_extract(bare, '\APOINT \(([^ ]+) ([^ ]+)\)\z', ['long', 'lat']) AS point
    FROM cells
), readings AS (
    SELECT *,
           [CASE WHEN regexp_full_match(part, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(part AS DECIMAL(18, 6)) END
            FOR part IN [bare, point.long, point.lat]] AS numbers
    FROM trimmed
), typed AS (
    SELECT row_id, file_id, field, content,
           CASE WHEN field LIKE '%_7_day_avg' THEN numbers[1] END AS as_measure,
           CASE WHEN regexp_full_match(bare, '[0-9]{1,9}') THEN bare::INTEGER END AS as_zip,
           CASE WHEN regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}') AND bare >= '0001'
                THEN try_cast(replace(bare, '/', '-') AS DATE) END AS as_date,
           numbers[2] AS as_long,
           numbers[3] AS as_lat
    FROM readings
)
SELECT *,
       CASE WHEN content IN ('-999999', '-999999.0') OR as_measure = -999999 THEN 'suppressed'
            WHEN content IS NULL OR content IN $missing_markers THEN 'missing'
            WHEN field LIKE '%_7_day_avg' AND as_measure IS NULL
              OR field = 'zip' AND as_zip IS NULL
              OR field = 'collection_week' AND as_date IS NULL
              OR field = 'geocoded_hospital_address' AND (as_long IS NULL OR as_lat IS NULL) THEN 'malformed'
            ELSE 'usable' END AS kind
FROM typed
