-- The ratings rows in `raw`, typed and dated.
WITH markers AS (
    SELECT list(marker) || ['Not Available'] AS markers FROM $missing_markers
), given AS (
    SELECT row_id, file_id,
           CASE WHEN NOT list_contains(markers, COLUMNS(raw.* EXCLUDE (row_id, file_id)))
                THEN COLUMNS(raw.* EXCLUDE (row_id, file_id)) END
    FROM raw, markers
), numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(hospital_overall_rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(hospital_overall_rating AS DOUBLE) END AS stars
    FROM given
), typed AS (
    SELECT row_id, file_id, facility_id AS hospital_pk, facility_name AS hospital_name, address, city, state,
           CASE WHEN regexp_full_match(zip_code, ' *[0-9]{1,9} *') THEN zip_code::INTEGER END AS zip,
           county_name AS county, hospital_type, hospital_ownership AS hospital_owner,
           CASE WHEN lower(trim(emergency_services, ' ')) IN ('yes', 'y', 'true', 't', 'on', '1') THEN true
                WHEN lower(trim(emergency_services, ' ')) IN ('no', 'n', 'false', 'f', 'off', '0') THEN false
           END AS ems_provided,
           try_cast(round_even(stars, 0) AS INTEGER) AS quality_rating,
           CASE WHEN regexp_full_match(f.record_date, ' *([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) *')
                THEN try_cast(replace(f.record_date, '/', '-') AS DATE) END AS record_date,
           hospital_overall_rating IS NOT NULL AS has_rating,
           emergency_services IS NOT NULL AS has_flag
    FROM numbers LEFT JOIN feed_files f USING (file_id)
)
SELECT * EXCLUDE (has_flag),
       zip IS NULL OR has_rating AND quality_rating IS NULL AS is_bad,
       has_flag AND ems_provided IS NULL AS bad_flag
FROM typed
