-- What the rows in `delivered` offer to each table that is in `stored`, and the first rule that they break there
-- on the day in `clock`.
WITH texts AS (
    SELECT turn, row_id, file_id, collection_week, record_date, is_bad, bad_flag, has_rating,
           least(*COLUMNS('_7_day_avg')) < 0 AS is_negative,
           COLUMNS(* EXCLUDE (turn, row_id, file_id, collection_week, record_date, is_bad, bad_flag, has_rating))::VARCHAR
    FROM delivered
), to_hospitals AS (
    SELECT feed, turn, row_id, file_id, 'hospitals' AS target, hospital_pk, DATE '2000-01-01' AS key_date,
           CASE feed
               WHEN 'hhs' THEN to_json(struct_pack(hospital_name, address, city, state, zip, fips_code, lat, long))
               ELSE to_json(struct_pack(hospital_name, address, city, state, zip, county, hospital_type,
                                        hospital_owner, ems_provided))
           END AS cells,
           CASE WHEN is_bad OR bad_flag THEN 'bad_value' WHEN hospital_pk IS NULL THEN 'null_key' END AS fault
    FROM texts
)
FROM to_hospitals
UNION ALL
SELECT feed, turn, row_id, file_id, 'hospital_beds', hospital_pk, collection_week,
       to_json(struct_pack(*COLUMNS('_7_day_avg'))),
       CASE WHEN is_bad THEN 'bad_value'
            WHEN hospital_pk IS NULL OR collection_week IS NULL THEN 'null_key'
            WHEN collection_week > (SELECT today FROM clock) THEN 'future_date'
            WHEN is_negative THEN 'negative_measure' END
FROM texts
WHERE feed = 'hhs'
UNION ALL
SELECT feed, turn, row_id, file_id, 'hospital_quality', hospital_pk, record_date, to_json(struct_pack(quality_rating)),
       CASE WHEN is_bad THEN 'bad_value'
            WHEN hospital_pk IS NULL THEN 'null_key'
            WHEN record_date > (SELECT today FROM clock) THEN 'future_date'
            WHEN hospital_pk NOT IN (SELECT hospital_pk FROM stored WHERE target = 'hospitals')
             AND NOT EXISTS (FROM to_hospitals h WHERE h.hospital_pk = t.hospital_pk AND h.turn <= t.turn AND fault IS NULL)
            THEN 'unknown_hospital' END
FROM texts t
WHERE feed = 'cms' AND has_rating
