WITH checked AS (
    SELECT 'hospitals' AS table_name, 0 AS file_id, hospital_pk, DATE '2000-01-01' AS key_date, NULL AS lowest FROM hospitals
    UNION ALL
    SELECT 'hospital_beds', 0, hospital_pk, collection_week, least(*COLUMNS('_7_day_avg')) FROM hospital_beds
    UNION ALL
    SELECT 'hospital_quality', 0, hospital_pk, record_date, NULL FROM hospital_quality
    UNION ALL
    SELECT 'hhs_feed', file_id, hospital_pk, collection_week, least(*COLUMNS('_7_day_avg')) FROM $clean_hhs_feed
    UNION ALL
    SELECT 'cms_feed', file_id, hospital_pk, record_date, NULL FROM $clean_cms_feed
), flagged AS (
    SELECT *,
           hospital_pk IS NULL OR key_date IS NULL AS is_keyless,
           hospital_pk IN (SELECT hospital_pk FROM hospitals) AS is_known,
           row_number() OVER (PARTITION BY table_name, file_id, hospital_pk, key_date) AS occurrence
    FROM checked
), rules AS (
    FROM unnest(['hospitals', 'hospital_beds', 'hospital_quality', 'hhs_feed', 'cms_feed']) AS t (table_name),
         unnest(['null_key', 'duplicate_key', 'future_date', 'unknown_hospital', 'negative_measure']) AS r (rule)
    WHERE rule LIKE '%_key'
       OR table_name IN ('hospital_beds', 'hhs_feed')
       OR table_name <> 'hospitals' AND rule <> 'negative_measure'
)
SELECT table_name, rule, count(occurrence) AS rows_checked,
       count(*) FILTER (CASE rule WHEN 'null_key' THEN is_keyless
                                  WHEN 'duplicate_key' THEN NOT is_keyless AND occurrence > 1
                                  WHEN 'future_date' THEN key_date > DATE '2022-10-14'
                                  WHEN 'unknown_hospital' THEN hospital_pk IS NOT NULL AND NOT is_known
                                  ELSE lowest < 0 END) AS violations
FROM rules LEFT JOIN flagged USING (table_name)
GROUP BY ALL
