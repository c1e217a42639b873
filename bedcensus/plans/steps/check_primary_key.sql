SELECT hospital_pk, collection_week, file_id, row_id, 'null_key' AS rule
FROM $offered_bed_rows
WHERE hospital_pk IS NULL OR collection_week IS NULL
UNION ALL
SELECT hospital_pk, collection_week, file_id, row_id, 'duplicate_key'
FROM $valid_reports ANTI JOIN hospital_beds USING (hospital_pk, collection_week)
QUALIFY row_number() OVER (PARTITION BY file_id, hospital_pk, collection_week ORDER BY row_id) > 1
