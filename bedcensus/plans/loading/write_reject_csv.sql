WITH troubled AS (
    SELECT 'hhs' AS feed, file_id, hospital_pk, action,
           CASE target WHEN 'hospitals' THEN 'hhs_hospital' ELSE 'hospital_beds' END AS prefix
    FROM $quarantine_hhs_rows
    UNION
    SELECT 'cms', file_id, hospital_pk, action, CASE target WHEN 'hospitals' THEN 'cms_hospital' ELSE 'cms_quality' END
    FROM $quarantine_cms_rows
)
SELECT prefix || '_' || action || '_errors' AS reject_file, row_id, r.file_id, r.hospital_pk, hospital_name, address, zip
FROM $accepted_rows r
JOIN troubled t ON r.feed = t.feed AND r.file_id = t.file_id AND r.hospital_pk IS NOT DISTINCT FROM t.hospital_pk
