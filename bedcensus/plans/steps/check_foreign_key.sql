WITH raw AS (FROM cms_feed)
SELECT file_id, row_id, hospital_pk, record_date, quality_rating
FROM $typed_cms_rows ANTI JOIN hospitals USING (hospital_pk)
WHERE has_rating AND hospital_pk IS NOT NULL
