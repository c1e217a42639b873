WITH stored AS $stored_rows, delivered AS (FROM $accepted_rows WHERE feed = 'cms'),
files AS (SELECT DISTINCT file_id, unnest(['hospitals', 'hospital_quality']) AS target FROM cms_feed)
SELECT file_id, target, file_id IN (SELECT file_id FROM delivered) AS accepted,
       coalesce(COLUMNS('inserted|updated|unchanged|rejected'), 0)
FROM files LEFT JOIN $outcome_counts USING (file_id, target)
