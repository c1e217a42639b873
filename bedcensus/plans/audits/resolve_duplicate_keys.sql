WITH valid AS (SELECT row_id AS valid_id, [*COLUMNS('_7_day_avg')] AS figures FROM $valid_reports)
SELECT file_id, hospital_pk, collection_week,
       count(*) AS row_count,
       count(valid_id) AS valid_rows,
       count(DISTINCT figures) AS versions,
       count(b.hospital_pk) > 0 AS is_stored,
       CASE WHEN is_stored THEN max(valid_id) ELSE min(valid_id) END AS winner_row_id
FROM $clean_hhs_feed
LEFT JOIN hospital_beds b USING (hospital_pk, collection_week)
LEFT JOIN valid ON row_id = valid_id
WHERE hospital_pk IS NOT NULL AND collection_week IS NOT NULL
GROUP BY file_id, hospital_pk, collection_week
HAVING row_count > 1
