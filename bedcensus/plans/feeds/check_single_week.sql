WITH files AS (
    SELECT file_id FROM hhs_feed
    UNION
    SELECT file_id FROM feed_files WHERE feed = 'hhs' AND csv_header IS NULL
)
SELECT file_id,
       count(row_id) AS row_count,
       count(DISTINCT coalesce(collection_week::VARCHAR, 'none')) FILTER (row_id IS NOT NULL) AS distinct_weeks,
       min(collection_week) AS first_week,
       max(collection_week) AS last_week,
       distinct_weeks = 1 AS accepted
FROM files LEFT JOIN $clean_hhs_feed USING (file_id)
GROUP BY file_id
