SELECT date_trunc('week', received_at)::DATE AS window_start,
       count(*) AS row_count,
       count(*) FILTER (is_bad) AS bad_rows,
       count(*) FILTER (hospital_pk IS NULL OR collection_week IS NULL) AS keyless_rows,
       count(*) FILTER (received_at::DATE - collection_week > 21) AS late_rows
FROM $clean_hhs_feed JOIN feed_files USING (file_id)
GROUP BY ALL
