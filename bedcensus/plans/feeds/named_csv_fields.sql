-- Every CSV record as a map from its file's headers to its fields.
WITH texts AS (
    SELECT NULL AS row_id, file_id, csv_header AS content FROM feed_files
    UNION ALL
    SELECT row_id, file_id, csv_text FROM feed_lines WHERE csv_text <> ''
), split AS (
    SELECT row_id, file_id,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM texts
)
SELECT r.row_id, file_id, feed,
       map_from_entries([(name, r.fields[list_position(h.fields, name)]) FOR name IN list_distinct(h.fields)]) AS field
FROM split r JOIN split h USING (file_id) JOIN feed_files USING (file_id)
WHERE r.row_id IS NOT NULL AND h.row_id IS NULL
