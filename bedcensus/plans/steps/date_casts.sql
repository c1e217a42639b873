WITH raw AS (FROM hhs_feed)
SELECT content AS spelling, count(*) AS row_count, as_date AS collection_week, as_date::VARCHAR AS iso_text
FROM $hhs_cells
WHERE field = 'collection_week'
GROUP BY ALL
