WITH raw AS (FROM hhs_feed)
SELECT content AS spelling, count(*) AS row_count, as_long AS long, as_lat AS lat
FROM $hhs_cells
WHERE field = 'geocoded_hospital_address'
GROUP BY ALL
