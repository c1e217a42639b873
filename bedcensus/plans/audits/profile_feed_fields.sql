WITH raw AS (FROM hhs_feed)
SELECT file_id,
       field,
       count(*) FILTER (kind = 'suppressed') AS suppressed,
       count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'malformed') AS malformed,
       count(*) FILTER (kind = 'usable') AS usable
FROM $hhs_cells
GROUP BY ALL
