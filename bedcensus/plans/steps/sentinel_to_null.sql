WITH markers AS (SELECT list(marker) || ['-999999', '-999999.0'] AS markers FROM $missing_markers)
SELECT row_id, file_id,
       CASE WHEN NOT list_contains(markers, COLUMNS(hhs_feed.* EXCLUDE (row_id, file_id)))
            THEN COLUMNS(hhs_feed.* EXCLUDE (row_id, file_id)) END
FROM hhs_feed, markers
