WITH raw AS (FROM hhs_feed)
FROM $typed_hhs_rows
