-- The rows of all accepted files of both feeds.
(WITH raw AS (FROM hhs_feed) FROM $accepted_hhs_rows)
UNION ALL BY NAME
(WITH raw AS (FROM cms_feed) FROM $accepted_cms_rows)
