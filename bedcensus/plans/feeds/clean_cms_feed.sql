WITH raw AS (FROM cms_feed)
SELECT * EXCLUDE (has_rating) FROM $typed_cms_rows
