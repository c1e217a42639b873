-- The typed rows of those ratings files in `raw` that have a date. On equal ids they follow the weekly file.
SELECT 'cms' AS feed, 2 * file_id + 1 AS turn, *
FROM $typed_cms_rows
WHERE record_date IS NOT NULL
