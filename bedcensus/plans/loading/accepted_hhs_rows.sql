-- The typed rows of those weekly files in `raw` that hold exactly one week.
SELECT 'hhs' AS feed, 2 * file_id AS turn, *
FROM $typed_hhs_rows
QUALIFY count(DISTINCT coalesce(collection_week::VARCHAR, 'none')) OVER (PARTITION BY file_id) = 1
