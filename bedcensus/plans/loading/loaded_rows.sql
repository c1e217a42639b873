-- The rows in `stored` after those in `delivered` are applied, each with a map of its cells.
WITH offered AS $offered_rows,
newest AS (
    FROM $cell_history
    QUALIFY turn = max(turn) OVER (PARTITION BY target, hospital_pk, key_date, key)
)
SELECT target, hospital_pk, key_date, map_from_entries(list((key, value))) AS cell FROM newest GROUP BY ALL
