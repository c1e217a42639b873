WITH stored AS $stored_rows, delivered AS $accepted_rows,
offered AS $offered_rows,
shown AS (
    SELECT * REPLACE (CASE WHEN key <> 'ems_provided' THEN value
                           WHEN value = 'true' THEN 'Yes' WHEN value = 'false' THEN 'No' END AS value)
    FROM $cell_history
    WHERE target = 'hospitals'
), steps AS (
    SELECT hospital_pk, turn, key AS variable,
           lag(value) OVER (PARTITION BY hospital_pk, key ORDER BY turn) AS old_val, value AS new_val
    FROM shown
    QUALIFY turn > min(turn) OVER (PARTITION BY hospital_pk) AND old_val IS DISTINCT FROM new_val
)
SELECT hospital_pk, feed, file_id, variable, old_val, new_val
FROM steps JOIN (SELECT DISTINCT turn, feed, file_id FROM delivered) USING (turn)
