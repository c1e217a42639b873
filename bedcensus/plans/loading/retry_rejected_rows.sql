WITH curable AS MATERIALIZED (
    WITH stored AS $stored_rows, delivered AS $accepted_rows
    SELECT feed, row_id FROM $row_outcomes WHERE reason IN ('future_date', 'unknown_hospital')
), first_run AS MATERIALIZED $loaded_from_both
FROM (
    WITH stored AS (SELECT target, hospital_pk, key_date, to_json(cell) AS cells FROM first_run),
    delivered AS (FROM $accepted_rows SEMI JOIN curable USING (feed, row_id)),
    clock AS (SELECT DATE '2023-04-01' AS today),
    offered AS MATERIALIZED (FROM $rows_offered_today WHERE target <> 'hospitals')
    SELECT target, row_id, file_id, hospital_pk,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN action = 'insert' THEN 'inserted' WHEN action = 'update' THEN 'updated' ELSE action END AS outcome,
           reason,
           bool_or(action <> 'insert' OR reason IS NULL) OVER (PARTITION BY target, hospital_pk, key_date) AS key_stored
    FROM $outcomes_of_offers
)
