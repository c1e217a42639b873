WITH stored AS $stored_rows, delivered AS (FROM $accepted_rows WHERE feed = 'cms')
SELECT row_id, target, file_id, hospital_pk, action, reason FROM $row_outcomes WHERE reason IS NOT NULL
