WITH stored AS $stored_rows, delivered AS (FROM $accepted_rows WHERE feed = 'cms')
FROM $loaded_rows
