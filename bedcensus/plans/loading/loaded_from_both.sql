WITH stored AS $stored_rows, delivered AS $accepted_rows
FROM $loaded_rows
