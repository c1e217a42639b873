WITH loaded AS $loaded_from_both
FROM $loaded_hospitals
