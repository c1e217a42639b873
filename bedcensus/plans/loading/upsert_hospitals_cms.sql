WITH loaded AS $loaded_from_cms
FROM $loaded_hospitals
