WITH loaded AS $loaded_from_hhs
FROM $loaded_beds
