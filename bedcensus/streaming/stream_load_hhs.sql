WITH loaded AS $loaded_from_hhs
SELECT hospital_pk, collection_week, hospital_name, COLUMNS('_7_day_avg')
FROM $loaded_beds LEFT JOIN $loaded_hospitals USING (hospital_pk)
