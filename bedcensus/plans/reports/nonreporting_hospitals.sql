SELECT hospital_name, max(collection_week) AS last_reported
FROM $known_hospital_weeks
GROUP BY hospital_pk, hospital_name
HAVING NOT list_contains(list(collection_week), DATE '2022-10-07')
ORDER BY last_reported DESC, hospital_name NULLS LAST
