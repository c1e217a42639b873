FROM $group_max ORDER BY last_reported DESC, hospital_name NULLS LAST, hospital_pk
