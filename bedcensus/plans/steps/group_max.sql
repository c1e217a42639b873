SELECT hospital_pk, hospital_name, max(collection_week) AS last_reported FROM $join_hospital_beds GROUP BY ALL
