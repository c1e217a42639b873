SELECT max(collection_week) AS collection_week FROM hospital_beds
