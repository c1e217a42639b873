FROM hospital_beds ORDER BY collection_week DESC, hospital_pk
