FROM hospital_beds WHERE collection_week = DATE '2022-10-07'
