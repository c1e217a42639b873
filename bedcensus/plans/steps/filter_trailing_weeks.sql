FROM hospital_beds WHERE collection_week BETWEEN DATE '2022-09-16' AND DATE '2022-10-07'
