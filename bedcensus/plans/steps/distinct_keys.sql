SELECT DISTINCT hospital_pk FROM hospital_beds
