FROM hospital_beds
