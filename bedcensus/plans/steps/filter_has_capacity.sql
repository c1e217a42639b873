FROM hospital_beds WHERE all_adult_hospital_beds_7_day_avg > 0
