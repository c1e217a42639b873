FROM hospital_beds WHERE inpatient_beds_used_covid_7_day_avg IS NOT NULL
