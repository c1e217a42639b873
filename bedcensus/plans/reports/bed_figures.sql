-- The rows in `beds` with short names for their measures, and the fraction of beds in use.
SELECT hospital_pk,
       collection_week,
       all_adult_hospital_beds_7_day_avg AS adult_beds,
       all_pediatric_inpatient_beds_7_day_avg AS ped_beds,
       all_adult_hospital_inpatient_bed_occupied_7_day_avg AS adult_used,
       all_pediatric_inpatient_bed_occupied_7_day_avg AS ped_used,
       total_icu_beds_7_day_avg AS icu_beds,
       icu_beds_used_7_day_avg AS icu_used,
       inpatient_beds_used_covid_7_day_avg AS covid_used,
       staffed_icu_adult_patients_confirmed_covid_7_day_avg AS covid_icu,
       (adult_used + ped_used)::DOUBLE / nullif(adult_used + ped_used + adult_beds + ped_beds, 0)::DOUBLE AS beds_in_use
FROM beds
