SELECT row_id,
       file_id,
       field['hospital_pk'] AS hospital_pk,
       field['collection_week'] AS collection_week,
       field['state'] AS state,
       field['hospital_name'] AS hospital_name,
       field['address'] AS address,
       field['city'] AS city,
       field['zip'] AS zip,
       field['fips_code'] AS fips_code,
       field['geocoded_hospital_address'] AS geocoded_hospital_address,
       field['all_adult_hospital_beds_7_day_avg'] AS all_adult_hospital_beds_7_day_avg,
       field['all_pediatric_inpatient_beds_7_day_avg'] AS all_pediatric_inpatient_beds_7_day_avg,
       field['all_adult_hospital_inpatient_bed_occupied_7_day_avg'] AS all_adult_hospital_inpatient_bed_occupied_7_day_avg,
       field['all_pediatric_inpatient_bed_occupied_7_day_avg'] AS all_pediatric_inpatient_bed_occupied_7_day_avg,
       field['total_icu_beds_7_day_avg'] AS total_icu_beds_7_day_avg,
       field['icu_beds_used_7_day_avg'] AS icu_beds_used_7_day_avg,
       field['inpatient_beds_used_covid_7_day_avg'] AS inpatient_beds_used_covid_7_day_avg,
       field['staffed_icu_adult_patients_confirmed_covid_7_day_avg'] AS staffed_icu_adult_patients_confirmed_covid_7_day_avg
FROM $named_csv_fields
WHERE feed = 'hhs'
  AND list_has_all(map_keys(field) || ['row_id', 'file_id'], (SELECT list(column_name) FROM (DESCRIBE hhs_feed)))
