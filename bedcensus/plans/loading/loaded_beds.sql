WITH texts AS (
    SELECT hospital_pk,
           key_date AS collection_week,
           cell['all_adult_hospital_beds_7_day_avg'] AS all_adult_hospital_beds_7_day_avg,
           cell['all_pediatric_inpatient_beds_7_day_avg'] AS all_pediatric_inpatient_beds_7_day_avg,
           cell['all_adult_hospital_inpatient_bed_occupied_7_day_avg'] AS all_adult_hospital_inpatient_bed_occupied_7_day_avg,
           cell['all_pediatric_inpatient_bed_occupied_7_day_avg'] AS all_pediatric_inpatient_bed_occupied_7_day_avg,
           cell['total_icu_beds_7_day_avg'] AS total_icu_beds_7_day_avg,
           cell['icu_beds_used_7_day_avg'] AS icu_beds_used_7_day_avg,
           cell['inpatient_beds_used_covid_7_day_avg'] AS inpatient_beds_used_covid_7_day_avg,
           cell['staffed_icu_adult_patients_confirmed_covid_7_day_avg'] AS staffed_icu_adult_patients_confirmed_covid_7_day_avg
    FROM loaded
    WHERE target = 'hospital_beds'
)
SELECT hospital_pk, collection_week, COLUMNS('_7_day_avg')::DECIMAL(18, 6) FROM texts
