SELECT hospital_pk, collection_week, state, city, hospital_type, record_date AS rating_date, quality_rating,
       beds_in_use, covid_used
FROM $rated_hospital_weeks
