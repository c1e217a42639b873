SELECT beds_in_use, quality_rating, hospital_pk
FROM $rated_hospital_weeks
WHERE collection_week = DATE '2022-10-07' AND adult_beds > 0 AND record_date IS NOT NULL
