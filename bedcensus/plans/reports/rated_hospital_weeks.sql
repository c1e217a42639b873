-- Every week of a known hospital with the rating row then in force, if there is one.
SELECT w.*, record_date, quality_rating
FROM $known_hospital_weeks w
ASOF LEFT JOIN hospital_quality q ON w.hospital_pk = q.hospital_pk AND collection_week >= record_date
