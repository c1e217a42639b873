WITH loaded AS $loaded_from_both, beds AS $loaded_beds
SELECT b.hospital_pk, collection_week AS as_of, hospital_name, quality_rating, beds_in_use
FROM $bed_figures b
JOIN $loaded_hospitals h ON b.hospital_pk = h.hospital_pk
ASOF JOIN $loaded_quality q ON b.hospital_pk = q.hospital_pk AND collection_week >= record_date
WHERE collection_week = (SELECT max(collection_week) FROM beds) AND adult_beds > 0
