SELECT collection_week, state,
       (row_number() OVER (PARTITION BY collection_week, state
                           ORDER BY round(beds_in_use, 9) DESC, hospital_pk))::INTEGER AS place,
       hospital_pk, hospital_name, beds_in_use
FROM $known_hospital_weeks
WHERE adult_beds > 0 AND beds_in_use IS NOT NULL
QUALIFY place <= 5
