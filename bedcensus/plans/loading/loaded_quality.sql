SELECT hospital_pk, key_date AS record_date, cell['quality_rating']::INTEGER AS quality_rating
FROM loaded
WHERE target = 'hospital_quality'
