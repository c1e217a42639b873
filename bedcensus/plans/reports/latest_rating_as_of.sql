SELECT hospital_pk, record_date, quality_rating, (DATE '2022-10-07' - record_date)::INTEGER AS age_days
FROM hospital_quality
WHERE age_days >= 0
QUALIFY record_date = max(record_date) OVER (PARTITION BY hospital_pk)
