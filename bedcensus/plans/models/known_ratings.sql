-- The columns of predict_quality_rating that do not depend on the model.
SELECT hospital_pk,
       arg_max_null(CASE WHEN quality_rating BETWEEN 1 AND 5 THEN quality_rating END, record_date) AS known_rating
FROM hospitals LEFT JOIN hospital_quality USING (hospital_pk)
GROUP BY ALL
