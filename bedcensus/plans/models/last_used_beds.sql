-- The columns of forecast_beds_used that do not depend on the model.
SELECT hospital_pk, count(*) AS weeks_observed, arg_max(adult_used, collection_week)::DOUBLE AS last_used
FROM $hospital_weeks
WHERE collection_week <= DATE '2022-10-14' AND adult_used IS NOT NULL
GROUP BY ALL
