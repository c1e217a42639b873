-- The columns of predict_nonreporting that do not depend on the model.
SELECT hospital_pk, count(*) AS weeks_reported, max(collection_week) < DATE '2022-10-14' AS missed_last_week
FROM hospital_beds
WHERE collection_week <= DATE '2022-10-14'
GROUP BY ALL
