WITH loaded AS $loaded_from_cms
SELECT hospital_pk, hospital_name, ems_provided, count(q.record_date) AS rating_count, max(q.record_date) AS record_date,
       arg_max_null(q.quality_rating, q.record_date) AS quality_rating
FROM $loaded_hospitals LEFT JOIN $loaded_quality q USING (hospital_pk)
GROUP BY ALL
