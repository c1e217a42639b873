WITH delivered AS (
    SELECT row_id, file_id, hospital_pk, collection_week, is_bad, [*COLUMNS('_7_day_avg')] AS figures FROM $clean_hhs_feed
), stored AS (
    SELECT hospital_pk, collection_week, [*COLUMNS('_7_day_avg')] AS stored_figures FROM hospital_beds
)
SELECT row_id, file_id, hospital_pk, collection_week,
       CASE WHEN stored_figures IS NULL THEN 'insert'
            WHEN bool_or(is_bad OR figures IS DISTINCT FROM stored_figures)
                 OVER (PARTITION BY file_id, hospital_pk, collection_week) THEN 'update'
            ELSE 'unchanged' END AS action
FROM delivered LEFT JOIN stored USING (hospital_pk, collection_week)
