WITH reports AS (
    SELECT row_id, file_id, hospital_pk, collection_week, [*COLUMNS('_7_day_avg')] AS figures FROM $valid_reports
), paired AS (
    SELECT *, lag(figures) OVER (PARTITION BY hospital_pk, collection_week ORDER BY file_id, row_id) AS earlier
    FROM reports
)
SELECT row_id, file_id, hospital_pk, collection_week,
       len([i FOR i IN range(1, 9) IF figures[i] IS DISTINCT FROM earlier[i]])::INTEGER AS changed_measures,
       earlier[7] AS old_covid_used,
       figures[7] AS new_covid_used
FROM paired
WHERE earlier IS NOT NULL AND figures IS DISTINCT FROM earlier
