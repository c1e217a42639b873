WITH counted AS (
    SELECT 'hospitals' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM hospitals)
         UNPIVOT (null_count FOR column_name IN (* EXCLUDE (row_count)))
    JOIN (DESCRIBE hospitals) USING (column_name)
    UNION ALL
    SELECT 'hospital_beds', *
    FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM hospital_beds)
         UNPIVOT (null_count FOR column_name IN (* EXCLUDE (row_count)))
    JOIN (DESCRIBE hospital_beds) USING (column_name)
    UNION ALL
    SELECT 'hospital_quality', *
    FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM hospital_quality)
         UNPIVOT (null_count FOR column_name IN (* EXCLUDE (row_count)))
    JOIN (DESCRIBE hospital_quality) USING (column_name)
)
SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       column_name IN ('hospital_pk', 'collection_week', 'record_date') AS is_key,
       row_count, null_count
FROM counted
