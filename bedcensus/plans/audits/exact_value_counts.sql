-- The counts that approx_repeated_keys estimates, for every value.
SELECT field, value, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY field) AS field_rows
FROM $clean_hhs_feed UNPIVOT (value FOR field IN (hospital_pk, hospital_name, city))
GROUP BY field, value
