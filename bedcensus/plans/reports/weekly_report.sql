WITH newest AS (SELECT max(collection_week) AS as_of FROM hospital_beds),
weeks AS (FROM $rated_hospital_weeks, newest),
sizes (report, row_count) AS (
    SELECT 'records_loaded', count(DISTINCT collection_week) FROM hospital_beds
    UNION ALL
    SELECT 'bed_summary', count(DISTINCT collection_week) FROM hospital_beds, newest WHERE collection_week >= as_of - 21
    UNION ALL
    SELECT 'beds_by_quality', count(record_date) FROM weeks WHERE collection_week = as_of AND adult_beds > 0
    UNION ALL
    SELECT 'beds_used_trend', count(DISTINCT collection_week) FROM weeks
    UNION ALL
    SELECT 'covid_by_city', count(DISTINCT (state, city)) FROM weeks WHERE collection_week = as_of AND covid_used IS NOT NULL
    UNION ALL
    SELECT 'nonreporting_hospitals', count(DISTINCT hospital_pk) - count(*) FILTER (collection_week = as_of) FROM weeks
    UNION ALL
    SELECT 'utilization_over_time', count(*) FROM $utilization_over_time
)
SELECT report, as_of, row_count FROM sizes, newest
