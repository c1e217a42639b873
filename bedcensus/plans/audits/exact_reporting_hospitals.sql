-- The counts that approx_reporting_hospitals estimates.
WITH reports AS (SELECT *, date_trunc('month', collection_week)::DATE AS month_start FROM $clean_hhs_feed)
SELECT ['state_month', 'state', 'month', 'all'][grouping(state, month_start) + 1] AS scope,
       state,
       month_start,
       count(*) AS row_count,
       count(DISTINCT hospital_pk) AS hospital_count
FROM reports
WHERE hospital_pk IS NOT NULL AND month_start IS NOT NULL
GROUP BY CUBE (state, month_start)
HAVING row_count > 0
