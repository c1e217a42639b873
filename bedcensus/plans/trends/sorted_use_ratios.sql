-- The values whose quartiles approx_use_quartiles estimates.
SELECT collection_week,
       CASE grouping(state) WHEN 1 THEN 'nation' ELSE 'state' END AS geo_level,
       state,
       list(beds_in_use ORDER BY beds_in_use) AS ratios
FROM $known_hospital_weeks
WHERE adult_beds > 0 AND beds_in_use IS NOT NULL
GROUP BY collection_week, ROLLUP (state)
