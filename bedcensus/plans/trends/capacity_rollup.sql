SELECT collection_week,
       CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'nation' END AS geo_level,
       state,
       city,
       count(*) AS hospital_count,
       sum(COLUMNS('adult_|ped_|covid_used'))::DOUBLE
FROM $known_hospital_weeks
GROUP BY collection_week, ROLLUP (state, city)
