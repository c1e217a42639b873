SELECT avg(lat) AS lat, avg(long) AS long, city, state,
       sum(covid_used)::DOUBLE AS covid_cases,
       city || ', ' || state || '<br>COVID Cases: '
            || regexp_replace(sum(covid_used)::VARCHAR, '(\.[0-9]+?)0*\z', '\1') AS label,
       CASE WHEN covid_cases >= 0 THEN 1.5 * sqrt(covid_cases) END AS size
FROM $known_hospital_weeks
WHERE collection_week = DATE '2022-10-07' AND covid_used IS NOT NULL
GROUP BY state, city
