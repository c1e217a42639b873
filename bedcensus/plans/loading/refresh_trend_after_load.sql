WITH loaded AS $loaded_from_hhs, beds AS $loaded_beds,
earlier AS (
    SELECT collection_week, sum(adult_used) + sum(ped_used) AS used, sum(covid_used) AS covid
    FROM $known_hospital_weeks
    GROUP BY ALL
), later AS (
    SELECT collection_week, sum(adult_used) + sum(ped_used) AS used, sum(covid_used) AS covid
    FROM $bed_figures JOIN $loaded_hospitals USING (hospital_pk)
    GROUP BY ALL
)
SELECT collection_week,
       CASE WHEN earlier.collection_week IS NULL THEN 'new'
            WHEN earlier.used IS DISTINCT FROM later.used OR earlier.covid IS DISTINCT FROM later.covid THEN 'restated'
            ELSE 'same' END AS status,
       earlier.used::DOUBLE AS old_beds_used,
       later.used::DOUBLE AS beds_used,
       earlier.covid::DOUBLE AS old_covid_beds_used,
       later.covid::DOUBLE AS covid_beds_used
FROM later LEFT JOIN earlier USING (collection_week)
