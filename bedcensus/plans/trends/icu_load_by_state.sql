SELECT collection_week,
       state,
       count(*) AS hospital_count,
       count(*) FILTER (w.icu_used >= w.icu_beds) AS full_hospitals,
       sum(w.icu_beds)::DOUBLE AS icu_beds,
       sum(w.icu_used)::DOUBLE AS icu_used,
       sum(w.icu_used)::DOUBLE / sum(w.icu_beds)::DOUBLE AS icu_occupancy,
       sum(w.covid_icu)::DOUBLE AS covid_icu
FROM $known_hospital_weeks w
WHERE w.icu_beds > 0 AND w.icu_used IS NOT NULL
GROUP BY ALL
