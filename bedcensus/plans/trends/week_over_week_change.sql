WITH weeks AS $hospital_weeks
SELECT w.hospital_pk,
       w.collection_week,
       (max(w.adult_used - recent.adult_used) FILTER (recent.collection_week = w.collection_week - 7))::DOUBLE AS adult_change,
       avg(recent.adult_used) AS adult_mean_4w,
       (max(w.covid_used - recent.covid_used) FILTER (recent.collection_week = w.collection_week - 7))::DOUBLE AS covid_change,
       avg(recent.covid_used) AS covid_mean_4w,
       count(*) AS weeks_present
FROM weeks w
JOIN weeks recent ON w.hospital_pk = recent.hospital_pk AND w.collection_week - recent.collection_week BETWEEN 0 AND 21
GROUP BY ALL
