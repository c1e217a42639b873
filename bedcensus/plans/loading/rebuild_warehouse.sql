WITH stored AS (FROM $stored_rows WHERE false), delivered AS $accepted_rows,
loaded AS $loaded_rows,
reports AS (
    SELECT hospital_pk, count(*) AS weeks, min(collection_week) AS first_week, max(collection_week) AS last_week,
           sum(inpatient_beds_used_covid_7_day_avg)::DOUBLE AS covid_bed_weeks
    FROM $loaded_beds
    GROUP BY ALL
), ratings AS (
    SELECT hospital_pk, count(*) AS dates, arg_max_null(quality_rating, record_date) AS latest_rating
    FROM $loaded_quality
    GROUP BY ALL
)
SELECT hospital_pk, hospital_name, coalesce(weeks, 0) AS weeks_reported, first_week, last_week, covid_bed_weeks,
       coalesce(dates, 0) AS rating_count, latest_rating
FROM $loaded_hospitals LEFT JOIN reports USING (hospital_pk) LEFT JOIN ratings USING (hospital_pk)
