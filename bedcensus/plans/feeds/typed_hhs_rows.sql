-- The weekly rows in `raw`, put together again from their usable fields.
WITH cells AS (SELECT *, CASE WHEN kind = 'usable' THEN field END AS usable FROM $hhs_cells)
SELECT row_id,
       file_id,
       max(content) FILTER (usable = 'hospital_pk') AS hospital_pk,
       max(as_date) FILTER (usable = 'collection_week') AS collection_week,
       max(content) FILTER (usable = 'state') AS state,
       max(content) FILTER (usable = 'hospital_name') AS hospital_name,
       max(content) FILTER (usable = 'address') AS address,
       max(content) FILTER (usable = 'city') AS city,
       max(as_zip) FILTER (usable = 'zip') AS zip,
       max(content) FILTER (usable = 'fips_code') AS fips_code,
       max(as_lat) FILTER (usable = 'geocoded_hospital_address') AS lat,
       max(as_long) FILTER (usable = 'geocoded_hospital_address') AS long,
       max(as_measure) FILTER (usable LIKE 'all_adult_hospital_beds%') AS all_adult_hospital_beds_7_day_avg,
       max(as_measure) FILTER (usable LIKE 'all_pediatric_inpatient_beds%') AS all_pediatric_inpatient_beds_7_day_avg,
       max(as_measure) FILTER (usable LIKE 'all_adult%occupied%') AS all_adult_hospital_inpatient_bed_occupied_7_day_avg,
       max(as_measure) FILTER (usable LIKE 'all_pediatric%occupied%') AS all_pediatric_inpatient_bed_occupied_7_day_avg,
       max(as_measure) FILTER (usable LIKE 'total_icu_beds%') AS total_icu_beds_7_day_avg,
       max(as_measure) FILTER (usable LIKE 'icu_beds_used%') AS icu_beds_used_7_day_avg,
       max(as_measure) FILTER (usable LIKE 'inpatient_beds_used_covid%') AS inpatient_beds_used_covid_7_day_avg,
       max(as_measure) FILTER (usable LIKE 'staffed_icu%') AS staffed_icu_adult_patients_confirmed_covid_7_day_avg,
       bool_or(kind = 'malformed' OR field = 'zip' AND kind <> 'usable') AS is_bad
FROM cells
GROUP BY row_id, file_id
