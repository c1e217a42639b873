WITH newest AS (
    SELECT hospital_pk, collection_week, inpatient_beds_used_covid_7_day_avg AS cases
    FROM $valid_reports
    QUALIFY row_number() OVER (PARTITION BY hospital_pk, collection_week ORDER BY file_id DESC, row_id DESC) = 1
)
SELECT collection_week, state, city, count(*) AS hospital_count, sum(cases)::DOUBLE AS covid_cases
FROM newest JOIN hospitals USING (hospital_pk)
WHERE cases IS NOT NULL
GROUP BY ALL
