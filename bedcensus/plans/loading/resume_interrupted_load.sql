-- A restarted load ends like one that never stopped.
WITH stored AS $stored_rows, delivered AS (FROM $accepted_rows WHERE feed = 'hhs'),
loaded AS $loaded_rows,
weeks AS (
    SELECT collection_week,
           count(*) AS records,
           count(h.hospital_pk) AS with_hospital,
           sum(all_adult_hospital_inpatient_bed_occupied_7_day_avg)::DOUBLE AS adult_used,
           sum(inpatient_beds_used_covid_7_day_avg)::DOUBLE AS covid_used
    FROM $loaded_beds LEFT JOIN $loaded_hospitals h USING (hospital_pk)
    GROUP BY ALL
), written AS (
    SELECT key_date AS collection_week,
           count(*) FILTER (action = 'insert') AS inserted,
           count(*) FILTER (action = 'update') AS updated
    FROM $row_outcomes
    WHERE target = 'hospital_beds' AND reason IS NULL
    GROUP BY ALL
)
SELECT weeks.*, coalesce(COLUMNS('inserted|updated'), 0) FROM weeks LEFT JOIN written USING (collection_week)
