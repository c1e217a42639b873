WITH stored AS $stored_rows, delivered AS (FROM $accepted_rows WHERE feed = 'hhs'),
offered AS $offered_rows,
files AS (
    SELECT DISTINCT file_id, turn, collection_week FROM delivered WHERE collection_week <= DATE '2023-01-09'
), standing AS (
    SELECT file_id, key, value::DECIMAL(18, 6) AS figure
    FROM files f
    JOIN (FROM $cell_history WHERE target = 'hospital_beds') c ON key_date = collection_week AND c.turn <= f.turn
    QUALIFY c.turn = max(c.turn) OVER (PARTITION BY file_id, hospital_pk, key)
)
SELECT file_id,
       collection_week,
       (row_number() OVER (PARTITION BY collection_week ORDER BY file_id))::INTEGER AS issue,
       (received_at::DATE - collection_week)::INTEGER AS lag_days,
       count(*) FILTER (key = 'total_icu_beds_7_day_avg') AS records,
       (sum(figure) FILTER (key = 'all_adult_hospital_inpatient_bed_occupied_7_day_avg'))::DOUBLE AS adult_used,
       (sum(figure) FILTER (key = 'inpatient_beds_used_covid_7_day_avg'))::DOUBLE AS covid_used
FROM files LEFT JOIN standing USING (file_id) LEFT JOIN feed_files USING (file_id)
GROUP BY file_id, collection_week, received_at
