-- The rows of the three tables in one shape: a key, and the other columns as JSON.
SELECT 'hospitals' AS target, hospital_pk, DATE '2000-01-01' AS key_date,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (hospital_pk)))) AS cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM hospitals)
UNION ALL
SELECT 'hospital_beds', hospital_pk, collection_week::DATE, to_json(struct_pack(*COLUMNS('_7_day_avg')))
FROM (SELECT COLUMNS(*)::VARCHAR FROM hospital_beds)
UNION ALL
SELECT 'hospital_quality', hospital_pk, record_date, to_json({quality_rating: quality_rating::VARCHAR})
FROM hospital_quality
