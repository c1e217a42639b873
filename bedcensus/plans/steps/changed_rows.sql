SELECT file_id, hospital_pk, collection_week, row_id, COLUMNS('_7_day_avg')
FROM $offered_bed_rows
WHERE row_id IN (SELECT row_id FROM $bed_change_set WHERE action = 'update')
