WITH delivered AS (
    FROM $clean_hhs_feed UNPIVOT INCLUDE NULLS (new_val FOR variable IN (COLUMNS('_7_day_avg')))
)
SELECT row_id, variable, file_id, hospital_pk, collection_week, value AS old_val, new_val
FROM delivered JOIN $unpivot_bed_measures USING (hospital_pk, collection_week, variable)
WHERE NOT is_bad AND value IS DISTINCT FROM new_val
