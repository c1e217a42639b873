FROM hospital_beds UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('_7_day_avg')))
