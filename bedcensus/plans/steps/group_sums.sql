SELECT collection_week, state, sum(COLUMNS('_7_day_avg'))::DOUBLE FROM $join_hospital_beds GROUP BY ALL
