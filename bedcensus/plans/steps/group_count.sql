SELECT collection_week, state, count(*) AS records_loaded FROM $join_hospital_beds GROUP BY ALL
