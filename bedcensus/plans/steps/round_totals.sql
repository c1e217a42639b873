SELECT collection_week, round(sum(COLUMNS('_7_day_avg')))::BIGINT FROM hospital_beds GROUP BY ALL
