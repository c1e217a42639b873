SELECT hospital_pk, collection_week, file_id, row_id, COLUMNS('_7_day_avg') FROM $clean_hhs_feed
