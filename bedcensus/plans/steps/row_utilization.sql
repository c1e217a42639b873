SELECT hospital_pk, collection_week, beds_in_use FROM $hospital_weeks
