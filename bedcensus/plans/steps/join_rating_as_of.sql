SELECT hospital_pk, hospital_name, record_date, quality_rating, COLUMNS('_7_day_avg')
FROM $filter_week JOIN hospitals USING (hospital_pk) JOIN $latest_rating_as_of USING (hospital_pk)
