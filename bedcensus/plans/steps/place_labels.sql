SELECT hospital_pk, collection_week, city || ', ' || state AS addr,
       addr || '<br>COVID Cases: ' || regexp_replace(covid_used::VARCHAR, '(\.[0-9]+?)0*\z', '\1') AS label
FROM $known_hospital_weeks
