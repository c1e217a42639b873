SELECT hospital_pk, hospital_name, collection_week AS last_reported,
       (max(collection_week) OVER () - collection_week)::INTEGER AS days_silent
FROM $valid_reports
QUALIFY days_silent > 0
    AND row_number() OVER (PARTITION BY hospital_pk ORDER BY collection_week DESC, file_id DESC, row_id DESC) = 1
