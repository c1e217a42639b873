SELECT site_pk, site_size, hospital_pk, hospital_name, collection_week AS last_reported
FROM $known_hospital_weeks JOIN $link_hospital_ids USING (hospital_pk)
WHERE collection_week <= DATE '2022-10-07'
QUALIFY row_number() OVER (PARTITION BY site_pk ORDER BY collection_week DESC, hospital_pk DESC) = 1
    AND collection_week < DATE '2022-10-07'
