SELECT * RENAME (facility_id AS hospital_pk, facility_name AS hospital_name, zip_code AS zip, county_name AS county,
                 hospital_ownership AS hospital_owner, emergency_services AS ems_provided,
                 hospital_overall_rating AS quality_rating)
FROM cms_feed
