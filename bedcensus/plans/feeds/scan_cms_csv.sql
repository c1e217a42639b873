SELECT row_id,
       file_id,
       field['Facility ID'] AS facility_id,
       field['Facility Name'] AS facility_name,
       field['Address'] AS address,
       field['City'] AS city,
       field['State'] AS state,
       field['ZIP Code'] AS zip_code,
       field['County Name'] AS county_name,
       field['Hospital Type'] AS hospital_type,
       field['Hospital Ownership'] AS hospital_ownership,
       field['Emergency Services'] AS emergency_services,
       field['Hospital overall rating'] AS hospital_overall_rating
FROM $named_csv_fields
WHERE feed = 'cms'
  AND list_has_all(map_keys(field), ['Facility ID', 'Facility Name', 'Address', 'City', 'State', 'ZIP Code',
                                     'County Name', 'Hospital Type', 'Hospital Ownership', 'Emergency Services',
                                     'Hospital overall rating'])
