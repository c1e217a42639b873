SELECT row_id, file_id, hospital_pk, hospital_name, address, city, state, zip, fips_code, lat, long FROM $clean_hhs_feed
