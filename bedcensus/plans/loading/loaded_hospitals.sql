SELECT hospital_pk,
       cell['hospital_name'] AS hospital_name,
       cell['address'] AS address,
       cell['city'] AS city,
       cell['state'] AS state,
       cell['zip']::INTEGER AS zip,
       cell['county'] AS county,
       cell['fips_code'] AS fips_code,
       cell['lat']::DECIMAL(18, 6) AS lat,
       cell['long']::DECIMAL(18, 6) AS long,
       cell['hospital_type'] AS hospital_type,
       cell['hospital_owner'] AS hospital_owner,
       cell['ems_provided']::BOOLEAN AS ems_provided
FROM loaded
WHERE target = 'hospitals'
