SELECT emergency_services AS spelling, count(*) AS row_count, ems_provided,
       CASE ems_provided WHEN true THEN 'Yes' WHEN false THEN 'No' END AS shown_as
FROM cms_feed JOIN $clean_cms_feed USING (row_id)
GROUP BY ALL
