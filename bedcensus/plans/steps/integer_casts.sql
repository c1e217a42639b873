WITH paired AS (FROM cms_feed JOIN $clean_cms_feed USING (row_id))
SELECT 'zip_code' AS field, zip_code AS spelling, count(*) AS row_count, zip AS value FROM paired GROUP BY ALL
UNION ALL
SELECT 'hospital_overall_rating', hospital_overall_rating, count(*), quality_rating FROM paired GROUP BY ALL
