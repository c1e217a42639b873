WITH stored AS $stored_rows,
delivered AS (
    (WITH raw AS $scan_hhs_csv FROM $accepted_hhs_rows)
    UNION ALL BY NAME
    (WITH raw AS $scan_cms_csv FROM $accepted_cms_rows)
), needed AS (
    SELECT 'hhs' AS feed, column_name AS header FROM (DESCRIBE hhs_feed) WHERE header NOT IN ('row_id', 'file_id')
    UNION ALL
    SELECT 'cms', unnest(['Facility ID', 'Facility Name', 'Address', 'City', 'State', 'ZIP Code', 'County Name',
                          'Hospital Type', 'Hospital Ownership', 'Emergency Services', 'Hospital overall rating'])
), files AS (
    SELECT file_id,
           unnest(['hospitals', CASE feed WHEN 'hhs' THEN 'hospital_beds' ELSE 'hospital_quality' END]) AS target,
           CASE WHEN EXISTS (FROM needed n WHERE n.feed = f.feed
                             AND NOT regexp_matches(',' || csv_header || ',', ',(' || header || '|"' || header || '"),'))
                    THEN 'missing_column'
                WHEN feed = 'hhs' AND file_id NOT IN (SELECT file_id FROM delivered) THEN 'not_one_week'
                WHEN feed = 'cms' AND (length(trim(record_date)) <> 10
                                       OR try_strptime(trim(record_date), ['%Y-%m-%d', '%Y/%m/%d']) IS NULL)
                    THEN 'bad_date'
                ELSE 'loaded' END AS status
    FROM feed_files f
    WHERE csv_header IS NOT NULL AND feed IN ('hhs', 'cms')
)
SELECT file_id, target, status, coalesce(COLUMNS('inserted|updated|unchanged|rejected'), 0)
FROM files LEFT JOIN $outcome_counts USING (file_id, target)
