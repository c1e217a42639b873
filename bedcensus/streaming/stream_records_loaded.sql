SELECT seen.collection_week, count(*) AS rows_seen, count(DISTINCT valid.hospital_pk) AS records_loaded
FROM $clean_hhs_feed seen LEFT JOIN $valid_reports valid USING (row_id)
WHERE seen.collection_week <= DATE '2023-01-09'
GROUP BY ALL
