-- The weekly rows that are readable and break no rule of the bed table.
FROM $clean_hhs_feed
WHERE NOT is_bad
  AND hospital_pk IS NOT NULL
  AND collection_week <= DATE '2023-01-09'
  AND coalesce(COLUMNS('_7_day_avg') >= 0, true)
