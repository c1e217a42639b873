-- The number of feed rows that match_hospitals_fuzzy has to account for.
SELECT count(*) AS row_count
FROM ($clean_hhs_feed UNION ALL BY NAME $clean_cms_feed)
ANTI JOIN (FROM hospitals WHERE hospital_pk <> '9999999999') USING (hospital_pk)
