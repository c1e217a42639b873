-- The columns of cluster_hospital_peers that do not depend on the model.
SELECT hospital_pk,
       ln(1 + greatest(avg(adult_beds), 0)) AS adult_size,
       ln(1 + greatest(avg(ped_beds), 0)) AS ped_size,
       ln(1 + greatest(avg(icu_beds), 0)) AS icu_size,
       ln(1 + greatest(avg(adult_used), 0)) AS adult_load
FROM $hospital_weeks
GROUP BY ALL
