FROM $offered_bed_rows ANTI JOIN hospital_beds USING (hospital_pk, collection_week)
