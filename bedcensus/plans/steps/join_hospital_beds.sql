FROM hospital_beds JOIN hospitals USING (hospital_pk)
