FROM $hospital_weeks JOIN hospitals USING (hospital_pk)
