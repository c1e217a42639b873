WITH beds AS (FROM hospital_beds)
FROM $bed_figures
