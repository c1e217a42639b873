FROM hospitals WHERE hospital_pk NOT IN (SELECT hospital_pk FROM $filter_week)
