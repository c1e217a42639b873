FROM hospital_quality WHERE record_date <= DATE '2022-10-07'
