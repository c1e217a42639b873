WITH clock AS (SELECT DATE '2023-01-09' AS today)
FROM $rows_offered_today
