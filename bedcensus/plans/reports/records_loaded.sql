SELECT collection_week, count(*) AS records_loaded
FROM hospital_beds
WHERE collection_week <= DATE '2022-10-07'
GROUP BY ALL
ORDER BY collection_week
