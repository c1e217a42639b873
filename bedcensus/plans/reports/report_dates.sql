SELECT DISTINCT collection_week, collection_week = max(collection_week) OVER () AS is_default
FROM hospital_beds
ORDER BY collection_week DESC
