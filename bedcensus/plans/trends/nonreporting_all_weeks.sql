WITH histories AS (SELECT hospital_pk, state, list(collection_week) AS weeks FROM $known_hospital_weeks GROUP BY ALL)
SELECT collection_week,
       state,
       count(*) FILTER (list_contains(weeks, collection_week)) AS reported,
       count(*) FILTER (collection_week < list_min(weeks)) AS not_started,
       count(*) FILTER (collection_week BETWEEN list_min(weeks) AND list_max(weeks)
                        AND NOT list_contains(weeks, collection_week)) AS skipped,
       count(*) FILTER (collection_week > list_max(weeks)) AS stopped
FROM histories, (SELECT DISTINCT collection_week FROM hospital_beds)
GROUP BY ALL
