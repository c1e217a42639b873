WITH RECURSIVE hot AS (
    SELECT collection_week, floor(4 * lat)::INTEGER AS y, floor(4 * long)::INTEGER AS x,
           count(*) AS hospitals, sum(covid_used) AS cases
    FROM $known_hospital_weeks
    WHERE covid_used IS NOT NULL AND adult_used IS NOT NULL AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
    GROUP BY ALL
    HAVING cases > 0 AND 10 * cases >= sum(adult_used)
), reaches AS (
    SELECT collection_week, y, x, y AS to_y, x AS to_x FROM hot
    UNION
    SELECT r.collection_week, r.y, r.x, hot.y, hot.x
    FROM reaches r JOIN hot ON r.collection_week = hot.collection_week AND abs(hot.y - to_y) <= 1 AND abs(hot.x - to_x) <= 1
), regions AS (
    SELECT collection_week, y, x, min([to_y, to_x]) AS smallest FROM reaches GROUP BY ALL
)
SELECT collection_week, smallest[1] AS cell_y, smallest[2] AS cell_x, count(*) AS cell_count,
       sum(hospitals)::BIGINT AS hospital_count, sum(cases)::DOUBLE AS covid_cases
FROM hot JOIN regions USING (collection_week, y, x)
GROUP BY ALL
