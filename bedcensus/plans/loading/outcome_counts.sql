SELECT file_id,
       target,
       count(*) FILTER (action = 'insert' AND reason IS NULL) AS inserted,
       count(*) FILTER (action = 'update' AND reason IS NULL) AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged,
       count(reason) AS rejected
FROM $row_outcomes
GROUP BY ALL
