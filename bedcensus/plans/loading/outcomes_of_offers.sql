-- What becomes of each row in `offered`, starting from the rows in `stored`.
WITH new_cells AS (
    SELECT * EXCLUDE (cells), unnest(map_entries(cells::MAP(VARCHAR, VARCHAR)), recursive := true) FROM offered
), compared AS (
    SELECT feed, row_id, file_id, n.target, n.hospital_pk, n.key_date, fault,
           bool_or(was.key IS NOT NULL) AS is_present,
           bool_or(was.value IS DISTINCT FROM n.value) AS differs
    FROM new_cells n
    ASOF LEFT JOIN $cell_history was
        ON n.target = was.target AND n.hospital_pk = was.hospital_pk AND n.key_date = was.key_date
       AND n.key = was.key AND n.turn > was.turn
    GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN NOT is_present THEN 'insert'
                WHEN bool_or(differs OR fault = 'bad_value') OVER same_key THEN 'update'
                ELSE 'unchanged' END AS action,
           min(row_id) FILTER (fault IS NULL) OVER same_key AS first_valid
    FROM compared
    WINDOW same_key AS (PARTITION BY feed, file_id, target, hospital_pk, key_date)
)
SELECT feed, row_id, file_id, target, hospital_pk, key_date, action,
       CASE WHEN action = 'unchanged' THEN NULL
            WHEN fault IS NOT NULL THEN fault
            WHEN action = 'insert' AND row_id > first_valid THEN 'duplicate_key' END AS reason
FROM judged
