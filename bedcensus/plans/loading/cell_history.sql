-- Every value that a cell takes as the rows in `offered` are applied to those in `stored`.
WITH valid AS (
    SELECT target, hospital_pk, key_date, -9223372036854775807 AS turn, 0 AS row_id, cells FROM stored
    UNION ALL
    SELECT target, hospital_pk, key_date, turn, row_id, cells FROM offered WHERE fault IS NULL
), marked AS (
    SELECT *, turn = min(turn) OVER (PARTITION BY target, hospital_pk, key_date) AS is_insert FROM valid
), winners AS (
    FROM marked
    QUALIFY row_number() OVER (PARTITION BY target, hospital_pk, key_date, turn
                               ORDER BY CASE WHEN is_insert THEN row_id ELSE -row_id END) = 1
)
SELECT target, hospital_pk, key_date, turn, unnest(map_entries(cells::MAP(VARCHAR, VARCHAR)), recursive := true)
FROM winners
