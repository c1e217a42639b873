WITH newest AS (
    SELECT feed, hospital_pk, hospital_name, address, city, state, zip::VARCHAR AS zip
    FROM (SELECT 'hhs' AS feed, * FROM $clean_hhs_feed UNION ALL BY NAME SELECT 'cms' AS feed, * FROM $clean_cms_feed)
    WHERE NOT is_bad
    QUALIFY row_number() OVER (PARTITION BY feed, hospital_pk ORDER BY file_id DESC, row_id DESC) = 1
), cells AS (
    SELECT *, translate(trim(content, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM newest UNPIVOT INCLUDE NULLS (content FOR variable IN (hospital_name, address, city, state, zip))
)
SELECT hospital_pk, variable, h.content AS hhs_value, c.content AS cms_value,
       CASE h.folded = c.folded WHEN true THEN 'spelling' WHEN false THEN 'value' ELSE 'one_missing' END AS kind
FROM cells h JOIN cells c USING (hospital_pk, variable)
WHERE h.feed = 'hhs' AND c.feed = 'cms' AND h.content IS DISTINCT FROM c.content
