WITH weeks AS (
    SELECT hospital_pk, collection_week, struct_pack(hospital_name, address, city, state, zip) AS attributes
    FROM $clean_hhs_feed
    WHERE NOT is_bad AND hospital_pk IS NOT NULL AND collection_week IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hospital_pk, collection_week ORDER BY file_id DESC, row_id DESC) = 1
), marked AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS starts
    FROM weeks
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY hospital_pk ORDER BY collection_week))::INTEGER AS version
    FROM marked
), versions AS (
    SELECT hospital_pk, version, attributes, min(collection_week) AS valid_from, count(*) AS weeks_seen
    FROM numbered
    GROUP BY ALL
)
SELECT hospital_pk, version, attributes.*, valid_from,
       lead(valid_from) OVER (PARTITION BY hospital_pk ORDER BY version) AS valid_to, weeks_seen
FROM versions
