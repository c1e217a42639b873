WITH RECURSIVE folded AS (
    SELECT hospital_pk, zip,
           nullif(translate(trim(COLUMNS('hospital_name|address'), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM hospitals
), links AS (
    SELECT a.hospital_pk AS origin, b.hospital_pk AS linked
    FROM folded a JOIN folded b ON a.zip = b.zip
    WHERE a.hospital_name = b.hospital_name OR a.address = b.address
), reaches AS (
    SELECT hospital_pk, hospital_pk AS reached FROM hospitals
    UNION
    SELECT hospital_pk, linked FROM reaches JOIN links ON reached = origin
)
SELECT hospital_pk, min(reached) AS site_pk, count(*) AS site_size FROM reaches GROUP BY ALL
