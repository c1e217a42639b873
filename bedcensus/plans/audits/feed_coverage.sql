WITH ids AS (
    SELECT hospital_pk, 'hospitals' AS source FROM hospitals
    UNION SELECT hospital_pk, 'hospital_beds' FROM hospital_beds
    UNION SELECT hospital_pk, 'hospital_quality' FROM hospital_quality
    UNION SELECT hospital_pk, 'hhs_feed' FROM $clean_hhs_feed
    UNION SELECT hospital_pk, 'cms_feed' FROM $clean_cms_feed
), flags AS (
    SELECT bool_or(source = 'hospitals') AS in_hospitals,
           bool_or(source = 'hospital_beds') AS in_hospital_beds,
           bool_or(source = 'hospital_quality') AS in_hospital_quality,
           bool_or(source = 'hhs_feed') AS in_hhs_feed,
           bool_or(source = 'cms_feed') AS in_cms_feed
    FROM ids
    WHERE hospital_pk IS NOT NULL
    GROUP BY hospital_pk
)
SELECT *, count(*) AS hospital_count FROM flags GROUP BY ALL
