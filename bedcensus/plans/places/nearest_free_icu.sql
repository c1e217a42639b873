WITH units AS (
    FROM $known_hospital_weeks
    WHERE collection_week = DATE '2022-10-07' AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
), full_units AS (
    FROM units WHERE icu_beds > 0 AND icu_used >= icu_beds
), nearest AS (
    SELECT a.hospital_pk, b.hospital_pk AS nearest_pk,
           2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ** 2))) AS distance_km,
           (b.icu_beds - b.icu_used)::DOUBLE AS free_icu_beds
    FROM full_units a, units b
    WHERE b.icu_beds - b.icu_used >= 1 AND distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY a.hospital_pk ORDER BY round(distance_km, 6), b.hospital_pk) = 1
)
SELECT hospital_pk, nearest_pk, distance_km, free_icu_beds FROM full_units LEFT JOIN nearest USING (hospital_pk)
