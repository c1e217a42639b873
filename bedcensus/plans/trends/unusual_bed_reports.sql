-- Two more decimal places keep both medians exact.
WITH centred AS (
    SELECT *, count(*) OVER series AS series_length, median(value::DECIMAL(30, 8)) OVER series AS middle
    FROM $unpivot_bed_measures
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY hospital_pk, variable)
), measured AS (
    SELECT *, median(abs(value - middle)) OVER (PARTITION BY hospital_pk, variable) AS usual FROM centred
)
SELECT hospital_pk, collection_week, variable, value, middle::DOUBLE AS median_value, usual::DOUBLE AS spread
FROM measured
WHERE series_length >= 8 AND usual > 0 AND abs(value - middle) > 10 * usual
