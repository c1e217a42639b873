WITH boxed AS (
    SELECT *,
           quantile_cont(beds_in_use, 0.25) OVER rating AS q1,
           quantile_cont(beds_in_use, 0.5) OVER rating AS median,
           quantile_cont(beds_in_use, 0.75) OVER rating AS q3
    FROM $beds_by_quality
    WHERE beds_in_use IS NOT NULL AND quality_rating IS NOT NULL
    WINDOW rating AS (PARTITION BY quality_rating)
), fenced AS (
    SELECT *, beds_in_use BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM boxed
)
SELECT quality_rating, count(*) AS hospital_count, q1, median, q3,
       min(beds_in_use) FILTER (inside) AS lower_whisker,
       max(beds_in_use) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
