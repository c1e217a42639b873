"""Per-hospital time series: week-over-week changes, outliers and attribute history.

Window partitions and collected arrays hold one row per week for a single hospital, so their size is
bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
    unix_date,
)

from bedcensus.operators.reshape import with_columns_no_pushdown
from bedcensus.operators.temporal import latest_per_key
from bedcensus.schema import (
    ADULT_USED,
    ARRIVAL_ORDER,
    BEDS,
    COVID_USED,
    DECIMAL,
    MEASURES,
    PK,
    SHARED_ATTRIBUTES,
    WEEK,
)

# Outlier detection: the minimum number of non-null values per series, and the threshold in median absolute deviations.
MIN_SERIES_LENGTH = 8
OUTLIER_THRESHOLD = 10

_FIXED_POINT_SCALE = 1_000_000


def week_over_week(beds: DataFrame) -> DataFrame:
    """Compute the change from exactly a week earlier and the four-calendar-week mean of adult and COVID beds in use."""
    window_spec = f"PARTITION BY {PK} ORDER BY day"
    four_weeks = f"({window_spec} RANGE BETWEEN 21 PRECEDING AND CURRENT ROW)"
    previous_week = f"({window_spec} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    metric_exprs = []
    for name, measure in (("adult", ADULT_USED), ("covid", COVID_USED)):
        change = f"double({measure} - max({measure}) OVER {previous_week})"
        mean = f"try_divide(double(sum({measure}) OVER {four_weeks}), count({measure}) OVER {four_weeks})"
        metric_exprs += [f"{change} AS {name}_change", f"{mean} AS {name}_mean_4w"]
    return beds.withColumn("day", unix_date(WEEK)).selectExpr(
        PK, WEEK, *metric_exprs, f"count(*) OVER {four_weeks} AS weeks_present"
    )


def unusual_reports(beds: DataFrame) -> DataFrame:
    """Detect outliers per hospital and measure using the median absolute deviation (MAD), returned as ``spread``.

    Fixed-point arithmetic keeps the comparison exact. Values are scaled to integer millionths, and each
    median is stored as the sum of the two middle values, which scales the median by 2 and the MAD by 4.
    """

    def doubled_median_sql(sorted_array: str) -> str:
        return f"{sorted_array}[(size({sorted_array}) - 1) div 2] + {sorted_array}[size({sorted_array}) div 2]"

    scaled_measures = ", ".join(
        f"bigint({measure} * {_FIXED_POINT_SCALE}) AS {measure}" for measure in MEASURES
    )
    histories = beds.groupBy(PK).agg(
        expr(f"collect_list(struct({WEEK}, {scaled_measures})) AS history")
    )
    measure_structs = ", ".join(
        f"struct('{measure}' AS variable, history.{measure} AS figures)"
        for measure in MEASURES
    )
    series = histories.selectExpr(
        PK, f"history.{WEEK} AS weeks", f"inline(array({measure_structs}))"
    )

    series = with_columns_no_pushdown(
        series, {"ordered": expr("sort_array(array_compact(figures))")}
    )
    series = series.filter(f"size(ordered) >= {MIN_SERIES_LENGTH}")
    series = series.withColumn("median_x2", expr(doubled_median_sql("ordered")))
    series = with_columns_no_pushdown(
        series,
        {"gaps": expr("sort_array(transform(ordered, x -> abs(2 * x - median_x2)))")},
    )
    series = series.selectExpr(
        "*",
        f"{doubled_median_sql('gaps')} AS spread_x4",
        f"try_multiply(spread_x4, {OUTLIER_THRESHOLD}) AS limit_x4",
    )

    outlier_series = series.filter(
        "spread_x4 > 0 AND 2 * element_at(gaps, -1) > limit_x4"
    )
    observations = outlier_series.selectExpr(
        "*", f"inline(arrays_zip(weeks, figures)) AS ({WEEK}, figure)"
    )
    return observations.filter("2 * abs(2 * figure - median_x2) > limit_x4").selectExpr(
        PK,
        WEEK,
        "variable",
        f"cast(figure * 0.000001 AS {DECIMAL}) AS value",
        f"median_x2 / {2 * _FIXED_POINT_SCALE} AS median_value",
        f"spread_x4 / {4 * _FIXED_POINT_SCALE} AS spread",
    )


def build_attribute_history(hhs_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of names and addresses by report week, since the hospital table overwrites them."""
    valid_rows = hhs_rows.filter("NOT is_bad").dropna(subset=list(BEDS.keys))
    deduplicated = latest_per_key(
        valid_rows.select(*BEDS.keys, *ARRIVAL_ORDER, *SHARED_ATTRIBUTES), BEDS.keys
    )

    hospital_window = Window.partitionBy(PK).orderBy(WEEK)
    attributes = struct(*SHARED_ATTRIBUTES)
    # A version's week count is weeks_left at its start minus weeks_left at the start of the next version.
    weeks_left = (
        count("*").over(Window.partitionBy(PK)) - row_number().over(hospital_window) + 1
    )
    version_starts = deduplicated.withColumns(
        {
            "is_start": ~attributes.eqNullSafe(lag(attributes).over(hospital_window)),
            "weeks_left": weeks_left,
        }
    ).filter("is_start")
    return version_starts.select(
        PK,
        row_number().over(hospital_window).alias("version"),
        *SHARED_ATTRIBUTES,
        col(WEEK).alias("valid_from"),
        lead(WEEK).over(hospital_window).alias("valid_to"),
        (col("weeks_left") - lead("weeks_left", default=0).over(hospital_window)).alias(
            "weeks_seen"
        ),
    )
