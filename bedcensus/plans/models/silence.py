"""Predict which hospitals are likely to miss the next report, so that they can be reminded."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lead, lit, row_number

from bedcensus.operators.temporal import distinct_dates, up_to, with_week_number
from bedcensus.schema import PK, WEEK
from bedcensus.sources.scratch import materialize

# Per-hospital counts: reports to date, weeks missed between reports, and weeks since the last report.
_REPORTING_COUNT_COLUMNS = ["reported", "skipped", "silent"]
# Log odds of missing a report, smoothed with a prior of 0.5 misses in ten weeks.
_SKIP_LOG_ODDS = "ln((skipped + 0.5D) / (reported + 9))"
_FEATURES = (
    *(f"silent >= {weeks}" for weeks in (1, 2, 3, 5)),
    _SKIP_LOG_ODDS,
    f"IF(silent > 0, {_SKIP_LOG_ODDS}, 0)",
    "1 / reported",
)


def predict_nonreporting(beds: DataFrame, as_of: date) -> DataFrame:
    """Return the probability of missing the next week's report for each hospital that has reported by ``as_of``.

    Trains a logistic regression on each hospital's reporting counts in every past week, labeled with whether
    it missed the following week.
    """
    history_df = up_to(beds, WEEK, as_of)
    weeks = distinct_dates(history_df, WEEK)
    indexed_df = with_week_number(history_df, WEEK, weeks)
    hospital_window = Window.partitionBy(PK).orderBy("week_number")
    report_count = row_number().over(hospital_window)
    # ``wait`` is the number of weeks until the next report or, if there is none, the first week after the history.
    reports_df = indexed_df.withColumns(
        {
            "reported": report_count,
            "skipped": col("week_number")
            - first("week_number").over(hospital_window)
            + 1
            - report_count,
            "wait": lead("week_number", default=len(weeks)).over(hospital_window)
            - col("week_number"),
        }
    ).withColumn("is_newest", expr(f"week_number + wait = {len(weeks)}"))

    # Each week of ``wait`` is an example, labeled a miss unless a report follows. The final week has no label yet.
    # Identical examples are common, so grouping them with weights keeps the training set small at any scale.
    train_df = materialize(
        reports_df.groupBy("reported", "skipped", "wait", "is_newest")
        .count()
        .selectExpr("*", "explode(sequence(0, wait - 1)) AS silent")
        .filter("NOT (is_newest AND silent = wait - 1)")
        .groupBy(*_REPORTING_COUNT_COLUMNS, expr("double(silent < wait - 1) AS label"))
        .agg(F.sum("count").alias("weight"))
    )
    latest_df = reports_df.filter("is_newest").withColumn("silent", col("wait") - 1)
    return _fit_and_score(train_df, latest_df).select(
        PK,
        col("reported").cast("bigint").alias("weeks_reported"),
        (col(WEEK) != lit(as_of)).alias("missed_last_week"),
        "miss_probability",
    )


def _fit_and_score(train_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    example_count, miss_count = (
        train_df.selectExpr("sum(weight)", "sum(weight * label)")
        .toDF("seen", "missed")
        .fillna(0)
        .first()
    )
    if miss_count in (0, example_count):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed overall miss rate.
        return latest_df.withColumn(
            "miss_probability", lit((miss_count + 1) / (example_count + 2))
        )
    features = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in _FEATURES)})")
    )
    model = LogisticRegression(weightCol="weight", regParam=1 / example_count).fit(
        train_df.withColumn("features", features)
    )
    scored_df = model.transform(latest_df.withColumn("features", features))
    return scored_df.withColumn(
        "miss_probability", vector_to_array(col("probability"))[1]
    )
