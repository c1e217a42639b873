"""Predict each hospital's quality rating from its categorical attributes and bed utilization."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by

from bedcensus.plans.trends.capacity import HOSPITAL_DIMENSIONS
from bedcensus.schema import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_USED,
    ICU_BEDS,
    ICU_USED,
    PED_BEDS,
    PED_USED,
    PK,
    RATING,
    RECORD_DATE,
)
from bedcensus.session import run_concurrently
from bedcensus.sources.scratch import materialize

LOWEST_RATING, HIGHEST_RATING = 1, 5
NUM_FOLDS = 5
# Feature hashing handles any number of categories without collecting a vocabulary.
NUM_HASH_BUCKETS = 1 << 14

# Maps each ratio feature to its (numerator, denominator) columns.
_RATIO_FEATURES = {
    "adult_occupancy": (ADULT_USED, ADULT_BEDS),
    "pediatric_occupancy": (PED_USED, PED_BEDS),
    "icu_occupancy": (ICU_USED, ICU_BEDS),
    "icu_share": (ICU_BEDS, ADULT_BEDS),
    "covid_share": (COVID_USED, ADULT_USED),
}
_NUMERIC_FEATURES = ["log_size", *_RATIO_FEATURES]


def predict_rating(
    hospitals: DataFrame, beds: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return each hospital's latest rating (null if out of range) and its ``predicted_rating``.

    Hospitals are assigned to folds by a hash of their ID. Each fold is scored by a ridge regression trained on the
    other folds, which prevents label leakage and makes comparing known and predicted ratings a valid evaluation.
    """
    features_df = materialize(_build_hospital_features(hospitals, beds, quality))
    if features_df.isEmpty():
        return features_df.selectExpr(
            PK, "known_rating", "double(NULL) AS predicted_rating"
        )
    encoded_df = HashingTF(
        inputCol="traits", outputCol="trait_flags", numFeatures=NUM_HASH_BUCKETS
    ).transform(features_df)
    assembled_df = VectorAssembler(
        inputCols=["trait_flags", *_NUMERIC_FEATURES], outputCol="features"
    ).transform(encoded_df)

    def predict_fold(fold: int) -> DataFrame:
        train_df = assembled_df.filter(f"fold <> {fold} AND known_rating IS NOT NULL")
        holdout_df = assembled_df.filter(f"fold = {fold}")
        if train_df.isEmpty():
            return holdout_df.withColumn(
                "prediction", lit((LOWEST_RATING + HIGHEST_RATING) / 2)
            )
        regression = LinearRegression(
            labelCol="known_rating", solver="l-bfgs", regParam=0.01, tol=1e-4
        )
        return regression.fit(train_df).transform(holdout_df)

    fold_predictions = run_concurrently(
        hospitals.sparkSession,
        [partial(predict_fold, fold) for fold in range(NUM_FOLDS)],
    )
    clamped_rating = f"least(greatest(prediction, {LOWEST_RATING}), {HIGHEST_RATING}) AS predicted_rating"
    return reduce(
        DataFrame.union,
        (df.selectExpr(PK, "known_rating", clamped_rating) for df in fold_predictions),
    )


def _build_hospital_features(
    hospitals: DataFrame, beds: DataFrame, quality: DataFrame
) -> DataFrame:
    # Exclude weeks where the numerator far exceeds the denominator, as these are data entry errors.
    ratio_aggs = (
        expr(
            f"avg(IF({numerator} BETWEEN 0 AND 2 * {denominator}, try_divide(double({numerator}), {denominator}), NULL)) AS {name}"
        )
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    )
    bed_features_df = beds.groupBy(PK).agg(
        expr(f"avg(log1p({ADULT_BEDS})) AS log_size"), *ratio_aggs
    )
    ratings_df = quality.groupBy(PK).agg(
        max_by(RATING, RECORD_DATE).alias("known_rating")
    )
    categorical_exprs = [
        f"concat_ws('=', '{dimension}', string({dimension}))"
        for dimension in HOSPITAL_DIMENSIONS
    ]
    categorical_exprs += [
        f"IF({feature} IS NULL, 'no {feature}', NULL)" for feature in _NUMERIC_FEATURES
    ]
    return (
        hospitals.join(bed_features_df, PK, "left")
        .join(
            ratings_df.filter(
                col("known_rating").between(LOWEST_RATING, HIGHEST_RATING)
            ),
            PK,
            "left",
        )
        .selectExpr(
            PK,
            "known_rating",
            f"pmod(xxhash64({PK}), {NUM_FOLDS}) AS fold",
            f"array_compact(array({', '.join(categorical_exprs)})) AS traits",
            *(f"coalesce({feature}, 0) AS {feature}" for feature in _NUMERIC_FEATURES),
        )
    )
