"""Cluster hospitals into peer groups by size and utilisation for like-for-like comparisons."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, log1p

from bedcensus.functions.measures import mean
from bedcensus.schema import ADULT_BEDS, ADULT_USED, ICU_BEDS, PED_BEDS, PK
from bedcensus.sources.scratch import materialize

NUM_PEER_GROUPS = 6
FEATURES = {
    "adult_size": ADULT_BEDS,
    "ped_size": PED_BEDS,
    "icu_size": ICU_BEDS,
    "adult_load": ADULT_USED,
}


def peer_groups(
    beds: DataFrame, groups: int = NUM_PEER_GROUPS, seed: int = 0
) -> DataFrame:
    """Return each hospital's features, ln(1 + mean) of four measures, and its k-means ``peer_group``.

    The features are standardised for clustering so that each has equal weight.
    """
    feature_exprs = (
        log1p(greatest(mean(measure), lit(0.0))).alias(name)
        for name, measure in FEATURES.items()
    )
    features_df = materialize(beds.groupBy(PK).agg(*feature_exprs))
    if features_df.isEmpty():
        return features_df.withColumn("peer_group", lit(0))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="unscaled"
    ).transform(features_df)
    scaled_df = (
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    # The block solver fails when there are fewer distinct hospitals than clusters.
    k_means = KMeans(
        k=groups,
        seed=seed,
        solver="row",
        maxIter=200,
        tol=0.005,
        predictionCol="peer_group",
    )
    return (
        k_means.fit(scaled_df).transform(scaled_df).select(PK, *FEATURES, "peer_group")
    )
