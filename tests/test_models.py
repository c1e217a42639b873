"""Tests for the models: accuracy on held-out weeks and hospitals, data leakage, and edge cases."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat_ws, expr, when

from bedcensus.plans.dates import TRAINING_CUTOFF
from bedcensus.plans.models import forecast, peers, queries, rating, silence, unreported
from bedcensus.schema import (
    ADULT_USED,
    BEDS,
    HOSPITALS,
    PK,
    QUALITY,
    RATING,
    WAREHOUSE_TABLES,
    WEEK,
)
from bedcensus.sources.tables import read_table, read_tables
from bedcensus.specs import render_spec_sql
from tests import support
from tests.support import assert_rows, bed_row, day, connect_duckdb, make_df, hospital


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    return str(data_root / request.param)


def to_pandas_by_hospital(df):
    return pd.DataFrame(df.collect(), columns=df.columns).set_index(PK)


def read_holdout_week(folder):
    beds = pd.read_parquet(f"{folder}/{BEDS.name}.parquet")
    return beds[beds[WEEK] == TRAINING_CUTOFF + timedelta(weeks=1)].set_index(PK)


def roc_auc(scores, labels):
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_forecast_beats_last_value_baseline(spark, sample):
    result = to_pandas_by_hospital(queries.forecast_beds_used(spark, sample))
    actual = read_holdout_week(sample)[ADULT_USED].astype(float)

    def smoothed_smape(predicted):
        return (
            (predicted - actual).abs() / (predicted.abs() + actual.abs() + 1)
        ).mean()

    assert smoothed_smape(result.forecast) <= 0.95 * smoothed_smape(result.last_used)


def test_miss_probability_beats_last_week_baseline_auc_and_is_calibrated(spark, sample):
    result = to_pandas_by_hospital(queries.predict_nonreporting(spark, sample))
    missed = ~result.index.isin(read_holdout_week(sample).index)
    auc_gain = roc_auc(result.miss_probability, missed) - roc_auc(
        result.missed_last_week, missed
    )
    assert auc_gain > (0.02 if len(result) >= 5000 else 0)
    assert abs(result.miss_probability.mean() - missed.mean()) <= 0.05


def test_miss_probabilities_are_stable_when_hospitals_are_replicated(spark, data_root):
    beds = read_table(spark, data_root / "sf0.1", BEDS)
    replicated_beds = beds.withColumn(
        "copy", expr("explode(sequence(1, 30))")
    ).withColumn(PK, concat_ws("/", PK, "copy"))
    original_means, replicated_means = (
        silence.predict_nonreporting(df, TRAINING_CUTOFF)
        .groupBy("missed_last_week")
        .avg("miss_probability")
        for df in (beds, replicated_beds)
    )
    assert dict(replicated_means.collect()) == pytest.approx(
        dict(original_means.collect()), abs=0.005
    )


def test_predicted_rating_beats_mean_baseline_rmse(spark, sample):
    rated = to_pandas_by_hospital(queries.predict_quality_rating(spark, sample)).dropna(
        subset="known_rating"
    )
    rmse = np.sqrt(((rated.predicted_rating - rated.known_rating) ** 2).mean())
    assert rmse <= 0.75 * rated.known_rating.std(ddof=0)


def test_peer_clusters_are_compact_and_converged(spark, sample):
    result = to_pandas_by_hospital(queries.cluster_hospital_peers(spark, sample))
    features = result[list(peers.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    clusters = scaled.groupby(result.peer_group)
    assigned_sq_dist = ((scaled - clusters.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((scaled.to_numpy()[:, None] - clusters.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.98
    assert assigned_sq_dist.sum() <= 0.25 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(
    "model", [forecast.forecast_beds_used, silence.predict_nonreporting]
)
def test_models_ignore_weeks_after_cutoff(spark, data_root, model):
    beds = read_table(spark, data_root / "sf0.001", BEDS)
    assert_rows(
        model(beds, day("09-02")),
        model(beds.where(col(WEEK) <= day("09-02")), day("09-02")),
    )


def test_hospital_rating_does_not_leak_into_its_own_prediction(spark, data_root):
    hospitals, beds, quality = read_tables(
        spark, data_root / "sf0.001", *WAREHOUSE_TABLES
    )
    baseline = to_pandas_by_hospital(rating.predict_rating(hospitals, beds, quality))
    pk = baseline.known_rating.idxmax()
    perturbed_quality = quality.withColumn(
        RATING, when(col(PK) == pk, 1).otherwise(col(RATING))
    )
    abs_diff = (
        to_pandas_by_hospital(rating.predict_rating(hospitals, beds, perturbed_quality))
        - baseline
    ).predicted_rating.abs()
    assert abs_diff[pk] < 1e-9 < abs_diff.max()


@pytest.mark.parametrize(
    "query, exact_part, limits",
    [
        (queries.forecast_beds_used, "last_used_beds", (0, 1e12)),
        (queries.predict_nonreporting, "weeks_reported", (0, 1)),
        (queries.predict_quality_rating, "known_ratings", (1, 5)),
        (queries.cluster_hospital_peers, "peer_features", (0, 5)),
    ],
)
def test_exact_columns_match_spec_and_predictions_are_in_range(
    spark, tables_folder, query, exact_part, limits
):
    rows = query(spark, tables_folder).collect()
    assert_rows(
        [row[:-1] for row in rows],
        connect_duckdb(tables_folder).sql(render_spec_sql(exact_part)).fetchall(),
    )
    assert all(limits[0] <= row[-1] <= limits[1] for row in rows)


@pytest.mark.parametrize(
    "count, weeks", [(1, ["10-14"]), (30, ["09-30", "10-07", "10-14"])]
)
def test_models_handle_identical_hospitals(spark, count, weeks):
    ids = [f"H{n}" for n in range(count)]
    beds = make_df(
        spark, BEDS, [bed_row(pk, week, adult_used=7) for pk in ids for week in weeks]
    )
    hospitals = make_df(spark, HOSPITALS, map(hospital, ids))
    quality = make_df(spark, QUALITY, [support.rating(pk, "01-01", 3) for pk in ids])
    forecasts = forecast.forecast_beds_used(beds, TRAINING_CUTOFF).collect()
    assert [row.forecast for row in forecasts] == [pytest.approx(7)] * count
    assert all(
        row.miss_probability <= 0.5
        for row in silence.predict_nonreporting(beds, TRAINING_CUTOFF).collect()
    )
    assert {
        row.predicted_rating
        for row in rating.predict_rating(hospitals, beds, quality).collect()
    } == {3}
    assert len({row.peer_group for row in peers.peer_groups(beds).collect()}) == 1


def test_models_handle_two_weeks_of_history(spark):
    rows = [bed_row(f"H{n}", "10-07", adult_used=n) for n in range(9)]
    beds = make_df(
        spark,
        BEDS,
        rows + [bed_row(f"H{n}", "10-14", adult_used=5) for n in range(4, 12)],
    )
    assert (
        sum(
            0 <= row.forecast < 20
            for row in forecast.forecast_beds_used(beds, TRAINING_CUTOFF).collect()
        )
        == 12
    )
    predictions = silence.predict_nonreporting(beds, TRAINING_CUTOFF).collect()
    assert sum(0 < row.miss_probability < 1 for row in predictions) == 12


def test_fewer_hospitals_than_clusters_yields_singleton_clusters(spark):
    beds = [
        bed_row(f"H{n}", "10-14", adult_beds=n, ped_beds=n, icu_beds=n, adult_used=n)
        for n in (1, 20, 900)
    ]
    assert (
        len(
            {
                row.peer_group
                for row in peers.peer_groups(make_df(spark, BEDS, beds)).collect()
            }
        )
        == 3
    )


def test_gap_estimates_match_iterative_proportional_fitting(spark, tables_folder):
    beds = pd.read_parquet(f"{tables_folder}/{BEDS.name}.parquet").astype(
        {ADULT_USED: float}
    )
    pivoted = beds[beds[ADULT_USED] > 0].pivot(
        index=PK, columns=WEEK, values=ADULT_USED
    )
    beds_used = pivoted.fillna(0).to_numpy()
    observed = pivoted.notna().to_numpy(dtype=bool)
    week_factors = np.ones(len(pivoted.columns))
    for _ in range(2000):
        hospital_factors = beds_used.sum(axis=1) / (observed @ week_factors)
        week_factors = beds_used.sum(axis=0) / (hospital_factors @ observed)
    gaps = (
        ~observed
        & (observed.cumsum(axis=1) > 0)
        & (observed[:, ::-1].cumsum(axis=1)[:, ::-1] > 0)
    )
    columns = (
        observed.sum(axis=0),
        beds_used.sum(axis=0),
        gaps.sum(axis=0),
        hospital_factors @ gaps * week_factors,
    )
    expected = zip(pivoted.columns, *(column.tolist() for column in columns))
    assert_rows(queries.estimate_unreported_beds(spark, tables_folder), expected)


def test_imputes_gap_when_weeks_are_sparsely_connected(spark):
    weeks = [day("01-07") + timedelta(weeks=offset) for offset in range(12)]
    rows = [
        bed_row(
            f"H{first_week}",
            weeks[week],
            adult_used=(1, 200)[first_week % 2] * (week + 1),
        )
        for first_week in range(11)
        for week in (first_week, first_week + 1)
    ]
    rows += [
        bed_row("gappy", weeks[week], adult_used=3 * (week + 1)) for week in (4, 6)
    ]
    rows.append(bed_row("apart", "12-30", adult_used=1))
    estimates = unreported.estimate_unreported(make_df(spark, BEDS, rows)).where(
        "gap_hospitals > 0"
    )
    assert [(row[WEEK], row.estimated_beds) for row in estimates.collect()] == [
        (weeks[5], pytest.approx(18, rel=1e-7))
    ]
