"""Test that sketch-based queries match exact results within their documented error bounds."""

import math

from bedcensus.plans.audits.queries import (
    approx_repeated_keys,
    approx_reporting_hospitals,
)
from bedcensus.plans.trends.queries import approx_use_quartiles
from bedcensus.specs import render_spec_sql
from tests.support import connect_duckdb


def test_quartile_estimates_are_within_one_percent_rank_error(spark, tables_folder):
    exact = connect_duckdb(tables_folder).sql(render_spec_sql("sorted_use_ratios"))
    ratios = {row[:3]: row[3] for row in exact.fetchall()}
    estimates = approx_use_quartiles(spark, tables_folder).collect()
    assert len(estimates) == len(ratios)
    for row in estimates:
        values = ratios[row[:3]]
        n = len(values)
        assert row.hospital_count == n and row.q1 <= row.median <= row.q3
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            min_rank = max(1, math.floor((p - 0.01) * n))
            max_rank = min(n, math.ceil((p + 0.01) * n) + 1)
            assert (
                values[min_rank - 1] - 1e-12 <= estimate <= values[max_rank - 1] + 1e-12
            )


def test_hospital_estimates_are_within_five_percent_and_row_counts_exact(
    spark, tables_folder
):
    exact = connect_duckdb(tables_folder).sql(
        render_spec_sql("exact_reporting_hospitals")
    )
    counts = {row[:3]: row[3:] for row in exact.fetchall()}
    estimates = approx_reporting_hospitals(spark, tables_folder).collect()
    assert len(estimates) == len(counts)
    for row in estimates:
        row_count, hospital_count = counts[row[:3]]
        assert row.row_count == row_count and abs(
            row.hospital_estimate - hospital_count
        ) <= max(2, 0.05 * hospital_count)


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, tables_folder
):
    exact = connect_duckdb(tables_folder).sql(render_spec_sql("exact_value_counts"))
    counts = {row[:2]: row[2:] for row in exact.fetchall()}
    heavy_hitters = {
        row[:2]: row for row in approx_repeated_keys(spark, tables_folder).collect()
    }
    assert set(heavy_hitters) >= {
        key
        for key, (row_count, field_rows) in counts.items()
        if row_count > 0.01 * field_rows
    }
    for key, row in heavy_hitters.items():
        row_count, field_rows = counts[key]
        assert row.field_rows == field_rows and row_count >= 0.005 * field_rows
        assert abs(row.estimated_rows - row_count) <= 0.005 * field_rows
