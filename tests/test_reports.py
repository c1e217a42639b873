"""Test the weekly report on six synthetic hospitals against hand-calculated results."""

import pytest

from bedcensus.plans.reports import adhoc, publishing, queries
from bedcensus.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    bed_row,
    day,
    hospital,
    rating,
    settings,
    to_tuples,
    write_tables,
)


def week(pk, date, *metrics):
    return bed_row(
        pk,
        date,
        **dict(
            zip(
                ("adult_beds", "ped_beds", "adult_used", "ped_used", "covid_used"),
                metrics,
            )
        )
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("six_hospitals"),
        hospitals=[
            hospital("H1", "Alpha", city="Erie", state="PA", lat=42.0, long=-80.0),
            hospital("H2", "Beta", city="Erie", state="PA", lat=42.2, long=-80.2),
            hospital("H3", "Gamma", city="Akron", state="OH", lat=41.0, long=-81.5),
            hospital("H4", "Delta", city="Akron", state="OH"),
            hospital("H5", "Echo", city="Kent", state="OH"),
            hospital("H6", "Foxtrot", city="Kent", state="OH", lat=41.2, long=-81.4),
        ],
        hospital_beds=[
            week("H1", "09-09", 100, 10, 50, 5, 4),
            week("H3", "09-16", 40, 0, 10, 0, 1),
            week("H1", "10-07", 100.5, 10, 60, 4.5, 2.5),
            week("H2", "10-07", 50, None, 20, None, 6.5),
            week("H6", "10-07", 0, 0, 0, 0, None),
            week("H4", "10-14", 30, None, 15, None, 3),
        ],
        hospital_quality=[
            rating("H1", "2021-07-01", 2),
            rating("H1", "01-01", 4),
            rating("H1", "10-15", 5),
            rating("H2", "2021-07-01", 3),
            rating("H6", "01-01", 1),
        ],
    )


def test_report_dates_are_sorted_newest_first(spark, folder):
    expected = [
        (day("10-14"), True),
        (day("10-07"), False),
        (day("09-16"), False),
        (day("09-09"), False),
    ]
    assert to_tuples(queries.report_dates(spark, folder)) == expected


def test_records_loaded_includes_report_week_without_filling_gaps(spark, folder):
    assert to_tuples(queries.records_loaded(spark, folder)) == [
        (day("09-09"), 1),
        (day("09-16"), 1),
        (day("10-07"), 3),
    ]


def test_bed_summary_uses_21_day_lookback_and_rounds_half_up(spark, folder):
    expected = [(day("10-07"), 151, 10, 80, 5, 9), (day("09-16"), 40, 0, 10, 0, 1)]
    assert to_tuples(queries.bed_summary(spark, folder)) == expected


def test_beds_by_quality_ignores_later_ratings_and_keeps_null_ratios(spark, folder):
    assert_rows(
        queries.beds_by_quality(spark, folder), [(64.5 / 175, 4, "H1"), (None, 3, "H2")]
    )


def test_box_stats_for_single_value_equal_that_value(spark, folder):
    assert_rows(
        queries.box_stats_by_rating(spark, folder), [(4, 1, *[64.5 / 175] * 5, 0)]
    )


def test_trend_sums_metrics_independently_and_ignores_report_date(spark, folder):
    expected = [
        (day("09-09"), 55, 4),
        (day("09-16"), 10, 1),
        (day("10-07"), 84.5, 9),
        (day("10-14"), None, 3),
    ]
    assert to_tuples(queries.beds_used_trend(spark, folder)) == expected


def test_covid_map_excludes_cities_with_null_count(spark, folder):
    expected = [(42.1, -80.1, "Erie", "PA", 9.0, "Erie, PA<br>COVID Cases: 9.0", 4.5)]
    assert_rows(queries.covid_by_city(spark, folder), expected)


def test_nonreporting_hospital_last_report_can_be_after_report_date(spark, folder):
    assert to_tuples(queries.nonreporting_hospitals(spark, folder)) == [
        ("Delta", day("10-14")),
        ("Gamma", day("09-16")),
    ]


def test_utilization_excludes_locations_with_zero_or_null_total(spark, folder):
    expected = [
        (day("09-09"), "Erie, PA", 55 / 165),
        (day("09-16"), "Akron, OH", 10 / 50),
        (day("10-07"), "Erie, PA", 84.5 / 245),
    ]
    actual_df = queries.utilization_over_time(spark, folder).select(
        "collection_week", "addr", "utilization"
    )
    assert_rows(actual_df, expected, ordered=True)


def test_republishing_overwrites_only_that_report_date(spark, folder):
    warehouse = Warehouse.create(spark, adopt=folder)
    latest_report = publishing.publish_weekly_report(warehouse)
    for _ in range(2):
        earlier_report = publishing.publish_weekly_report(warehouse, day("10-07"))
    assert latest_report.as_of == day("10-14")
    assert [row.row_count for row in latest_report.contents().collect()] == [
        4,
        2,
        0,
        4,
        1,
        4,
        3,
    ]
    assert [row.row_count for row in earlier_report.contents().collect()] == [
        3,
        2,
        2,
        4,
        1,
        2,
        3,
    ]
    assert_rows(
        earlier_report.read("covid_by_city"), queries.covid_by_city(spark, folder)
    )


def test_published_reports_preserve_row_order_across_multiple_files(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        published = publishing.publish_weekly_report(
            Warehouse.create(spark, adopt=sample_dir), day("10-07")
        )
    reopened = Warehouse(spark, published.warehouse.root)
    for report in (
        "records_loaded",
        "bed_summary",
        "beds_used_trend",
        "nonreporting_hospitals",
        "utilization_over_time",
    ):
        stored_df = reopened.read(published.dataset_name(report))
        assert len(stored_df.inputFiles()) > 1
        assert_rows(
            stored_df, getattr(queries, report)(spark, sample_dir), ordered=True
        )


def test_sql_parameters_are_bound_not_interpolated(spark, folder):
    assert_rows(
        queries.sql_with_params(spark, folder, as_of=day("09-09")), [("PA", 4, 1, 4.0)]
    )
    tables = Warehouse.create(spark, adopt=folder).tables()
    statement = "SELECT hospital_pk FROM hospitals WHERE hospital_name = :name"
    assert to_tuples(adhoc.run_sql(tables, statement, {"name": "Beta"})) == [("H2",)]
    # Simulate a SQL injection attempt.
    assert adhoc.run_sql(tables, statement, {"name": "x' OR '1' = '1"}).isEmpty()
