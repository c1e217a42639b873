"""Test trend and audit queries on synthetic hospitals against hand-calculated results."""

from datetime import datetime, timedelta

from bedcensus.plans.audits.queries import bed_change_set
from bedcensus.plans.loading.queries import weekly_total_vintages
from bedcensus.plans.reports.queries import box_stats_by_rating
from bedcensus.plans.steps import loading as steps
from bedcensus.plans.trends import queries
from bedcensus.schema import ADULT_BEDS, PK
from tests.support import (
    assert_rows,
    bed_row,
    day,
    hhs_row,
    hospital,
    feed_file_row,
    rating,
    write_tables,
)

# No hospital reports for 09-16, so it does not count as a report week.
REPORTED_WEEKS = {
    "steady": ["09-02", "09-09", "09-23", "09-30", "10-07"],
    "skipping": ["09-02", "09-30"],
    "late": ["09-23", "10-07"],
}


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark, tmp_path):
    # In units of 1/128, the quartiles are 24 and 32, so the IQR fences are 12 and 44. A value on a fence is not an outlier.
    used_by_rating = {4: [11, 12, 24, 26, 28, 30, 32, 40, 45], 2: [0, 8, 16, 64]}
    rows = [
        (f"{stars}-{count}", stars, count)
        for stars, counts in used_by_rating.items()
        for count in counts
    ]
    folder = write_tables(
        tmp_path,
        hospitals=[hospital(pk) for pk, *_ in rows],
        hospital_beds=[
            bed_row(
                pk, "10-07", adult_used=n, ped_used=0, adult_beds=128 - n, ped_beds=0
            )
            for pk, _, n in rows
        ],
        hospital_quality=[rating(pk, "01-01", stars) for pk, stars, _ in rows],
    )
    expected = [
        (4, 9, *(n / 128 for n in (24, 28, 32, 12, 40)), 2),
        (2, 4, *(n / 128 for n in (6, 12, 28, 0, 16)), 1),
    ]
    assert_rows(box_stats_by_rating(spark, folder), expected)


def test_reporting_gap_spans_week_with_no_reports(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        hospital_beds=[
            bed_row(pk, week) for pk, weeks in REPORTED_WEEKS.items() for week in weeks
        ],
    )
    expected = [
        ("skipping", day("09-09"), day("09-23"), 2, day("09-30")),
        ("skipping", day("10-07"), day("10-07"), 1, None),
        ("late", day("09-30"), day("09-30"), 1, day("10-07")),
    ]
    assert_rows(queries.reporting_gaps(spark, folder), expected)


def test_known_hospitals_are_classified_as_reported_not_started_skipped_or_stopped(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        hospitals=[hospital(pk) for pk in ("skipping", "late", "never")],
        hospital_beds=[
            bed_row(pk, week) for pk, weeks in REPORTED_WEEKS.items() for week in weeks
        ],
    )
    status_counts = [
        (1, 1, 0, 0),
        (0, 1, 1, 0),
        (1, 0, 1, 0),
        (1, 0, 1, 0),
        (1, 0, 0, 1),
    ]
    expected = [
        (day(week), None, *counts)
        for week, counts in zip(REPORTED_WEEKS["steady"], status_counts)
    ]
    assert_rows(queries.nonreporting_all_weeks(spark, folder), expected)


def test_week_over_week_change_uses_calendar_weeks_when_week_is_missing(
    spark, tmp_path
):
    used_by_week = dict(zip(REPORTED_WEEKS["steady"], (10, 14, 30, None, 20)))
    folder = write_tables(
        tmp_path,
        hospital_beds=[
            bed_row("H", week, adult_used=n) for week, n in used_by_week.items()
        ],
    )
    stats = [
        (None, 10.0, 1),
        (4.0, 12.0, 2),
        (None, 18.0, 3),
        (None, 22.0, 3),
        (None, 25.0, 3),
    ]
    expected = [
        ("H", day(week), change, mean, None, None, weeks)
        for week, (change, mean, weeks) in zip(used_by_week, stats)
    ]
    assert_rows(queries.week_over_week_change(spark, folder), expected)


def test_outlier_requires_deviation_over_ten_mads_and_sufficient_history(
    spark, tmp_path
):
    # Appending either 110 or 110.5 gives a median of 100 and a median absolute deviation (MAD) of 1.
    baseline = [99, 99, 99, 100, 100, 101, 101]
    series = {
        "at ten": [*baseline, 110],
        "beyond": [*baseline, 110.5],
        "short": [*baseline[1:], 999],
        "flat": [5] * 7 + [999],
    }
    rows = [
        bed_row(pk, day("08-05") + timedelta(weeks=week_offset), adult_beds=n)
        for pk in series
        for week_offset, n in enumerate(series[pk])
    ]
    outliers_df = queries.unusual_bed_reports(
        spark, write_tables(tmp_path, hospital_beds=rows)
    )
    assert_rows(outliers_df, [("beyond", day("09-23"), ADULT_BEDS, 110.5, 100.0, 1.0)])


def test_vintages_track_inserts_updates_and_retractions(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        hospital_beds=[bed_row("A", "10-07", adult_used=10, covid_used=1)],
        feed_files=[
            feed_file_row(1, "hhs", received_at=datetime(2022, 10, 10, 23, 59))
        ],
        hhs_feed=[
            hhs_row(1, "B", adult_used="5"),
            hhs_row(1, "B", adult_used="500"),
            *(
                hhs_row(2, "C", week, adult_used="7")
                for week in ("2022-10-07", "2022-10-14")
            ),
            hhs_row(3, "A", adult_used="12"),
            hhs_row(4, "A", adult_used="-1"),
            hhs_row(5, "A", "2023-01-13"),
        ],
    )
    expected = [
        (1, 1, 3, 2, 15.0, 1.0),
        (3, 2, None, 2, 17.0, None),
        (4, 3, None, 2, 17.0, None),
    ]
    assert_rows(
        weekly_total_vintages(spark, folder),
        [(file_id, day("10-07"), *rest) for file_id, *rest in expected],
    )


def test_individual_steps_match_full_load(spark, tmp_path):
    feed_rows = [
        hhs_row(1, pk, adult_beds=beds, hospital_name=beds)
        for pk in ("new", "stored")
        for beds in ("-1", "10", "20")
    ]
    folder = write_tables(
        tmp_path,
        hospital_beds=[bed_row(pk, "10-07") for pk in ("stored", "same", "garbled")],
        hhs_feed=[
            *feed_rows,
            hhs_row(1, None),
            hhs_row(1, "same"),
            hhs_row(1, "garbled", adult_beds="many"),
        ],
    )
    assert_rows(
        steps.check_primary_key(spark, folder).select("row_id", "rule"),
        [(3, "duplicate_key"), (7, "null_key")],
    )
    for updates_df in (
        steps.changed_rows(spark, folder),
        bed_change_set(spark, folder).filter("action = 'update'"),
    ):
        assert_rows(updates_df.select("row_id"), [(4,), (5,), (6,), (9,)])
    assert_rows(
        steps.insert_rows(spark, folder)
        .filter(f"{PK} = 'new'")
        .select("hospital_name"),
        [("-1",)],
    )
