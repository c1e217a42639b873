"""Test that streams produce the same result regardless of batch boundaries or mid-batch failures."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from bedcensus.cli import main
from bedcensus.plans.dates import LOAD_DATE
from bedcensus.plans.loading.load import load_log
from bedcensus.schema import (
    ADULT_BEDS,
    CMS_HEADERS,
    FEED_FILES,
    HHS_FEED,
    HHS_FIELDS,
    HOSPITALS,
)
from bedcensus.sources.tables import read_table, stream_feed
from bedcensus.sources.warehouse import Warehouse
from bedcensus.streaming import monitors, queries
from bedcensus.streaming.weekly_state import CovidByCity
from tests.support import (
    assert_rows,
    day,
    make_df,
    hhs_row,
    hospital,
    feed_file_row,
    crash_at_commit,
    write_csv,
    write_parquet,
)


@pytest.mark.parametrize("rest", [["H3"], ["H3", "H4"]], ids=["smaller", "as large"])
def test_file_split_across_batches_fails_load_instead_of_losing_rows(
    spark, warehouse, tmp_path, rest
):
    def write_and_load(filename, *hospital_pks):
        write_parquet(
            tmp_path / f"{HHS_FEED.name}.parquet" / filename,
            HHS_FEED,
            [hhs_row(1, pk) for pk in hospital_pks],
        )
        return queries.stream_load_hhs(spark, str(tmp_path), root=warehouse.root)

    assert write_and_load("first.parquet", "H1", "H2").count() == 2
    with pytest.raises(StreamingQueryException, match="hhs file 1 is already loaded"):
        write_and_load("rest.parquet", *rest)


def test_running_stream_retracts_value_and_rewrites_only_affected_week(spark, tmp_path):
    root = str(tmp_path / "live")
    covid_by_city = CovidByCity(
        root,
        lambda: make_df(spark, HOSPITALS, [hospital("H1", city="Erie")]),
        LOAD_DATE,
    )
    landing = tmp_path / "landing" / f"{HHS_FEED.name}.parquet"
    landing.mkdir(parents=True)
    stream = covid_by_city.start(
        stream_feed(spark, landing.parent, HHS_FEED, files_per_batch=1),
        every="100 milliseconds",
    )

    def write_and_process(filename, *rows):
        write_parquet(tmp_path / filename, HHS_FEED, rows)
        (landing / filename).hardlink_to(tmp_path / filename)
        stream.processAllAvailable()
        return Warehouse(spark, root)

    try:
        before = write_and_process(
            "1.parquet",
            hhs_row(1, "H1", covid_used="4"),
            hhs_row(2, "H1", "2022-10-14", covid_used="5"),
        )
        after = write_and_process(
            "2.parquet", hhs_row(3, "H1", "2022-10-14", covid_used="NA")
        )
    finally:
        stream.stop()
    assert before.read(CovidByCity.name).count() == 2
    assert_rows(after.read(CovidByCity.name), [(day("10-07"), None, "Erie", 1, 4.0)])
    assert after.paths(CovidByCity.name) == before.paths(CovidByCity.name)[:1]


def test_running_feed_monitor_counts_files_listed_after_startup(spark, tmp_path):
    root = str(tmp_path / "live")

    def add_source_file(table, file_number, rows):
        write_parquet(tmp_path / f"{table.name}-{file_number}", table, rows)
        (tmp_path / f"{table.name}.parquet").mkdir(exist_ok=True)
        (tmp_path / f"{table.name}.parquet" / f"{file_number}.parquet").hardlink_to(
            tmp_path / f"{table.name}-{file_number}"
        )

    add_source_file(FEED_FILES, 1, [feed_file_row(1, "hhs")])
    add_source_file(HHS_FEED, 1, [hhs_row(1, "H1")])
    read_feed_files = partial(read_table, spark, tmp_path, FEED_FILES)
    stream = monitors.start_feed_health(
        stream_feed(spark, tmp_path, HHS_FEED),
        read_feed_files,
        root,
        "100 milliseconds",
    )
    try:
        stream.processAllAvailable()
        add_source_file(FEED_FILES, 2, [feed_file_row(2, "hhs")])
        add_source_file(
            HHS_FEED,
            2,
            [
                hhs_row(2, None),
                hhs_row(2, "H2", "2022-12-30"),
                hhs_row(3, "H3", zip=""),
            ],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows(
        Warehouse(spark, root).read(monitors.FEED_HEALTH),
        [(day("2023-01-02"), 3, 0, 1, 2)],
    )

    add_source_file(FEED_FILES, 3, [feed_file_row(3, "hhs")])
    add_source_file(HHS_FEED, 3, [hhs_row(4, "H4")])
    assert_rows(
        queries.stream_feed_health(spark, tmp_path, root),
        [(day("2023-01-02"), 4, 1, 1, 3)],
    )


def test_last_reports_are_appended_incrementally_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitors, "MERGE_AFTER_BATCHES", 2)
    root, row_counts = str(tmp_path / "live"), []
    batches = [
        [hhs_row(1, f"H{i}") for i in range(9)],
        [hhs_row(2, "H0", "2022-10-14")],
        [hhs_row(3, "H0")],
    ]
    for batch_index, rows in enumerate(batches):
        write_parquet(
            tmp_path / f"{HHS_FEED.name}.parquet" / f"{batch_index}.parquet",
            HHS_FEED,
            rows,
        )
        nonreporting_df = queries.stream_nonreporting(spark, tmp_path, root=root)
        row_counts.append(
            [
                spark.read.parquet(path).count()
                for path in Warehouse(spark, root).paths(monitors.LAST_REPORTS)
            ]
        )
    assert (
        row_counts == [[9], [9, 1], [9]]
        and nonreporting_df.filter("days_silent = 7").count() == 8
    )


def test_watch_loads_each_file_exactly_once_despite_crash_and_invalid_file(
    spark, warehouse, tmp_path
):
    for feed in ("hhs", "cms"):
        (tmp_path / feed).mkdir()

    def run_watch():
        assert main(["watch", warehouse.root, str(tmp_path)], spark) == 0

    write_csv(tmp_path / "cms" / "undated.csv", CMS_HEADERS.values(), [])
    run_watch()
    write_csv(
        tmp_path / "hhs" / "week [1].csv",
        HHS_FIELDS,
        [hhs_row(0, "H1", adult_beds=beds) for beds in "12"],
    )
    with crash_at_commit("hospital_beds", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_watch()
    rating_row = {"Facility ID": "H1", "ZIP Code": "1", "Hospital overall rating": "4"}
    write_csv(
        tmp_path / "cms" / "ratings 2022-07-01.csv", CMS_HEADERS.values(), [rating_row]
    )
    run_watch()

    reopened = Warehouse(spark, warehouse.root)
    _, beds_df, quality_df = reopened.tables()
    assert_rows(
        load_log(reopened).select("file_id", "feed").distinct(),
        [(1, "hhs"), (2, "cms")],
    )
    assert_rows(beds_df.select(ADULT_BEDS), [(1,)])
    assert_rows(quality_df, [("H1", day("07-01"), 4)])
