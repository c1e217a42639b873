"""Test warehouse CSV loads: outcomes, file rejection, reject outputs and restarts. All hospitals are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest

from bedcensus.operators.merge import OUTCOMES
from bedcensus.plans.feeds.export import EXPORT_DATASET, export_weeks
from bedcensus.plans.loading.from_files import (
    CsvFile,
    FileRejectedError,
    validate_files,
    load_cms_file,
    load_files,
    load_hhs_file,
)
from bedcensus.plans.loading.load import load, load_log
from bedcensus.plans.loading.queries import waiting_deliveries
from bedcensus.plans.loading.rejects import reject_outputs
from bedcensus.plans.loading.retry import retry_rejects
from bedcensus.plans.reports import publishing
from bedcensus.schema import (
    ADULT_BEDS,
    BEDS,
    CMS,
    CMS_HEADERS,
    HHS,
    HHS_FIELDS,
    HOSPITALS,
    PK,
    POINT,
    QUALITY,
)
from bedcensus.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_rows,
    cms_row,
    day,
    hhs_row,
    count_spark_jobs,
    crash_at_commit,
    to_tuples,
    write_csv,
    write_tables,
)

TODAY = date(2023, 1, 9)


def write_weekly_file(path, *rows, header=HHS_FIELDS):
    return write_csv(path, ["remarks", *reversed(header)], rows)


def write_ratings_file(path, *rows):
    return write_csv(
        path,
        CMS_HEADERS.values(),
        [{CMS_HEADERS.get(k): v for k, v in row.items()} for row in rows],
    )


def get_outcome_counts(log_df):
    return {
        row.target: tuple(row[outcome] for outcome in OUTCOMES)
        for row in log_df.collect()
    }


def read_published_reject_ids(warehouse, output_name):
    """Return the sorted hospital IDs in a reject output, reading directly by path as an external tool would."""
    part_files = Path(warehouse.root, "errors", output_name).glob("*.csv")
    return sorted(
        row[PK]
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    )


def test_upsert_keeps_first_valid_insert_and_last_valid_update(warehouse, tmp_path):
    path = write_weekly_file(
        tmp_path / "week.csv",
        *(hhs_row(0, "007", adult_beds=beds) for beds in ("-1", "10", "20")),
    )
    assert get_outcome_counts(load_hhs_file(warehouse, path)) == {
        "hospitals": (1, 0, 0, 2),
        "hospital_beds": (1, 0, 0, 2),
    }
    assert to_tuples(warehouse.read(BEDS.name).select(PK, ADULT_BEDS)) == [("007", 10)]
    rejects_df = reject_outputs(warehouse).filter(
        "reject_file = 'hospital_beds_insert_errors'"
    )
    assert_rows(
        rejects_df.select(ADULT_BEDS, "reason"),
        [(-1, "negative_measure"), (10, None), (20, "duplicate_key")],
    )

    assert get_outcome_counts(load_hhs_file(warehouse, path)) == {
        "hospitals": (0, 0, 3, 0),
        "hospital_beds": (0, 2, 0, 1),
    }
    assert to_tuples(warehouse.read(BEDS.name).select(PK, ADULT_BEDS)) == [("007", 20)]
    assert set(to_tuples(reject_outputs(warehouse).select("reject_file"))) == {
        ("hospital_beds_update_errors",)
    }


def test_feed_updates_only_its_columns_and_hospital_rejection_cascades_to_rating(
    warehouse, tmp_path
):
    geocoded_row = hhs_row(
        0,
        "H1",
        hospital_name="Old",
        city="Erie",
        fips_code="09",
        **{POINT: "POINT (-80 42)"},
    )
    load_hhs_file(warehouse, write_weekly_file(tmp_path / "week.csv", geocoded_row))
    rating_row = cms_row(
        0,
        "H1",
        "3.5",
        facility_name='St. "A",\nEast',
        county_name="Elk",
        emergency_services="Y",
    )
    path = write_ratings_file(
        tmp_path / "ratings.csv",
        rating_row,
        cms_row(0, "H2", emergency_services="Maybe"),
    )
    log_df = load_cms_file(warehouse, day("10-01"), path)
    assert get_outcome_counts(log_df) == {
        "hospitals": (0, 1, 0, 1),
        "hospital_quality": (1, 0, 0, 1),
    }

    columns = ["hospital_name", "city", "fips_code", "lat", "county", "ems_provided"]
    hospitals_df = warehouse.read(HOSPITALS.name).select(columns)
    assert to_tuples(hospitals_df) == [('St. "A",\nEast', None, "09", 42, "Elk", True)]
    assert to_tuples(warehouse.read(QUALITY.name)) == [("H1", day("10-01"), 4)]
    assert_rows(
        reject_outputs(warehouse).select("reject_file", PK, "reason"),
        [
            ("cms_hospital_insert_errors", "H2", "bad_value"),
            ("cms_quality_insert_errors", "H2", "unknown_hospital"),
        ],
    )

    output_dirs = list(Path(warehouse.root, "errors").glob("*_errors"))
    assert len(output_dirs) == 8
    for output_dir in output_dirs:
        header = next(
            csv.reader(next(output_dir.glob("*.csv")).read_text().splitlines())
        )
        assert {"row_id", PK, "zip", "reason"} <= set(header)


def test_future_week_loads_the_hospital_but_not_its_beds(warehouse, tmp_path):
    path = write_weekly_file(tmp_path / "week.csv", hhs_row(0, "H1", "2023-01-10"))
    assert get_outcome_counts(load_hhs_file(warehouse, path, TODAY)) == {
        "hospitals": (1, 0, 0, 0),
        "hospital_beds": (0, 0, 0, 1),
    }


def test_invalid_files_are_rejected_before_any_write(warehouse, tmp_path):
    valid_row = hhs_row(0, "H1")
    for i, rows in enumerate(
        [
            [],
            [valid_row, hhs_row(0, "H2", "2022-10-14")],
            [valid_row, hhs_row(0, "H2", "NA")],
        ]
    ):
        with pytest.raises(FileRejectedError, match="not_one_week"):
            load_hhs_file(warehouse, write_weekly_file(tmp_path / f"{i}.csv", *rows))
    with pytest.raises(FileRejectedError, match="unreadable_rows"):
        load_hhs_file(
            warehouse,
            write_weekly_file(
                tmp_path / "strict.csv", valid_row, hhs_row(0, "H2", zip="")
            ),
            strict=True,
        )
    with pytest.raises(FileRejectedError, match="missing_column"):
        load_hhs_file(
            warehouse,
            write_weekly_file(tmp_path / "short.csv", valid_row, header=HHS_FIELDS[1:]),
        )
    for record_date in ("2022-13-01", None):
        with pytest.raises(FileRejectedError, match="bad_date"):
            load_cms_file(
                warehouse,
                record_date,
                write_ratings_file(tmp_path / "ratings.csv", cms_row(0, "H1")),
            )
    assert [path.name for path in Path(warehouse.root).iterdir()] == [
        "_commits"
    ] and warehouse.version == 1


def test_backlog_loads_in_given_order_and_skips_invalid_files(
    warehouse, tmp_path, caplog
):
    files = [
        CsvFile(
            CMS,
            write_ratings_file(
                tmp_path / "z.csv", cms_row(0, "H1", facility_name="First")
            ),
            "2022/07/01",
        ),
        CsvFile(
            HHS,
            write_weekly_file(
                tmp_path / "y.csv", hhs_row(0, "H2"), header=HHS_FIELDS[1:]
            ),
        ),
        CsvFile(
            HHS,
            write_weekly_file(
                tmp_path / "x.csv", hhs_row(0, "H1", hospital_name="Last")
            ),
        ),
        CsvFile(
            CMS,
            write_ratings_file(
                tmp_path / "w.csv", cms_row(0, "H1", facility_name="Undated")
            ),
        ),
    ]
    statuses_df = load_files(warehouse, files).select("file_id", "status").distinct()
    assert_rows(
        statuses_df,
        [(1, "loaded"), (2, "missing_column"), (3, "loaded"), (4, "bad_date")],
    )
    assert to_tuples(warehouse.read(HOSPITALS.name).select(PK, "hospital_name")) == [
        ("H1", "Last")
    ]
    assert f"y.csv lacks the columns: {PK}" in caplog.text


def test_malformed_files_are_fully_rejected_while_valid_files_load(warehouse, tmp_path):
    rows = [
        hhs_row(0, f"H{i}", remarks="QUOTEoops" if i == 9 else "") for i in range(1000)
    ]
    unclosed_quote_path = Path(
        write_csv(tmp_path / "unclosed.csv", [*HHS_FIELDS, "remarks"], rows)
    )
    unclosed_quote_path.write_text(
        unclosed_quote_path.read_text().replace("QUOTE", '"')
    )
    latin1_path = Path(
        write_weekly_file(
            tmp_path / "latin.csv", hhs_row(0, "H1", hospital_name="Hôpital San José")
        )
    )
    latin1_path.write_bytes(latin1_path.read_text().encode("latin-1"))
    files = [
        CsvFile(HHS, str(path))
        for path in (
            unclosed_quote_path,
            latin1_path,
            write_weekly_file(tmp_path / "good.csv", hhs_row(0, "G")),
        )
    ]

    with pytest.raises(FileRejectedError, match="unclosed_quote.*bad_encoding"):
        load_files(warehouse, files[:2])
    assert [path.name for path in Path(warehouse.root).iterdir()] == [
        "_commits"
    ] and warehouse.version == 1
    statuses_df = load_files(warehouse, files).select("file_id", "status").distinct()
    assert_rows(
        statuses_df, [(1, "unclosed_quote"), (2, "bad_encoding"), (3, "loaded")]
    )
    assert to_tuples(warehouse.read(HOSPITALS.name).select(PK)) == [("G",)]


def test_validate_files_counts_records_in_constant_number_of_jobs(spark, tmp_path):
    files = [CsvFile(HHS, str(tmp_path / f"{i}.csv")) for i in range(11)]
    for i, file in enumerate(files):
        Path(file.path).write_text(
            "\n".join(
                [",".join(HHS_FIELDS), '"two\nlines"', "", "," * 17, *["," * 16] * i]
            )
        )
    files.append(CsvFile(CMS, files[0].path))
    validation_df = validate_files(spark, files).select(
        "status", "records", "short_records", "long_records"
    )
    assert to_tuples(validation_df) == [
        *(("ok", i + 2, 1, 1) for i in range(11)),
        ("missing_column", None, None, None),
    ]
    assert count_spark_jobs(
        spark, lambda: validate_files(spark, files)
    ) == count_spark_jobs(spark, lambda: validate_files(spark, files[:2]))


def test_validate_files_handles_empty_list_and_empty_directory(spark, tmp_path):
    assert validate_files(spark, []).isEmpty()
    assert to_tuples(
        validate_files(spark, [CsvFile(HHS, str(tmp_path))]).select("status")
    ) == [("missing_column",)]


def test_reloading_unchanged_file_does_not_rewrite_tables(warehouse, tmp_path):
    path = write_weekly_file(tmp_path / "week.csv", hhs_row(0, "H1", adult_beds="1"))
    load_hhs_file(warehouse, path)
    paths_before = [warehouse.paths(table.name) for table in (HOSPITALS, BEDS)]
    assert get_outcome_counts(load_hhs_file(warehouse, path)) == {
        "hospitals": (0, 0, 1, 0),
        "hospital_beds": (0, 0, 1, 0),
    }
    assert [warehouse.paths(table.name) for table in (HOSPITALS, BEDS)] == paths_before


def test_retry_loads_newly_valid_rejects_and_outputs_contain_only_latest_run(
    warehouse, tmp_path
):
    future_rows = [
        hhs_row(0, "H1", "2023-02-03", adult_beds=beds) for beds in ("-1", "10", "20")
    ]
    load_hhs_file(
        warehouse, write_weekly_file(tmp_path / "early.csv", *future_rows), TODAY
    )
    rating_rows = [cms_row(0, pk, emergency_services="Maybe") for pk in ("H2", "H3")]
    load_cms_file(
        warehouse,
        day("10-01"),
        write_ratings_file(tmp_path / "ratings.csv", *rating_rows),
        TODAY,
    )
    load_hhs_file(
        warehouse,
        write_weekly_file(tmp_path / "far.csv", hhs_row(0, "H2", "2024-01-05")),
        TODAY,
    )
    assert read_published_reject_ids(warehouse, "hospital_beds_insert_errors") == ["H2"]

    retry_date = date(2023, 4, 1)
    pending = [
        ("H2", "rejected", "future_date", False),
        ("H3", "rejected", "unknown_hospital", False),
    ]
    superseded = [
        ("H1", "rejected", "negative_measure", True),
        ("H1", "rejected", "duplicate_key", True),
    ]
    inserted = [("H1", "inserted", None, True), ("H2", "inserted", None, True)]
    for expected in (inserted + superseded + pending, pending):
        assert_rows(
            retry_rejects(warehouse, retry_date).select(
                PK, "outcome", "reason", "key_stored"
            ),
            expected,
        )
    assert to_tuples(warehouse.read(BEDS.name).select(PK, ADULT_BEDS)) == [("H1", 10)]
    assert to_tuples(warehouse.read(QUALITY.name)) == [("H2", day("10-01"), 3)]
    output_names = (
        "hospital_beds_insert_errors",
        "cms_quality_insert_errors",
        "cms_hospital_insert_errors",
    )
    assert [read_published_reject_ids(warehouse, name) for name in output_names] == [
        ["H2"],
        ["H3"],
        [],
    ]


def test_reloading_file_resumes_interrupted_load(spark, warehouse, tmp_path):
    rows = [
        hhs_row(0, "H1", hospital_name=name, adult_beds=beds)
        for name, beds in (("First", "1"), ("Last", "2"))
    ]
    path = write_weekly_file(tmp_path / "week.csv", *rows)
    with crash_at_commit(BEDS.name), pytest.raises(SimulatedCrash):
        load_hhs_file(warehouse, path)

    restarted = Warehouse(spark, warehouse.root)
    assert [df.count() for df in restarted.tables()] == [1, 0, 0]
    assert get_outcome_counts(load_hhs_file(restarted, path)) == {
        "hospitals": (1, 0, 0, 1),
        "hospital_beds": (1, 0, 0, 1),
    }
    assert to_tuples(restarted.read(HOSPITALS.name).select("hospital_name")) == [
        ("First",)
    ]


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )
    deliveries = [waiting_deliveries(spark, data_dir, feed) for feed in (HHS, CMS)]
    warehouse = Warehouse.create(spark, adopt=data_dir)
    load(warehouse, deliveries, TODAY)
    return data_dir, deliveries, warehouse


def assert_same_contents(actual, expected):
    for read in (load_log, reject_outputs):
        assert_rows(read(actual), read(expected))
    for actual_df, expected_df in zip(actual.tables(), expected.tables()):
        assert_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "table, after",
    [(HOSPITALS.name, False), (QUALITY.name, False), (QUALITY.name, True)],
)
def test_restart_after_crash_matches_uninterrupted_load(
    spark, uninterrupted, table, after
):
    data_dir, deliveries, expected = uninterrupted
    root = Warehouse.create(spark, adopt=data_dir).root
    with crash_at_commit(table, after), pytest.raises(SimulatedCrash):
        load(Warehouse(spark, root), deliveries, TODAY)
    load(Warehouse(spark, root), deliveries, TODAY)
    recovered = Warehouse(spark, root)
    assert_same_contents(recovered, expected)

    load(Warehouse(spark, root), deliveries, TODAY)
    assert Warehouse(spark, root).version == recovered.version


def test_incremental_load_matches_full_load_and_keeps_trend_up_to_date(
    spark, uninterrupted
):
    data_dir, deliveries, expected = uninterrupted
    warehouse = Warehouse.create(spark, adopt=data_dir)
    publishing.refresh_trend(warehouse)
    for max_file_id in (5, 11, 30):
        available = [
            delivery.only(
                file for file in delivery.files if file.file_id <= max_file_id
            )
            for delivery in deliveries
        ]
        load(warehouse, available, TODAY, keep_rejects=True)
        assert_rows(
            publishing.refresh_trend(warehouse),
            publishing.compute_exact_trend(*warehouse.tables()[:2]),
        )
    assert_same_contents(warehouse, expected)


def test_exported_week_round_trips_unchanged(spark, data_root):
    warehouse = Warehouse.create(spark, adopt=str(data_root / "sf0.001"))
    exported_df = export_weeks(warehouse).filter("collection_week = '2022-10-07'")
    (partition_dir,) = [
        path for path in warehouse.paths(EXPORT_DATASET) if path.endswith("2022-10-07")
    ]
    null_zip_count = exported_df.filter("zip IS NULL").count()
    expected_counts = (0, 0, exported_df.count() - null_zip_count, null_zip_count)
    assert get_outcome_counts(load_hhs_file(warehouse, partition_dir)) == {
        "hospitals": expected_counts,
        "hospital_beds": expected_counts,
    }
