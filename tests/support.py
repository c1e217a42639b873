"""Test helpers for building small tables and comparing results."""

import csv
import inspect
import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bedcensus import schema
from bedcensus.schema import (
    CMS_FEED,
    FEED_FILES,
    FEED_LINES,
    HHS_FEED,
    MEASURES,
    PK,
    WAREHOUSE_TABLES,
    WEEK,
)
from bedcensus.session import create_literal_df
from bedcensus.sources.warehouse import Warehouse

ALL_TABLES = (*WAREHOUSE_TABLES, FEED_FILES, HHS_FEED, CMS_FEED, FEED_LINES)
SHORT_NAMES = dict(
    zip(
        "adult_beds ped_beds adult_used ped_used icu_beds icu_used covid_used covid_icu".split(),
        MEASURES,
    )
)
_QUERY_MODULES = [
    *(
        f"plans.{subject}.queries"
        for subject in "feeds loading reports audits trends places identity models".split()
    ),
    *(f"plans.steps.{subject}" for subject in ("cleaning", "loading", "reporting")),
    "streaming.queries",
]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schema.DECIMAL: pa.decimal128(18, 6),
}


def discover_queries():
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for module in (import_module(f"bedcensus.{name}") for name in _QUERY_MODULES):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries


def day(text):
    """Parse an ISO date, defaulting the year to 2022 for ``MM-DD`` input."""
    return date.fromisoformat(text if len(text) == 10 else f"2022-{text}")


def hospital(pk, name=None, **attributes):
    return {PK: pk, "hospital_name": name, **attributes}


def bed_row(pk, week, **measures):
    week = day(week) if isinstance(week, str) else week
    return {
        PK: pk,
        WEEK: week,
        **{SHORT_NAMES[name]: value for name, value in measures.items()},
    }


def rating(pk, record_date, stars):
    return {PK: pk, "record_date": day(record_date), "quality_rating": stars}


def hhs_row(file_id, pk, week="2022-10-07", **fields):
    """Build a raw weekly HHS row with parseable defaults that ``fields`` can override."""
    return {
        "file_id": file_id,
        PK: pk,
        WEEK: week,
        "zip": "1",
        **{SHORT_NAMES.get(k, k): v for k, v in fields.items()},
    }


def cms_row(file_id, pk, stars="3", **fields):
    return {
        "file_id": file_id,
        "facility_id": pk,
        "hospital_overall_rating": stars,
        "zip_code": "1",
        **fields,
    }


def feed_file_row(
    file_id,
    feed,
    record_date=None,
    csv_header=None,
    received_at=datetime(2023, 1, 2, 12),
):
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": f"{feed}.csv",
        "received_at": received_at,
        "record_date": record_date,
        "csv_header": csv_header,
    }


def to_full_rows(table, rows):
    """Convert rows to tuples matching the table schema. A missing ``row_id`` defaults to the 1-based position."""

    def cast_value(value, data_type):
        return (
            Decimal(str(value))
            if data_type == schema.DECIMAL and value is not None
            else value
        )

    numbered = ({"row_id": row_id, **row} for row_id, row in enumerate(rows, 1))
    return [
        tuple(
            cast_value(row.get(name), data_type)
            for name, data_type in table.columns.items()
        )
        for row in numbered
    ]


def make_df(spark, table, rows):
    return create_literal_df(spark, to_full_rows(table, rows), table.columns)


def write_parquet(path, table, rows):
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    records = [dict(zip(table.columns, row)) for row in to_full_rows(table, rows)]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(folder, **rows):
    """Write all seven tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table in ALL_TABLES:
        write_parquet(f"{folder}/{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows
    return str(folder)


def write_csv(path, header, records, **dialect):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(records)
    return str(path)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_at_commit(name, after=False):
    """Return a patch that raises ``SimulatedCrash`` before or after the named dataset is committed."""
    original_commit = Warehouse.commit

    def commit_with_crash(warehouse, *staged, **progress):
        should_crash = any(dataset.name == name for dataset in staged)
        if after or not should_crash:
            original_commit(warehouse, *staged, **progress)
        if should_crash:
            raise SimulatedCrash

    return patch.object(Warehouse, "commit", commit_with_crash)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the total shuffle write bytes across its stages."""
    sc = spark.sparkContext
    scala_sc = sc._jsc.sc()
    first_stage_id = scala_sc.dagScheduler().nextStageId()
    action()
    scala_sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, scala_sc.dagScheduler().nextStageId())
    tracked_ids = (
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    )
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_ids
    )


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def to_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def assert_rows(actual, expected, ordered=False):
    """Assert that rows are equal, comparing floating-point values with a tolerance of 1e-9."""

    def sort_key(row):
        non_floats = (value for value in row if not isinstance(value, float))
        return repr(
            [
                float(value) if isinstance(value, int | Decimal) else value
                for value in non_floats
            ]
        )

    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)
