"""Test CSV reading and writing against Python's csv module, using synthetic fuzzed text."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest

from bedcensus.plans.feeds.checks import scan_feed
from bedcensus.schema import CMS, CMS_HEADERS, FEED_FILES, FEED_LINES
from bedcensus.session import create_literal_df
from bedcensus.sources.csv_files import (
    MalformedFileError,
    MissingColumnsError,
    read_by_header,
)
from bedcensus.sources.csv_records import resolve_file_layouts, split_records
from tests.support import assert_rows, make_df, feed_file_row, settings, to_tuples

REQUIRED_HEADERS = {"first": "First Column", "second": "second"}
CHARS_WITHOUT_NEWLINES = [
    '"',
    '"',
    ",",
    "\\",
    " ",
    "a",
    "#",
    "é",
    "\t",
    "'",
    "\0",
    "\x1a",
    "\x85",
    "\u2028",
    "\uffff",
]
CHARS_WITH_NEWLINES = [*CHARS_WITHOUT_NEWLINES, "\n", "\r\n", "\r"]


def garbled(alphabet, count=400):
    rng = random.Random(len(alphabet))
    return [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randrange(6))) or None
            for _ in REQUIRED_HEADERS
        )
        for _ in range(count)
    ]


def as_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def collect_in_file_order(df):
    return to_tuples(df.orderBy("row_id").select(*REQUIRED_HEADERS))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_records_preserves_field_values(spark, quoting):
    values = [*garbled(CHARS_WITH_NEWLINES), ('"' * 20_000, "long")]
    lines = [
        {"file_id": 1, "csv_text": as_csv([("x", b, a, "again")], quoting=quoting)[:-2]}
        for a, b in values
    ]
    files_df = make_df(
        spark,
        FEED_FILES,
        [
            feed_file_row(
                1, "any", csv_header='"Second, not",second,"First Column",second'
            )
        ],
    )
    assert (
        collect_in_file_order(
            split_records(
                make_df(spark, FEED_LINES, lines),
                resolve_file_layouts(files_df, REQUIRED_HEADERS),
                REQUIRED_HEADERS,
            )
        )
        == values
    )


def test_split_records_keeps_malformed_records_and_skips_empty_ones(spark):
    lines_df = make_df(
        spark,
        FEED_LINES,
        [{"file_id": 1, "csv_text": text} for text in ["a", "", "a,b,c", ",", '"a,b']],
    )
    files_df = make_df(
        spark, FEED_FILES, [feed_file_row(1, "any", csv_header="First Column,second")]
    )
    rows = collect_in_file_order(
        split_records(
            lines_df, resolve_file_layouts(files_df, REQUIRED_HEADERS), REQUIRED_HEADERS
        )
    )
    assert rows[:3] == [("a", None), ("a", "b"), (None, None)] and len(rows) == 4


def test_scan_reports_missing_columns(spark, caplog):
    header = ",".join(CMS_HEADERS.values()).replace("City", "city")
    lines_df = make_df(spark, FEED_LINES, [{"file_id": 7, "csv_text": "x"}])
    scan = scan_feed(
        lines_df,
        make_df(spark, FEED_FILES, [feed_file_row(7, CMS, csv_header=header)]),
        CMS,
    )
    assert scan.lacking == {7: ["City"]} and scan.rows.isEmpty()
    assert "cms file 7 lacks the columns: City" in caplog.text


@pytest.mark.parametrize(
    "pieces",
    [CHARS_WITHOUT_NEWLINES, CHARS_WITH_NEWLINES],
    ids=["single_line", "multi_line"],
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_file_is_read_by_header_and_in_order(spark, tmp_path, pieces, line_end):
    values = garbled(pieces)
    records = [
        ("second", "SECOND", "First Column", "second"),
        *((b, "x", a, "again") for a, b in values),
    ]
    path = tmp_path / "a file+100%.csv"
    path.write_bytes(
        "".join(as_csv([record])[:-2] + line_end for record in records).encode(
            "utf-8-sig"
        )
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        assert (
            collect_in_file_order(read_by_header(spark, str(path), REQUIRED_HEADERS))
            == values
        )


def test_stray_quotes_and_records_spanning_splits_do_not_misalign_later_records(
    spark, tmp_path
):
    multiline_field = "\n".join(['say ""no"",', "", "x,y"] * 10)
    (tmp_path / "file.csv").write_text(
        f'"Notes,\nif any",First Column,second\n5" pipe,a,"{multiline_field}"\n\n,b,6"\n,c,d'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20}):
        df = read_by_header(spark, str(tmp_path / "file.csv"), REQUIRED_HEADERS)
    assert collect_in_file_order(df) == [
        ("a", multiline_field.replace('""', '"')),
        ("b", '6"'),
        ("c", "d"),
    ]


def test_file_without_multiline_fields_is_read_in_multiple_partitions(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text(
        as_csv([REQUIRED_HEADERS.values(), *garbled(CHARS_WITHOUT_NEWLINES)])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert (
            read_by_header(spark, str(path), REQUIRED_HEADERS).rdd.getNumPartitions()
            > 4
        )


def test_part_files_are_read_in_filename_order(spark, tmp_path):
    parts = [[(str(part), str(row)) for row in range(10**part)] for part in range(3)]
    for i, part in enumerate(parts):
        (tmp_path / f"part {i}.csv.gz").write_bytes(
            gzip.compress(as_csv([REQUIRED_HEADERS.values(), *part]).encode())
        )
    assert collect_in_file_order(
        read_by_header(spark, str(tmp_path), REQUIRED_HEADERS)
    ) == [row for part in parts for row in part]


@pytest.mark.parametrize(
    "content, lacking",
    [
        ("first column,second\n1,2\n", ["First Column"]),
        ("", list(REQUIRED_HEADERS.values())),
    ],
)
def test_missing_column_raises_error(spark, tmp_path, content, lacking):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(MissingColumnsError) as exc_info:
        read_by_header(spark, str(tmp_path / "file.csv"), REQUIRED_HEADERS)
    assert exc_info.value.columns == lacking


def test_bom_and_empty_lines_before_header_are_skipped(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(
        "\r\n\nFirst Column,second\r\n\r\na,b\r\n".encode("utf-8-sig")
    )
    assert collect_in_file_order(
        read_by_header(spark, str(tmp_path / "file.csv"), REQUIRED_HEADERS)
    ) == [("a", "b")]


@pytest.mark.parametrize(
    "content, status",
    [
        (b'"First Column,second\na,b\n', "unclosed_quote"),
        (b'First Column,second\na,b\nx,"oops', "unclosed_quote"),
        (b"First Column,second\na,b\n\xe9", "bad_encoding"),
        (b'other\n"\xe9', "bad_encoding"),
    ],
)
def test_malformed_file_raises_error(spark, tmp_path, content, status):
    (tmp_path / "file.csv").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10}), pytest.raises(
        MalformedFileError
    ) as exc_info:
        read_by_header(spark, str(tmp_path / "file.csv"), REQUIRED_HEADERS)
    assert exc_info.value.status == status


def test_published_csv_round_trips_through_spark_and_csv_module(spark, warehouse):
    values = garbled(CHARS_WITH_NEWLINES)
    df = create_literal_df(spark, values, dict.fromkeys(REQUIRED_HEADERS, "string"))
    assert_rows(warehouse.publish("out", df, file_format="csv"), values)
    (part_file,) = Path(*warehouse.paths("out")).glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        assert [
            tuple(field or None for field in record) for record in csv.reader(file)
        ] == [tuple(REQUIRED_HEADERS), *values]
