"""Tests for field formats and missing-value markers. The malformed inputs are synthetic."""

import re
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from bedcensus.functions import formatting, parsing
from bedcensus.operators.reshape import nan_to_null
from bedcensus.plans.feeds.cleaning import clean_cms, clean_hhs
from bedcensus.schema import ADULT_BEDS, CMS_FEED, FEED_FILES, HHS_FEED, PK, POINT
from bedcensus.session import create_literal_df
from tests.support import (
    assert_rows,
    cms_row,
    make_df,
    hhs_row,
    feed_file_row,
    to_tuples,
)

VALID_NUMBERS = {
    "12": "12",
    " +12.50 ": "12.5",
    ".5": "0.5",
    "5.": "5",
    "1.25E1": "12.5",
    "0.0000005": "0.000001",
    "-0.0000005": "-0.000001",
    "0.00000049999999999999999999999999999999999999999": "0",
    "999999999999.9999994": "999999999999.999999",
    "0" * 60 + "7": "7",
    "0e999": "0",
    "1e-2000000000": "0",
    "1" + "0" * 50 + "e-50": "1",
}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "1,204.5",
    "12 beds",
    "1e",
    "--1",
    "1d",
    "0x10",
    "Infinity",
    "5\n",
    "\t5",
    "١٢",
]
OVERFLOW_NUMBERS = [
    "1e12",
    "999999999999.9999995",
    "1e2147483647",
    "1e99999999999",
    "9" * 50,
]


def read(spark, parser, texts):
    df = create_literal_df(spark, [(text,) for text in texts], {"text": "string"})
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize(
    "parser, readable, unreadable",
    [
        (
            parsing.parse_number,
            {text: Decimal(value) for text, value in VALID_NUMBERS.items()},
            INVALID_NUMBERS + OVERFLOW_NUMBERS,
        ),
        (
            parsing.parse_rating,
            {
                "2.5": 2,
                "3.5": 4,
                "-0.5": 0,
                "-1.5": -2,
                "2.5000000001": 3,
                "9": 9,
                "2147483647.4": 2**31 - 1,
            },
            [*INVALID_NUMBERS, "2147483647.5", "1e11"],
        ),
        (
            parsing.parse_zip,
            {"01134": 1134, " 0 ": 0, "999999999": 999999999},
            ["", "+1", "1.0", "12345-6789", "1" * 10],
        ),
        (
            parsing.parse_date,
            {
                "2022-10-07": date(2022, 10, 7),
                " 2024/02/29 ": date(2024, 2, 29),
                "0001-01-01": date.min,
            },
            [
                "2022-13-01",
                "2023-02-29",
                "2022-10/07",
                "2022-1-7",
                "2022-10-07 00:00",
                "0000-01-01",
                "2022",
            ],
        ),
        (
            parsing.parse_flag,
            {"Yes": True, " oN ": True, "1": True, "N": False, "OFF": False},
            ["Maybe", "2", "ye", "yes\n"],
        ),
    ],
)
def test_parser_accepts_valid_input_and_returns_null_otherwise(
    spark, parser, readable, unreadable
):
    assert read(
        spark, parser, [*readable, *unreadable, None]
    ) == readable | dict.fromkeys([*unreadable, None])


def test_parse_number_matches_reference_regex_on_all_short_strings(spark):
    texts = [
        "".join(characters)
        for length in range(1, 6)
        for characters in product("1.+- e", repeat=length)
    ]
    pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    numbers = {
        text: round(Decimal(text), 6)
        for text in texts
        if pattern.fullmatch(text) and abs(float(text)) < 1e12
    }
    assert read(spark, parsing.parse_number, texts) == dict.fromkeys(texts) | numbers


def test_suppressed_and_missing_values_are_null_and_only_malformed_rows_are_flagged(
    spark,
):
    texts = [
        "-999999",
        "-9.99999e5",
        " -999999.00",
        "NA",
        "",
        " NA",
        "Not Available",
        "-5",
    ]
    cleaned = clean_hhs(
        make_df(spark, HHS_FEED, [hhs_row(1, text, adult_beds=text) for text in texts])
    )
    assert to_tuples(cleaned.select(PK, ADULT_BEDS, "is_bad")) == [
        (None, None, False),
        ("-9.99999e5", None, False),
        (" -999999.00", None, False),
        (None, None, False),
        (None, None, False),
        (" NA", None, True),
        ("Not Available", None, True),
        ("-5", -5, False),
    ]


def test_point_parses_longitude_first_and_both_coordinates_or_neither(spark):
    points = [
        "POINT (-80.2 42.2)",
        "POINT (-999999 1e2)",
        "NA",
        "POINT (1 1e15)",
        "POINT (1  2)",
        "point (1 2)",
    ]
    cleaned = clean_hhs(
        make_df(
            spark, HHS_FEED, [hhs_row(1, "H", **{POINT: point}) for point in points]
        )
    )
    expected = [
        (Decimal("-80.2"), Decimal("42.2"), False),
        (-999999, 100, False),
        (None, None, False),
    ]
    assert (
        to_tuples(cleaned.select("long", "lat", "is_bad"))
        == expected + [(None, None, True)] * 3
    )


def test_clean_cms_distinguishes_invalid_flags_from_invalid_values(spark):
    rows = [
        cms_row(1, "fine", "Not Available", emergency_services="Not Available"),
        cms_row(1, "flag", emergency_services="Maybe"),
        cms_row(1, "rating", "three"),
        cms_row(2, "zip", zip_code=""),
    ]
    cleaned = clean_cms(
        make_df(spark, CMS_FEED, rows),
        make_df(spark, FEED_FILES, [feed_file_row(1, "cms", "2022/11/15")]),
    )
    record_date = date(2022, 11, 15)
    assert_rows(
        cleaned.select(PK, "record_date", "is_bad", "bad_flag", "has_rating"),
        [
            ("fine", record_date, False, False, False),
            ("flag", record_date, False, True, True),
            ("rating", record_date, True, False, True),
            ("zip", None, True, False, True),
        ],
    )


def test_formats_decimals_without_scientific_notation(spark):
    texts = ["12.0", "0.0", "100.0", "0.000001", "-80.25", "123456789000.0", "10.01"]
    df = create_literal_df(
        spark, [(text,) for text in texts], {"number": "decimal(18,6)"}
    )
    assert [
        text for (text,) in df.select(formatting.format_decimal("number")).collect()
    ] == texts


def test_nan_becomes_null_in_floating_point_columns_only(spark):
    df = spark.sql(
        "SELECT double('NaN') AS a, float('NaN') AS b, 'NaN' AS c, 1.5D AS d"
    )
    assert to_tuples(nan_to_null(df)) == [(None, None, "NaN", 1.5)]
