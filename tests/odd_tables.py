"""Small test tables with a high rate of edge cases. All names and malformed text are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

from bedcensus.schema import CMS_HEADERS, HHS_FIELDS, MEASURES, PK, POINT, WEEK
from tests.support import day, feed_file_row

_NAMES = [
    None,
    "",
    "NA",
    "Alder",
    "ALDER ",
    "alder",
    "Élan",
    "élan",
    'St. "B", East',
    "A\nB",
    "A\r\nB",
    "C\\",
    "#1",
]
_STREETS = [
    None,
    " ",
    "1 Elm St",
    "1 ELM ST",
    "2 Oak Rd",
    "3 Fir Ln",
    "4 Ash Way",
    "Alder",
    '"',
    "\U0001f3e5",
]
_STORED_IDS = [f"{number:03d}" for number in range(30)] + [
    "1",
    " 001",
    "a",
    "A",
    "9999999999",
]
_OTHER_IDS = [
    "new1",
    "new2",
    "new3",
    "orphan",
    None,
    "",
    "NA",
    "-999999",
    "Not Available",
]
_IDS = [*_STORED_IDS[22:], *["9999999999"] * 5, *_OTHER_IDS]
_FRIDAYS = [
    day("06-03") + timedelta(weeks=number) for number in range(21) if number != 7
]
_WEEKS = [*_FRIDAYS, day("10-05"), day("2023-02-03")]
_FIVE_VARIANTS = ["5", "5.0", "+5", " .5e1 "]
_NUMBERS = [
    *_FIVE_VARIANTS,
    "0",
    None,
    "NA",
    "-999999",
    "-9.99999E5",
    "-1",
    "x",
    "1e15",
    "7.0000005",
    "-0.0000004",
]
_POINTS = [
    "POINT (-80 40)",
    " POINT (-80.0 4e1) ",
    "NA",
    None,
    "POINT (1  2)",
    "POINT (1e13 2)",
    "POINT (-999999 5)",
]
_FILE_WEEKS = [
    "2022-10-07",
    "2022/10/07",
    "2022-10-28",
    "2022-10-28",
    "2022-07-22",
    "2023-02-03",
    "2023-01-09",
    None,
]
_FILE_DATES = [
    "2022-10-07",
    "2022/10/07",
    " 2022-11-01 ",
    "2022-11-01",
    "2023-03-01",
    "2022-02-30",
    None,
]


def generate_edge_case_tables(seed):
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)

    def biased_choice(default, alternatives, default_probability=0.8):
        return (
            default if rng.random() < default_probability else rng.choice(alternatives)
        )

    def generate_hhs_fields(week):
        return {
            PK: rng.choice(_IDS),
            WEEK: week,
            "state": biased_choice("PA", [None, "pa"]),
            "hospital_name": biased_choice("Alder", _NAMES),
            "address": biased_choice("1 Elm St", _STREETS),
            "city": biased_choice("Erie", ["N/A", "Kent"]),
            "zip": biased_choice("00001", [" 2 ", "", "1-2", "1234567890"]),
            "fips_code": biased_choice(None, ["007"]),
            POINT: biased_choice(None, _POINTS),
            **{measure: biased_choice("5", _NUMBERS, 0.9) for measure in MEASURES},
        }

    def generate_cms_fields():
        return {
            "facility_id": rng.choice(
                [*_IDS, f"rated{rng.randrange(12)}", f"rated{rng.randrange(12)}"]
            ),
            "facility_name": biased_choice("Alder", _NAMES),
            "address": biased_choice("1 Elm St", _STREETS),
            "city": biased_choice("Erie", ["Not Available", "-999999"]),
            "state": "PA",
            "zip_code": biased_choice("1", ["02", None, "x"]),
            "county_name": biased_choice(None, ["Elk"]),
            "hospital_type": biased_choice("Acute", [None]),
            "hospital_ownership": None,
            "emergency_services": biased_choice(
                "Yes", [" y ", "OFF", "0", "Maybe", "Maybe", None], 0.5
            ),
            "hospital_overall_rating": biased_choice(
                "3", ["2.5", "3.5", "-1", "9", "Not Available", None, "x", "3e10"], 0.4
            ),
        }

    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    hospitals = [
        {
            PK: pk,
            "hospital_name": biased_choice("Alder", _NAMES, 0.3),
            "address": biased_choice("1 Elm St", _STREETS, 0.3),
            "city": biased_choice("Erie", [None, "", "erie", "Kent"], 0.5),
            "state": biased_choice("PA", [None, "OH"], 0.6),
            "zip": biased_choice(1, [None, 2, 3], 0.4),
            "lat": rng.choice(
                [None, 40, 40, 40.25, 40.5, 40.499999, 41.5, -0.000001, 90, 91]
            ),
            "long": rng.choice([None, -80, -80, -80, -80.25, -79.75, 180, -180]),
            "hospital_type": biased_choice("Acute", [None, "Rehab"]),
            "ems_provided": biased_choice(True, [None, False]),
        }
        for pk in _STORED_IDS
    ]

    def generate_measures():
        if rng.random() < 0.3:
            return dict.fromkeys(MEASURES, rng.choice([5, 5, 5, 0, None]))
        return {
            m: biased_choice(
                rng.randrange(1, 20) / 2, [None, 0, -5, 0.000001, 4000.5], 0.85
            )
            for m in MEASURES
        }

    beds = [
        {PK: pk, WEEK: week, **generate_measures()}
        for pk, reporting_rate in (
            (pk, rng.choice([0, 0.1, 0.7, 0.9, 1]))
            for pk in [*_STORED_IDS, "orphan", "lost"]
        )
        for week in _WEEKS
        if rng.random() < (0.5 if pk == "orphan" else reporting_rate)
    ]
    quality = [
        {
            PK: pk,
            "record_date": day(record_date),
            "quality_rating": rng.choice([None, 0, 1, 3, 3, 3, 5]),
        }
        for pk in [*_STORED_IDS, "orphan", "rated1"]
        for record_date in ("2021-01-01", "08-01", "10-07", "10-08", "2023-03-01")
        if rng.random() < 0.5
    ]

    tables = {"feed_files": [], "hhs_feed": [], "cms_feed": [], "feed_lines": []}
    # Files are stored in random order, some are missing from feed_files, and every third ID is used by both feeds.
    for file_id in rng.sample(range(1, 31), 30):
        feed, week, row_count = (
            rng.choice(["hhs", "cms"]),
            rng.choice(_FILE_WEEKS),
            rng.choice([0, 1, 25, 25, 25, 25]),
        )
        rows_by_feed = {
            "hhs": [
                generate_hhs_fields(biased_choice(week, ["2022-10-14", "soon"], 0.995))
                for _ in range(row_count)
            ],
            "cms": [generate_cms_fields() for _ in range(row_count)],
        }
        header = None
        if file_id > 18:
            fields = [*(HHS_FIELDS if feed == "hhs" else CMS_HEADERS), "note, if any"]
            fields = rng.sample(fields, len(fields) - (rng.random() < 0.2))
            header = to_csv_record(
                [
                    CMS_HEADERS.get(f, f) if feed == "cms" else f
                    for f in [*fields, fields[0]]
                ]
            )
            for row in rows_by_feed[feed]:
                values = [
                    *(row.get(field, '"x",\ny') for field in fields),
                    "second",
                    "surplus",
                ]
                csv_text = to_csv_record(
                    values[: biased_choice(len(fields) + 1, [0, 3, len(values)], 0.97)]
                )
                tables["feed_lines"].append({"file_id": file_id, "csv_text": csv_text})
        else:
            for feed_name in ("hhs", "cms") if file_id % 3 == 0 else (feed,):
                tables[f"{feed_name}_feed"] += [
                    {"file_id": file_id, **row} for row in rows_by_feed[feed_name]
                ]
        if rng.random() < 0.9:
            received_at = datetime(2022, 10, 23, 23, 59, 59) + timedelta(
                days=file_id, seconds=rng.randrange(2)
            )
            tables["feed_files"].append(
                feed_file_row(
                    file_id, feed, rng.choice(_FILE_DATES), header, received_at
                )
            )
    return {
        "hospitals": hospitals,
        "hospital_beds": beds,
        "hospital_quality": quality,
        **tables,
    }
