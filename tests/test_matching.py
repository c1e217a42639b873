"""Tests for fuzzy matching of facilities to hospitals. Names, addresses and typos are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, expr

from bedcensus.functions.similarity import WORD_MATCH_THRESHOLD, word_similarity
from bedcensus.plans.identity import matching, sites
from bedcensus.plans.identity.queries import match_facility_forms, match_hospitals_fuzzy
from bedcensus.schema import CMS_FEED, FACILITY_FORMS, HHS_FEED, HOSPITALS, PK, POINT
from bedcensus.sources.scratch import materialize
from bedcensus.sources.tables import read_table
from bedcensus.specs import render_spec_sql
from tests.support import (
    assert_rows,
    cms_row,
    connect_duckdb,
    make_df,
    hhs_row,
    hospital,
    settings,
    measure_shuffle_bytes,
    write_tables,
)

PLACEHOLDER = matching.PLACEHOLDER_IDS[0]


def get_matched_ids(spark, forms, hospitals):
    """Return the matched hospital ID for each form, in input order."""
    facilities = make_df(spark, FACILITY_FORMS, forms).withColumnRenamed(
        PK, "reported_id"
    )
    return [
        row[PK]
        for row in matching.match_facilities(facilities, hospitals)
        .orderBy("row_id")
        .collect()
    ]


def assert_matches_brute_force(forms, hospitals):
    """Assert that the matches equal those from scoring the full cross join, and return the matched IDs in order."""
    facilities = forms.withColumnRenamed(PK, "reported_id")
    standardized_facilities = materialize(
        matching._standardize_descriptions(
            facilities.withColumnRenamed("row_id", "facility"), "reported_id"
        )
    )
    standardized_hospitals = materialize(
        matching._standardize_descriptions(hospitals.filter(col(PK) != PLACEHOLDER), PK)
    )
    pairs = standardized_facilities.repartition(8).crossJoin(
        standardized_hospitals.selectExpr(
            PK, "struct(*) AS matched", "false AS has_twin"
        )
    )
    expected = matching._best(pairs).withColumnRenamed("facility", "row_id")
    actual = (
        matching.match_facilities(facilities, hospitals)
        .select(*expected.columns)
        .orderBy("row_id")
        .collect()
    )
    assert [row for row in actual if row[PK]] == sorted(expected.collect())
    return [row[PK] for row in actual]


def add_typo(rng, text):
    """Return the text with one random letter deleted, duplicated, substituted or transposed with the next."""
    pos = rng.choice([i for i in range(len(text) - 1) if text[i : i + 2].isalpha()])
    letter, next_letter = text[pos], text[pos + 1]
    typo = rng.choice(
        [next_letter, letter * 2 + next_letter, "x" + next_letter, next_letter + letter]
    )
    return text[:pos] + typo + text[pos + 2 :]


def test_each_rule_matches_and_single_attribute_is_insufficient(spark, tmp_path):
    def feed_row(pk, name, address, zip_code="9", point=None):
        return hhs_row(
            1, pk, hospital_name=name, address=address, zip=zip_code, **{POINT: point}
        )

    folder = write_tables(
        tmp_path,
        hospitals=[
            hospital(
                "0042",
                "Alder Ridge Clinic",
                address="12 Maple Street",
                zip=1,
                lat=40,
                long=-80,
            ),
            hospital("0050", "Twin Oaks", address="5 Fir Lane", zip=2),
            hospital("0051", "Twin Oaks", address="5 Fir Lane", zip=2),
            hospital(PLACEHOLDER, "Birch House", address="7 Elm Road", zip=3),
        ],
        hhs_feed=[
            feed_row("0042", "Known, so not listed", None),
            feed_row("42", "ALDER RIDGE CLINIC", None),
            feed_row("0042 ", "Renamed", "12 Maple Street, Building 2"),
            feed_row("a", "Alder  Ridge Clinic - Main Campus", "12 maple street", "1"),
            feed_row("b", "Alder Ridge Clinic", None, point="POINT (-80.0009 39.9991)"),
            feed_row("c", None, "12 Maple Street", point="POINT (-80 40)"),
            feed_row("d", "Clinic Alder Rigde", "12 Maple Street", "1"),
            feed_row("e", "Alder Ridge Clinic", "12 Mapel Stret", "1"),
            feed_row(
                "name only",
                "Alder Ridge Clinic",
                "13 Maple Street",
                "1",
                point="POINT (-80 40.01)",
            ),
            feed_row("address only", "Other Place Altogether", "12 Maple Street", "1"),
            feed_row(PLACEHOLDER, "Birch House", "7 Elm Road", "3"),
            feed_row(None, None, None, None),
        ],
        cms_feed=[
            cms_row(
                2, "twin", facility_name="Twin Oaks", address="5 Fir Lane", zip_code="2"
            )
        ],
    )
    assert_rows(
        match_hospitals_fuzzy(spark, folder).select(
            "reported_id", PK, "rule", "is_ambiguous"
        ),
        [
            ("42", "0042", "id_and_name", False),
            ("0042 ", "0042", "id_and_address", False),
            ("a", "0042", "name_and_address", False),
            ("b", "0042", "name_and_position", False),
            ("c", "0042", "address_and_position", False),
            ("d", "0042", "similar_name_and_address", False),
            ("e", "0042", "name_and_similar_address", False),
            ("twin", "0050", "name_and_address", True),
            *(
                (unmatched_id, None, None, None)
                for unmatched_id in ("name only", "address only", PLACEHOLDER, None)
            ),
        ],
    )


def test_recovers_masked_ids_in_sample(spark, data_root):
    folder = str(data_root / "sf0.01")
    hospitals = read_table(spark, folder, HOSPITALS)
    valid_ids = [row[PK] for row in hospitals.collect() if row[PK] != PLACEHOLDER]
    masked_feeds = [
        read_table(spark, folder, feed)
        .filter(col(id_col).isin(valid_ids))
        .withColumn(id_col, expr(f"'hidden ' || {id_col}"))
        for feed, id_col in ((HHS_FEED, PK), (CMS_FEED, "facility_id"))
    ]
    results = matching.match_facilities(
        matching.unidentified_facilities(*masked_feeds, hospitals), hospitals
    ).collect()
    site_by_pk = dict(sites.link_sites(hospitals).select(PK, "site_pk").collect())
    matched = [row for row in results if row[PK]]
    correct = [
        row
        for row in matched
        if site_by_pk[row[PK]] == site_by_pk[row.reported_id.removeprefix("hidden ")]
    ]
    assert len(correct) >= 0.99 * len(matched) and len(correct) >= 0.85 * len(results)


def test_selects_most_similar_hospital_despite_abbreviations_and_typos(spark):
    location = {"zip": 1, "lat": 40, "long": -80}
    hospital_rows = [
        hospital("1", "Alder Bridge Clinic", address="14 Maple Street", **location),
        hospital("2", "Alder Ridge Clinic", address="12 Maple Street", **location),
    ]
    forms = [
        hospital(None, "Alder Ridge Clinic", address="12 Maple St", zip=1),
        hospital(None, "Aldor Ridge Clinic", address="12 Maple St", **location),
        hospital(
            None, "Alder Ridge Clinic", address="12 Maple St", zip=9, lat=30, long=-90
        ),
    ]
    assert get_matched_ids(spark, forms, make_df(spark, HOSPITALS, hospital_rows)) == [
        "2",
        "2",
        None,
    ]


def test_matches_sample_hospitals_with_typos_in_name_and_address(spark, data_root):
    rng = random.Random(0)
    hospitals = read_table(spark, data_root / "sf0.01", HOSPITALS)
    hospital_rows = sorted(
        hospitals.filter(col(PK) != PLACEHOLDER)
        .dropna(subset=["hospital_name", "address"])
        .collect()
    )
    forms = [
        hospital(
            None,
            add_typo(rng, row.hospital_name),
            address=add_typo(rng, row.address).replace("Street", "St"),
            zip=row.zip,
        )
        for row in hospital_rows
    ]
    site_by_pk = dict(sites.link_sites(hospitals).select(PK, "site_pk").collect())
    is_correct = [
        site_by_pk[matched_id] == site_by_pk[row[PK]]
        for row, matched_id in zip(
            hospital_rows, get_matched_ids(spark, forms, hospitals)
        )
        if matched_id
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and sum(is_correct) >= 0.9 * len(
        forms
    )


def test_matches_dense_street_without_comparing_all_pairs(spark, monkeypatch):
    hospital_rows = [
        hospital(
            str(n),
            "Mercy Hospital",
            address=f"{n} Maple Street",
            zip=1,
            lat=40,
            long=-80,
        )
        for n in range(1, 401)
    ]
    forms = [
        {**row, PK: None, "hospital_name": "Mercy Hosptial"} for row in hospital_rows
    ]
    pair_counts, original_best = [], matching._best
    monkeypatch.setattr(
        matching,
        "_best",
        lambda pairs: pair_counts.append(pairs.count()) or original_best(pairs),
    )
    assert get_matched_ids(spark, forms, make_df(spark, HOSPITALS, hospital_rows)) == [
        row[PK] for row in hospital_rows
    ]
    assert pair_counts == [len(forms)]


def test_matching_equals_brute_force_when_only_oversized_blocks_are_shared(spark):
    rng = random.Random(0)
    words = [
        "birchwood",
        *(
            "".join(rng.choices("acdefgklmnpu", k=9))
            for _ in range(matching.BLOCK_SIZE_THRESHOLD + 3)
        ),
    ]
    clinic_location = {"zip": 2, "lat": 41, "long": -81}
    grace_location = {"zip": 3, "lat": 42, "long": -82}
    hospital_rows = [hospital("north", "Polar Clinic", lat=80, long=179.99)]
    for n, word in enumerate(words):
        hospital_rows += [
            hospital(
                f"chain {n}",
                "Mercy Hospital",
                address=f"100 {word} Street",
                zip=100 + n,
            ),
            hospital(
                f"unit {n}", f"{word} Clinic", address="7 Tower Road", **clinic_location
            ),
            hospital(
                f"namesake {n}",
                "Grace Hospital",
                address=f"{n + 200} {word} Lane",
                **grace_location,
            ),
        ]
    forms = [
        hospital(None, "Mercy Hospital", address="100 Pirchwood Street"),
        hospital(None, "Pirchwood Clinic", address="7 Tower Road", zip=2),
        hospital(None, "Grace Hospital", address="PO Box 9", **grace_location),
        hospital(None, "Polar Clinic", lat=80, long=-179.97),
    ]
    forms += [
        hospital(
            None,
            add_typo(rng, row["hospital_name"]),
            address=add_typo(rng, row["address"]),
        )
        for row in hospital_rows[1:]
    ]
    matched_ids = assert_matches_brute_force(
        make_df(spark, FACILITY_FORMS, forms), make_df(spark, HOSPITALS, hospital_rows)
    )
    assert matched_ids[:4] == ["chain 0", "unit 0", "namesake 0", "north"]


def test_shuffle_size_grows_at_most_linearly_with_row_count(spark):
    def get_shuffle_bytes(num_rows):
        location = {"zip": 1, "lat": 40, "long": -80}
        hospital_rows = [
            hospital(
                f"H{n:03}", "Mercy Hospital", address=f"{n} Maple Street", **location
            )
            for n in range(num_rows)
        ]
        distant_forms = [
            hospital(
                None, "Mercy Hospital", address="Maple Street", zip=2, lat=30, long=-90
            )
        ] * num_rows
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            return measure_shuffle_bytes(
                spark,
                lambda: get_matched_ids(
                    spark, distant_forms, make_df(spark, HOSPITALS, hospital_rows)
                ),
            )

    assert get_shuffle_bytes(500) < 5 * get_shuffle_bytes(100)


@pytest.mark.parametrize("crowded_place", [3, 1000])
def test_matching_equals_brute_force_on_random_names_and_addresses(
    spark, monkeypatch, crowded_place
):
    rng = random.Random(0)
    words = "12 123 123a alder aldor adler maple mapel broad roads road north west of".split()

    def random_hospital(pk):
        name, address = (
            " ".join(rng.sample(words, rng.randint(0, 4))) for _ in range(2)
        )
        lat = round(rng.choice([40, 41]) + rng.random() / 25, 6)
        coordinates = {"lat": lat, "long": -80} if rng.random() < 0.6 else {}
        return hospital(
            pk, name, address=address, zip=rng.choice([1, 2, None]), **coordinates
        )

    hospital_rows = [random_hospital(str(n)) for n in range(1, 251)]
    hospital_rows += [{**row, PK: f"0{row[PK]}"} for row in hospital_rows[:20]]
    forms = [random_hospital(rng.choice([None, str(n)])) for n in range(300)]
    monkeypatch.setattr(matching, "CROWDED_PLACE", crowded_place)
    monkeypatch.setattr("bedcensus.operators.salted.ROWS_PER_LANE", 4)
    matched_ids = assert_matches_brute_force(
        make_df(spark, FACILITY_FORMS, forms), make_df(spark, HOSPITALS, hospital_rows)
    )
    assert sum(pk is not None for pk in matched_ids) > 50


def test_matching_does_not_broadcast_even_small_inputs(
    spark, tmp_path, monkeypatch, capsys
):
    folder = write_tables(
        tmp_path,
        hospitals=[hospital("1", "Alder Clinic", address="12 Maple Street")],
        hhs_feed=[
            hhs_row(1, PLACEHOLDER, hospital_name="Aldor Clinic", address="12 Mapel St")
        ],
    )
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    monkeypatch.setattr(matching, "CROWDED_PLACE", 0)
    assert [row[PK] for row in match_hospitals_fuzzy(spark, folder).collect()] == ["1"]
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_matching_equals_brute_force_on_sample_forms(spark, data_root):
    assert_matches_brute_force(
        *(
            read_table(spark, data_root / "sf0.001", table)
            for table in (FACILITY_FORMS, HOSPITALS)
        )
    )


def test_finds_all_similar_words_of_any_length(spark, tmp_path):
    rng, words = random.Random(0), set()
    for length in range(1, 25):
        for alphabet in ("abcdé", "0123"):
            word = rng.choices(alphabet, k=length)
            for _ in range(9):
                pos = rng.randrange(len(word) + 1)
                words |= {
                    "".join(word),
                    "".join(word[:pos] + word[pos : pos + 2][::-1] + word[pos + 2 :]),
                }
                word[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet + "x", k=rng.randint(0, 1)
                )
    hospitals = make_df(
        spark, HOSPITALS, [hospital(word, word) for word in sorted(words - {""})]
    )
    tokens_expr = f"array(named_struct('word', {PK}, 'weight', 1))"
    tokenized_df = materialize(
        hospitals.selectExpr(
            f"{PK} AS facility", f"{tokens_expr} AS name", f"{tokens_expr} AS street"
        )
    )
    actual = matching.with_spellings(tokenized_df, tokenized_df, str(tmp_path))
    pairs = (
        tokenized_df.select("facility")
        .repartition(8)
        .crossJoin(tokenized_df.selectExpr("facility AS other"))
    )
    expected = pairs.filter(
        f"{word_similarity('facility', 'other')} >= {WORD_MATCH_THRESHOLD}"
    ).collect()
    assert_rows(
        actual.selectExpr("facility", "explode(name_spellings[0].partners.word)"),
        list(map(tuple, expected)),
    )


def test_form_match_rate_approximates_share_from_known_hospitals(spark, data_root):
    forms = match_facility_forms(spark, data_root / "sf0.01").collect()
    assert len(forms) == read_table(spark, data_root / "sf0.01", FACILITY_FORMS).count()
    assert 0.68 < sum(row[PK] is not None for row in forms) / len(forms) < 0.8


def test_row_counts_reconcile_with_unidentified_rows(spark, tables_folder):
    expected = connect_duckdb(tables_folder).sql(
        render_spec_sql("unidentified_row_count")
    )
    actual_count = sum(
        row.row_count for row in match_hospitals_fuzzy(spark, tables_folder).collect()
    )
    assert [(actual_count,)] == expected.fetchall()
