"""Tests for Merkle tree fingerprints against a hashlib reference, and for locating edits by tree comparison."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit, when

from bedcensus.llm.fingerprints import (
    compare_trees,
    locate_edits,
    merkle_tree,
    tree_similarity,
    with_fingerprints,
)
from bedcensus.session import create_literal_df
from tests.llm.support import documents, get_executed_plan, with_conflicting_columns
from tests.support import assert_rows, to_tuples

PARAGRAPHS = [f"paragraph {number} é😀" for number in range(20_000)]


def root_of(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := digest("paragraph", paragraph))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return digest(
        "root", "".join(digest("section", section) for section in sections if section)
    )


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        None,
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "\na",
        "A",
        "a\r\n",
        "a\nb",
        "b\na",
        "a\nb",
        "\n".join(PARAGRAPHS),
    ]
    result_df = with_fingerprints(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "tree", "fingerprint"
        )
    )
    assert_rows(
        result_df.select("text", "fingerprint"),
        [(text, root_of(text)) for text in texts],
    )
    assert len(set(map(root_of, texts))) == len(texts) - 2
    assert "Python" not in get_executed_plan(result_df)


def test_edits_are_located_and_change_few_section_digests(spark):
    old = PARAGRAPHS[:300]
    new = [*old[:40], "inserted", *old[40:200], "rewritten", *old[201:]]
    before_df = with_fingerprints(
        documents(spark, [(1, "\n".join(old)), (2, "same"), (3, "gone"), (None, "x")])
    )
    after_df = with_fingerprints(
        documents(spark, [(1, "\n".join(new))] * 2 + [(2, "same"), (None, "y")])
    )
    (edit,) = locate_edits(before_df, after_df).collect()
    for spans, paragraphs, expected in (
        (edit.removed, old, [old[200]]),
        (edit.added, new, ["inserted", "rewritten"]),
    ):
        assert [
            "\n".join(paragraphs)[span.start :][: span.length] for span in spans
        ] == expected
    old_sections, new_sections = (
        set(df.filter("doc_id = 1").select("tree.sections.digest").first()[0])
        for df in (before_df, after_df)
    )
    assert (
        len(new_sections - old_sections) <= 4 < len(old_sections) / 5
        and 0.99 < edit.likeness < 1
    )


def test_similarity_is_length_weighted_paragraph_overlap(spark):
    cases = [
        ("abc\nx", "abc\nyyy", 8 / 14),
        ("a\nb", "b\na", 1),
        ("a\na\na", "a", 0.5),
        ("a", "b", 0),
        (None, "", 1),
    ]
    pairs_df = create_literal_df(
        spark, [case[:2] for case in cases], {"old": "string", "new": "string"}
    )
    old, new = col("old"), col("new")
    trees_df = pairs_df.withColumn("old", merkle_tree(old)).withColumn(
        "new", merkle_tree(new)
    )
    result_df = trees_df.withColumns(
        {
            "both": compare_trees(old, new),
            "one": compare_trees(old, lit(None).cast("string")),
        }
    )
    assert to_tuples(result_df.select("both.likeness", "one.likeness")) == [
        (pytest.approx(case[2]), None) for case in cases
    ]


def test_locates_edited_sentences_within_a_paragraph(spark):
    old = "Head\n... One é😀. Two!? 三。One é😀. Tail"
    new = "Head\n... One é😀. Other. 三。Tail"
    before_df, after_df = (
        with_fingerprints(documents(spark, [(1, text)])) for text in (old, new)
    )
    (edit,) = locate_edits(before_df, after_df).collect()
    for (paragraph,), text, expected in (
        (edit.removed, old, ["Two!?", "One é😀."]),
        (edit.added, new, ["Other."]),
    ):
        assert (paragraph.start, paragraph.length) == (5, len(text) - 5)
        assert [
            text[span.start :][: span.length] for span in paragraph.sentences
        ] == expected
    assert edit.likeness == pytest.approx(
        1 - len("Two!? One é😀. Other. ") / len(f"{old}\n{new}\n")
    )


def test_tree_similarity_matches_compare_trees(spark):
    rng = random.Random(0)
    parts = ["a", "é😀", ". ", "? ", "。", "\n", "\n\n", " "]
    texts = [
        ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2)]
        for _ in range(500)
    ]
    old, new = col("old"), col("new")
    pairs_df = create_literal_df(spark, texts, {"old": "string", "new": "string"})
    trees_df = pairs_df.withColumn("old", merkle_tree(old)).withColumn(
        "new", merkle_tree(new)
    )
    null_similarity = tree_similarity(old, when(lit(False), new))
    actual = to_tuples(
        trees_df.select(
            compare_trees(old, new)["likeness"],
            tree_similarity(old, new),
            null_similarity,
        )
    )
    assert actual == [
        (expected, pytest.approx(expected), None) for expected, *_ in actual
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = with_fingerprints(documents(spark, []))
    assert empty_df.isEmpty() and locate_edits(empty_df, empty_df).isEmpty()
