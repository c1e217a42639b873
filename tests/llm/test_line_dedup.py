"""Tests for line deduplication against a brute-force reference that compares each line with all earlier lines."""

import random
from itertools import pairwise

import pytest

from bedcensus.llm.columns import WHITE_SPACE
from bedcensus.llm.line_dedup import remove_repeated_runs
from bedcensus.llm.queries import texts_without_repeats
from tests.llm.support import (
    documents,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def brute_force_dedup(texts, min_lines, min_words):
    lines_by_doc = {
        doc_id: [
            (pos, line.strip(WHITE_SPACE))
            for pos, line in enumerate((text or "").split("\n"))
            if line.strip(WHITE_SPACE)
        ]
        for doc_id, text in sorted(texts.items())
    }
    seen_suffixes, deduped_rows = {}, []
    for doc_id, doc_lines in lines_by_doc.items():
        removed = set()
        for start, (_, line) in enumerate(doc_lines):
            for suffix in seen_suffixes.setdefault(line, []):
                pairs = list(zip(doc_lines[start:], suffix))
                run = doc_lines[
                    start : start
                    + next(
                        (pos for pos, (a, b) in enumerate(pairs) if a[1] != b[1]),
                        len(pairs),
                    )
                ]
                word_count = sum(len(text.encode().split()) for _, text in run)
                if len(run) >= min_lines or word_count >= min_words or run == doc_lines:
                    removed.update(pos for pos, _ in run)
            seen_suffixes[line].append(doc_lines[start:])
        for (prev_pos, _), (next_pos, _) in pairwise(doc_lines):
            if {prev_pos, next_pos} <= removed:
                removed.update(range(prev_pos, next_pos))
        retained_lines = (
            line
            for pos, line in enumerate((texts[doc_id] or "").split("\n"))
            if pos not in removed
        )
        deduped_rows.append(
            (doc_id, texts[doc_id] and "\n".join(retained_lines), len(removed))
        )
    return deduped_rows


@pytest.mark.parametrize("min_lines, min_words", [(3, 9), (4, 1000), (1, 50)])
def test_removed_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    pool = [" ".join(random_words(rng, count)) for count in (1, 1, 2, 3, 5, 8, 9)]
    pool += ["", " \r", f"\t{pool[0]} \r"]
    texts = {
        doc_id: "\n".join(rng.choices(pool, k=rng.randrange(20)))
        for doc_id in rng.sample(range(-99, 99), 60)
    }
    texts |= {100: None, 101: "", 102: "\n\n\n\n", 103: "é\n" * 9}
    deduped_df = remove_repeated_runs(
        documents(spark, texts.items()), min_lines, min_words
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force_dedup(texts, min_lines, min_words),
    )


def test_removes_fully_duplicated_text_regardless_of_length(spark):
    originals = {
        1: "hello",
        2: "one\ntwo\nthree\nfour",
        6: "three\ntwo",
        7: "hello\nown",
        8: "late",
        9: "late\nagain",
    }
    duplicates = {3: " hello ", 4: "two\n\nthree", 5: "four", 10: "three\ntwo"}
    deduped_df = remove_repeated_runs(
        documents(spark, [*originals.items(), *duplicates.items(), (1, "hello")])
    )
    expected = [
        *originals.items(),
        *((doc_id, "") for doc_id in duplicates),
        (1, "hello"),
    ]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"own\n{long_text}\nend"),
        (None, long_text[:99]),
        (3, "line 7\nline 8\nother\nline 9"),
    ]
    deduped_df = remove_repeated_runs(
        with_conflicting_columns(
            documents(spark, rows), "removed_runs", "fingerprint", "salt"
        )
    )
    assert_rows(
        deduped_df.selectExpr(
            "doc_id",
            "text",
            "string(removed_runs)",
            "fingerprint || salt || `odd.name`",
        ),
        [
            (
                doc_id,
                *(("own\nend", "[{1, 20000}]") if doc_id == 2 else (text, "[]")),
                "theirs" * 3,
            )
            for doc_id, text in rows
        ],
    )


def test_sample_document_dedup_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(data_root, "documents")
    }
    expected = brute_force_dedup(texts, 3, 50)
    assert 0 < sum(num_removed > 0 for *_, num_removed in expected) < len(texts) / 3
    assert_rows(
        texts_without_repeats(spark, data_root / "sf0.001").drop("removed_runs"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()
