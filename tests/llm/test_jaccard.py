"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bedcensus.llm.jaccard import jaccard_join
from bedcensus.llm.prefix_filter import PrefixFilter
from bedcensus.llm.queries import near_duplicate_groups
from bedcensus.llm.shingles import shingle_hashes
from tests.llm.support import (
    documents,
    random_words,
    read_sample_table,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_rows


def shingles(text, size):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return (
        {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
        if words
        else set()
    )


def brute_force_clusters(rows, size, threshold):
    shingle_sets = {
        doc_id: shingles(text, size) for doc_id, text in rows if doc_id is not None
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def brute_force_clusters_with_link_counts(rows, size, threshold):
    shingle_sets = {
        doc_id: shingles(text, size) for doc_id, text in rows if doc_id is not None
    }
    link_counts = Counter()
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update((left, right))
    return [
        (*row, link_counts[row[0]])
        for row in brute_force_clusters(rows, size, threshold)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return words


def edge_case_corpus():
    """Build a corpus with near-threshold clusters, a transitive chain, shared boilerplate and edge-case texts."""
    rng = random.Random(1)
    base, chain, boilerplate, long_doc = (
        random_words(rng, count) for count in (70, 400, 30, 30_000)
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)] + [
        base[:40]
    ] * 60
    texts += [chain[start : start + 100] for start in range(0, 300, 7)]
    texts += [boilerplate + random_words(rng, rng.randint(0, 9)) for _ in range(70)]
    texts += [
        apply_random_edits(rng, words, num_edits)
        for words in (random_words(rng, 60) for _ in range(20))
        for num_edits in (0, 1, 2)
    ]
    texts = [
        " ".join(words)
        for words in [*texts, long_doc, apply_random_edits(rng, long_doc, 200)]
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\x0bB\r\n",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x x x x x x",
        "x x x x x x x x",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return rows + rows[::40] + [(None, "A b")]


@pytest.mark.parametrize(
    "size, threshold, tuning",
    [
        (4, "0.85", {}),
        (5, "0.8", {"block_shingles": 12_000, "counters": 512, "orders": 2}),
    ],
    ids=["whole gatherings", "split gatherings"],
)
def test_components_and_links_match_brute_force(spark, size, threshold, tuning):
    rows = edge_case_corpus()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "pivot", "token", "n_shingles", "component_id"
    )
    result = jaccard_join(docs_df, size, float(threshold), **tuning)
    assert_rows(result.members, brute_force_clusters(rows, size, Fraction(threshold)))
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    for left, right, similarity in result.links.collect():
        assert (
            similarity
            == len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right])
            >= float(threshold)
        )


def test_link_counts_match_brute_force(spark):
    rows = edge_case_corpus()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_links", "copies", "digest"
    )
    result = jaccard_join(
        docs_df, counters=512, block_shingles=40_000, count_links=True
    )
    assert_rows(
        result.members, brute_force_clusters_with_link_counts(rows, 5, Fraction(4, 5))
    )


def test_groups_count_all_links_between_distinct_near_duplicates(spark, tmp_path):
    text = " ".join(random_words(random.Random(0), 100))
    rows = [*((doc_id, f"{text} end{doc_id}") for doc_id in range(4)), (4, "alone")]
    folder = write_table(
        tmp_path, "documents", rows, doc_id=pa.int64(), text=pa.string()
    )
    result_df = near_duplicate_groups(spark, folder).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows(result_df, [*((doc_id, 0, 3) for doc_id in range(4)), (4, 4, 0)])


def test_sample_document_groups_match_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(data_root, "documents")
    ]
    assert_rows(
        near_duplicate_groups(spark, data_root / "sf0.001"),
        brute_force_clusters_with_link_counts(rows, 4, Fraction("0.85")),
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    result = jaccard_join(documents(spark, []), counters=512, count_links=count_links)
    assert result.members.isEmpty() and result.links.isEmpty()


def test_similarity_threshold_is_inclusive():
    prefix_filter = PrefixFilter(Fraction(17, 20), 3, np.zeros(1, np.uint8))
    for seed in range(200):
        words = [f"{seed}-{i}" for i in range(20)]
        shingle_sets = [
            shingle_hashes(" ".join(part).encode(), 1)
            for part in (words, words[:17], words[4:])
        ]
        assert list(prefix_filter.spanning_links(shingle_sets, np.arange(3))) == [
            (0, 1, 0.85)
        ]


def test_each_additional_ordering_prunes_more_candidates():
    rng = np.random.default_rng(0)
    shingle_sets = [np.sort(rng.choice(2000, 100, replace=False)) for _ in range(80)]
    candidate_counts = [
        PrefixFilter(Fraction(4, 5), num_orderings, np.zeros(1, np.uint8))
        .candidates(shingle_sets)
        .sum()
        for num_orderings in (1, 2, 3)
    ]
    assert candidate_counts[0] > candidate_counts[1] > candidate_counts[2]
