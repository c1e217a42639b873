"""Tests for toxicity classification on held-out texts. The generated texts and toxic words are synthetic."""

import random
import zlib

import pytest

from bedcensus.llm.queries import document_toxicity
from bedcensus.llm.toxicity import score_toxicity, train_toxicity_model
from bedcensus.session import create_literal_df
from tests.llm.support import (
    documents,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, to_tuples

VOCABULARY = random_words(random.Random(0), 3000)
TOXIC_WORDS = ["zorx", "squarbly", "vyxt", "wuzzock", "yurt-yurt"]


def text(rng, num_clean_words, num_toxic_words=0):
    words = rng.choices(VOCABULARY, k=num_clean_words) + rng.choices(
        TOXIC_WORDS, k=num_toxic_words
    )
    return " ".join(rng.sample(words, len(words)))


def make_label_df(spark, rows):
    return create_literal_df(spark, rows, {"doc_id": "long", "toxic": "int"})


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)]
    docs_df = documents(
        spark,
        [
            (doc_id, text(rng, rng.randint(20, 900), 5 * toxic))
            for doc_id, toxic in labels
        ]
        + [(-1, None)],
    )
    edge_case_labels = [(None, 1), (1, None), (-1, 0), (9999, 1), *labels[:9]]
    return train_toxicity_model(
        with_conflicting_columns(docs_df, "toxic", "fold"),
        make_label_df(spark, labels + edge_case_labels),
        max_examples=350,
    )


def test_detects_toxic_word_variants_anywhere_in_long_text(spark, model):
    rng = random.Random(2)
    toxic = [text(rng, 200, 5) for _ in range(30)] + [
        text(rng, 30_000) + " ZORX!! you,Wuzzocks «vyxt» zorx. Squarbly"
    ]
    clean = [text(rng, num_words) for num_words in (1, 5, 50, 500, 30_000) * 3] + [
        None,
        None,
        "",
        "?!",
    ]
    docs_df = documents(
        spark,
        [(1, content) for content in toxic] + [(None, content) for content in clean],
    )
    scored_df = score_toxicity(
        with_conflicting_columns(docs_df, "score", "predicted", "gain"), model
    )
    assert_rows(
        scored_df.groupBy("doc_id", "predicted").count(),
        [(1, 1, len(toxic)), (None, 0, len(clean))],
    )
    assert set(
        to_tuples(
            scored_df.filter("NOT coalesce(text, '') RLIKE '[a-z]'").select(
                "score", "gain"
            )
        )
    ) == {(0, 0)}


def test_untrained_model_predicts_non_toxic(spark, model):
    untrained_model = train_toxicity_model(
        documents(spark, []), make_label_df(spark, [])
    )
    assert to_tuples(
        score_toxicity(documents(spark, [(1, "zorx zorx")]), untrained_model).select(
            "score", "predicted"
        )
    ) == [(0, 0)]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_table(data_root, "labels", "sf0.1")
    }
    rows = document_toxicity(spark, data_root / "sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + pairs.count((0, 1))
    ) and true_positives >= 0.9 * (true_positives + pairs.count((1, 0)))
