"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from bedcensus.llm.tables import read_corpus_table
from bedcensus.sources.scratch import materialize
from tests.llm.support import random_words, with_conflicting_columns, write_table

DOCUMENT_TYPES = dict(
    zip(
        corpus_pipeline.DOCUMENT_COLUMNS,
        [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
    )
)
TOXIC = set(range(0, 120, 8))
EXACT_COPY = 200
BORROWER = 201
NEAR_COPY = 202
WORDLESS = {203, 204}


def write_corpus(folder, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b"][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    write_table(folder, "labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    return write_table(folder, "documents", rows, **DOCUMENT_TYPES)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return its input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(random_words(rng, 150) + ["zorx", "vyxt"] * (doc_id in TOXIC))
        for doc_id in range(120)
    }
    texts |= {
        EXACT_COPY: texts[1],
        BORROWER: f"own words\n{texts[2]}",
        NEAR_COPY: f"{texts[3]} more",
        203: None,
        204: "",
    }
    rows = [*texts.items(), (5, texts[5]), (None, "a text without an id")]
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        rows,
        [(doc_id, int(doc_id in TOXIC)) for doc_id in range(100)],
    )
    docs_df = read_corpus_table(spark, folder, "documents")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(
                    docs_df, "predicted", "removed_lines", "component_id", "copies"
                ),
                folder,
            )
        )
        results[name] = docs_df.collect()
        assert (
            name == "packing"
            or docs_df.dtypes == read_corpus_table(spark, folder, "documents").dtypes
        )
    return results


def ids(rows):
    return {row.doc_id for row in rows}


def test_filters_remove_only_toxic_and_duplicate_content(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == TOXIC
    assert ids(stages["toxicity"]) - ids(stages["line_dedup"]) == {EXACT_COPY}
    assert ids(stages["line_dedup"]) - ids(stages["jaccard_join"]) == {NEAR_COPY}
    changed_rows = set(stages["jaccard_join"]) - set(stages["input"])
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (BORROWER, "own words", 9)
    ]


def test_mixed_word_counts_match_source_weights(stages):
    def count_words(rows, *sources):
        return sum(
            len((row.text or "").split()) for row in rows if row.source in sources
        )

    total_words = count_words(stages["jaccard_join"], "a", "b", None)
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        assert count_words(stages["mixing"], source) == pytest.approx(
            total_words * weight / 8, abs=300
        )
    assert not ids(stages["mixing"]) & WORDLESS


def test_every_mixed_row_is_packed(stages):
    first_pieces = [piece for piece in stages["packing"] if piece.start == 0]
    assert sorted(map(str, (piece.doc_id for piece in first_pieces))) == sorted(
        str(row.doc_id) for row in stages["mixing"]
    )
    assert sum(piece.length for piece in stages["packing"]) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
