"""Tests for language identification on held-out texts. The toy languages are synthetic."""

import random
import zlib

from bedcensus.llm.language import identify_languages, train_language_model
from bedcensus.llm.queries import document_languages
from tests.llm.support import documents, read_sample_table, with_conflicting_columns
from tests.support import assert_rows

# Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk ol en ud ik ør",
    "no": "sk ol en ud ik øy",
    "sv": "sk ol en ud ik ör",
    "es": "ra mi to la do ñe",
    "pt": "ra mi to la do ão",
    "unlisted": "ка ли мо су",
}


def generate_texts(rng, count):
    def generate_text(lang):
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang].split(), k=3))
            for _ in range(rng.randint(10, 60))
        )

    return [(0, generate_text(lang), lang) for lang in SYLLABLES for _ in range(count)]


def test_distinguishes_languages_in_the_same_family(spark):
    rng = random.Random(0)
    train_df = documents(
        spark,
        [
            *generate_texts(rng, 60),
            (0, None, "da"),
            (0, "", "da"),
            (0, "unlabelled", None),
        ],
    )
    model = train_language_model(
        with_conflicting_columns(train_df, "draw", "size", "side"),
        examples_per_language=30,
    )
    assert {
        stage: len(classifier.weights)
        for stage, classifier in model.tournaments.items()
    } == {
        "": 3,
        "germanic": 3,
        "romance": 1,
        "only unlisted": 0,
    }
    predictions = [
        (model.predict(text.upper()), lang) for _, text, lang in generate_texts(rng, 50)
    ]
    assert sum(predicted == lang for (predicted, _), lang in predictions) >= 0.98 * len(
        predictions
    )
    assert all(0 < score <= 1 for (_, score), _ in predictions)

    sv_with_es_prefix = "ramito ñe " * 1000 + "skolen ör " * 120_000
    rows = [
        (1, None),
        (2, ""),
        (None, "12 ½ _ 😀"),
        (3, sv_with_es_prefix),
        (4, "ли"),
        (4, "ли"),
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    )
    expected = [("und", False)] * 3 + [("sv", True)] + [("unlisted", True)] * 2
    assert_rows(result_df.selectExpr("lang_pred", "score > 0"), expected)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_handles_single_language_and_empty_training_sets(spark):
    assert train_language_model(documents(spark, [(1, "text", "en")])).predict(
        "any"
    ) == ("en", 1.0)
    assert train_language_model(documents(spark, [])).predict("any") == ("und", 0.0)


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table(data_root, "documents", "sf0.01")
    }
    rows = document_languages(spark, data_root / "sf0.01").collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
