"""Hierarchical language identification: predict the family first, then the language within it.

Each stage is a one-vs-one classifier with one linear support vector machine (SVM) per pair of classes. An SVM
that only separates two closely related languages can rely on the few spellings in which they differ, and the
number of SVMs grows with the size of a family instead of quadratically with the total number of languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number

from bedcensus.llm.columns import deterministic_uniform, utf8_bytes
from bedcensus.llm.tasks import map_partitions, make_struct_udf
from bedcensus.session import create_literal_df

UNDETERMINED = "und"
# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en is nb nl nn no sv",
    "indic": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk tr uz",
}

_NGRAM_HASH_BITS = 15
_MAX_NGRAM_LENGTH = 4
_CHARS_PER_BATCH = 1 << 20
_FAMILY_CLASSIFIER_KEY = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels and one row of weights per pair of classes. A positive margin favours the first of the pair."""

    contestants: list[str]
    weights: np.ndarray

    def winner(self, buckets: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence from its minimum margin, which also breaks ties."""
        n_classes = len(self.contestants)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((n_classes, n_classes), np.inf)
        margins[first, second] = self.weights[:, buckets] @ values
        margins[second, first] = -margins[first, second]
        min_margins = margins.min(axis=1)
        best = np.lexsort((-min_margins, -(margins > 0).sum(axis=1)))[0]
        return self.contestants[best], float(1 + np.tanh(2 * min_margins[best])) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, plus one language classifier per family."""

    tournaments: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        if not self.tournaments or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_confidence = self.tournaments[_FAMILY_CLASSIFIER_KEY].winner(
            *features
        )
        language, confidence = self.tournaments[family].winner(*features)
        return language, family_confidence * confidence


def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 1500,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 4.0,
) -> LanguageModel:
    """Train on (text, lang) rows, hash-sampling at most ``examples_per_language`` distinct texts per language.

    Rows with a null in either column are ignored. Each SVM is fitted in its own task.
    """
    valid_rows = labelled.select("lang", "text").filter("lang IS NOT NULL")
    lang_counts = dict(valid_rows.groupBy("lang").count().collect())
    known_families = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_by_lang = {
        lang: known_families.get(lang, f"only {lang}") for lang in sorted(lang_counts)
    }
    classes = defaultdict(set)
    for lang, family in family_by_lang.items():
        classes[_FAMILY_CLASSIFIER_KEY].add(family)
        classes[family].add(lang)
    pair_rows = [
        (lang, stage, pair_id, 1 if label == pair[0] else -1)
        for lang, family in family_by_lang.items()
        for stage, label in ((_FAMILY_CLASSIFIER_KEY, family), (family, lang))
        for pair_id, pair in enumerate(combinations(sorted(classes[stage]), 2))
        if label in pair
    ]
    pairs = create_literal_df(
        labelled.sparkSession,
        pair_rows,
        {"lang": "string", "stage": "string", "duel": "int", "side": "int"},
    )

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "stage": [key[0]],
                "duel": [key[1]],
                "weights": [_fit_linear_svm(table, cost).tobytes()],
            }
        )

    examples = _sample_training_features(
        valid_rows, lang_counts, examples_per_language
    ).join(broadcast(pairs), "lang")
    weights = {
        stage: np.zeros(
            (len(labels) * (len(labels) - 1) // 2, 1 << _NGRAM_HASH_BITS), np.float32
        )
        for stage, labels in classes.items()
    }
    for row in (
        examples.groupBy("stage", "duel")
        .applyInArrow(fit, "stage string, duel int, weights binary")
        .collect()
    ):
        weights[row.stage][row.duel] = np.frombuffer(row.weights, np.float32)
    return LanguageModel(
        {
            stage: OneVsOneClassifier(sorted(labels), weights[stage])
            for stage, labels in classes.items()
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text``, keeping all rows and columns.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model had no training
    examples. Exact ties go to the first label in code point order. Requires no shuffle.
    """
    predict = make_struct_udf(
        lambda: lambda text: model.predict(text.decode(errors="replace")),
        "lang string, score double",
    )
    predictions = docs.withColumn("lang_pred", predict(utf8_bytes("text")))
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def _sample_training_features(
    labelled: DataFrame, lang_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Featurize up to ``limit`` texts per language in hash order, downsampling large languages before any shuffle."""

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (lang, draw, *_extract_features(text.decode(errors="replace")))
            for lang, draw, text in rows
        )

    counts_df = create_literal_df(
        labelled.sparkSession, lang_counts.items(), {"lang": "string", "size": "long"}
    )
    with_draw = labelled.join(broadcast(counts_df), "lang").withColumn(
        "draw", deterministic_uniform("text")
    )
    sampled = with_draw.filter(
        col("text").isNotNull() & (col("draw") * col("size") < 1.2 * limit)
    )
    schema = "lang string, draw double, buckets array<int>, values array<float>"
    examples = map_partitions(
        sampled.select("lang", "draw", utf8_bytes("text")).distinct(), featurize, schema
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return examples.withColumn("place", rank).filter(col("place") <= limit)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hash buckets and the square roots of their relative frequencies (unit L2 norm)."""
    counts = np.zeros(1 << _NGRAM_HASH_BITS, np.int64)
    for start in range(0, len(text), _CHARS_PER_BATCH):
        codepoints = np.frombuffer(
            f" {text[start : start + _CHARS_PER_BATCH].lower()} ".encode("utf-32-le"),
            np.uint32,
        )
        ngram_hashes = [np.zeros(len(codepoints) + 1, np.uint32)]
        for offset in range(_MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + codepoints[offset:]) * np.uint32(0x9E3779B1)
            )
        counts += np.bincount(
            np.concatenate(ngram_hashes[1:]) >> (32 - _NGRAM_HASH_BITS),
            minlength=len(counts),
        )
    buckets = np.flatnonzero(counts > 0)
    return buckets.astype(np.int32), np.sqrt(
        counts[buckets] / counts[buckets].sum(), dtype=np.float32
    )


def _fit_linear_svm(
    table: pa.Table, cost: float, tolerance: float = 0.02, max_epochs: int = 100
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    table = table.sort_by([("draw", "ascending"), ("side", "ascending")])
    examples = [
        (
            buckets.values.to_numpy().astype(np.intp),
            label.as_py() * values.values.to_numpy(),
        )
        for buckets, values, label in zip(
            table["buckets"], table["values"], table["side"]
        )
    ]
    weights = np.zeros(1 << _NGRAM_HASH_BITS, np.float32)
    duals = [0.0] * len(examples)
    diagonal = 0.5 / cost
    for _ in range(max_epochs):
        max_step = 0.0
        for i, (buckets, values) in enumerate(examples):
            gradient = float(weights[buckets] @ values) - 1 + diagonal * duals[i]
            if step := max(-duals[i], -gradient / (1 + diagonal)):
                duals[i] += step
                weights[buckets] += step * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights
