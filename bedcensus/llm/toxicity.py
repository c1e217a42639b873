"""Toxicity classification by compression distance, using two zstandard dictionaries.

One dictionary is trained on toxic text and the other on ordinary text. Each window of a document is compressed
with both, and its gain is the number of bytes saved by the toxic dictionary. A document is scored on the passage
with the highest total gain, so surrounding clean text cannot dilute abusive content. The gain threshold depends
on passage length and is calibrated on out-of-fold examples.

Abusive words are sparse, so two steps reduce noise from the remaining text. Words and their stems are replaced
with fixed-width hash codes before compression, which prevents partial-word matches. Each dictionary is also built
from the codes that are discriminative for its class, whereas zstandard's own trainer would fill both with the
most frequent codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    log,
    pmod,
    when,
    xxhash64,
)

from bedcensus.llm.columns import utf8_bytes
from bedcensus.llm.shingles import shingle_hashes
from bedcensus.llm.tasks import CachedWordEncoder, map_partitions, make_struct_udf
from bedcensus.sources.scratch import materialize, temporary_folder

# Scripts written without spaces are tokenized character by character.
_WORD = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]|[\p{L}\p{M}\p{N}]+")
_STEM_LENGTHS = (4, 6)
_CODE_BYTES = 8
_PASSAGE_WINDOWS = 16
# Without compressible padding, zstandard would store a window with few matches uncompressed, hiding their gain.
_PADDING = bytes(48)
_FOLDS = 5
# A discriminative word must be this many times more likely in its class and pass a G-test at p = 0.001.
_MIN_RATIO = 30
_MIN_G_STATISTIC = 10.8


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and ordinary dictionary contents, and the window size used to compare them."""

    toxic: bytes
    ordinary: bytes
    window_codes: int

    def gain_meter(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that computes the compression gain in bytes for each window of UTF-8 text."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        width = self.window_codes * _CODE_BYTES

        def compute_gains(text: bytes) -> np.ndarray:
            codes = _build_encoder()(text)
            windows = (
                _PADDING + codes[start : start + width] + _PADDING
                for start in range(0, len(codes), width)
            )
            return np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ],
                np.int64,
            )

        return compute_gains


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression weights that map their gains to a probability."""

    dictionaries: CompressionDictionaries
    calibration: np.ndarray

    def probability(self, gains: np.ndarray) -> float:
        return float(_logistic(_gain_features(gains) @ self.calibration))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    dictionary_codes: int = 8192,
    window_codes: int = 64,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents, sampled by hash from ``labels`` (doc_id, toxic).

    Null IDs and labels are ignored, and an ID with conflicting labels is treated as toxic. Near-duplicates are
    deduplicated on a best-effort basis so that one text's rare words do not appear discriminative. With no toxic
    examples, the model classifies everything as non-toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)

    def add_minhash_key(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (toxic, text, int(shingle_hashes(text, 4).min(initial=0)))
            for toxic, text in rows
        )

    with temporary_folder(docs.sparkSession) as temp_dir:
        texts = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        keyed = map_partitions(
            texts.select("toxic", "text"),
            add_minhash_key,
            "toxic boolean, text binary, key long",
        )
        deduped = keyed.groupBy("key", "toxic").agg(F.max("text").alias("text"))
        examples = materialize(
            deduped.select(pmod(F.hash("key"), _FOLDS).alias("fold"), "toxic", "text"),
            temp_dir,
        )
        *fold_dictionaries, final_dictionaries = (
            CompressionDictionaries(*contents, window_codes)
            for contents in _build_dictionary_contents(
                examples, dictionary_codes, temp_dir
            )
        )
        return ToxicityModel(
            final_dictionaries, _calibrate(examples, fold_dictionaries)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted`` and ``gain`` columns computed from the full ``text``, without a shuffle.

    ``score`` is the toxicity probability and ``predicted`` is 1 when it is at least 0.5. ``gain`` is the number of
    bytes saved by the toxic dictionary in the highest-gain passage. Null text and text with no words score 0.
    """

    def make_scorer() -> Callable[[bytes], tuple]:
        compute_gains = model.dictionaries.gain_meter()

        def score_text(text: bytes) -> tuple:
            gains = compute_gains(text)
            return model.probability(gains) if len(gains) else 0.0, _max_passage_gain(
                gains
            )

        return score_text

    scored = docs.withColumn(
        "score",
        make_struct_udf(make_scorer, "value double, gain long")(utf8_bytes("text")),
    )
    score = col("score.value")
    return scored.withColumns(
        {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "gain": col("score.gain"),
        }
    )


@cache
def _build_encoder() -> CachedWordEncoder:
    def encode_token(token: str) -> bytes:
        words = _WORD.findall(token.casefold())
        stems = [
            f"{word[:length]}-"
            for word in words
            for length in _STEM_LENGTHS
            if len(word) > length
        ]
        return b"".join(
            [xxhash.xxh3_64_digest(term.encode()) for term in words + stems]
        )

    return CachedWordEncoder(encode_token, capacity=300_000)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Setting target_length disables literal compression in the fast strategy. The literals are incompressible hashes.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=20,
        hash_log=17,
        min_match=4,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _build_dictionary_contents(
    examples: DataFrame, max_codes: int, temp_dir: str
) -> Iterator[tuple[bytes, bytes]]:
    """Yield (toxic, ordinary) dictionary contents with each fold held out in turn, then for the full training set."""

    def extract_distinct_codes(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (fold, toxic, np.unique(np.frombuffer(_build_encoder()(text), np.int64)))
            for fold, toxic, text in rows
        )

    encoded = map_partitions(
        examples, extract_distinct_codes, "fold int, toxic boolean, codes array<long>"
    )
    count_exprs = [
        count_if((col("fold") != fold) & (col("toxic") == toxic)).alias(
            f"{toxic}_{fold}"
        )
        for fold in range(_FOLDS + 1)
        for toxic in (True, False)
    ]
    doc_freqs = materialize(
        encoded.withColumn("code", explode("codes")).groupBy("code").agg(*count_exprs),
        temp_dir,
    )
    totals = examples.agg(*count_exprs).first()

    def build_content(target: str, other: str) -> bytes:
        if not totals[target] or not totals[other]:
            return b""
        g_stat = _g_statistic(col(target), totals[target], col(other), totals[other])
        discriminative_codes = doc_freqs.filter(
            (col(target) / totals[target] >= _MIN_RATIO * col(other) / totals[other])
            & (g_stat >= _MIN_G_STATISTIC)
        )
        top_codes = (
            discriminative_codes.orderBy(g_stat.desc(), "code")
            .select("code")
            .limit(max_codes)
            .collect()
        )
        return np.array([row.code for row in reversed(top_codes)], np.int64).tobytes()

    for fold in range(_FOLDS + 1):
        yield build_content(f"True_{fold}", f"False_{fold}"), build_content(
            f"False_{fold}", f"True_{fold}"
        )


def _g_statistic(
    target_count: Column, target_total: int, other_count: Column, other_total: int
) -> Column:
    """Return twice the log-likelihood ratio for a difference in a word's rate between the two classes."""
    pooled_rate = (target_count + other_count) / (target_total + other_total)
    terms = (
        when(n > 0, n * log(n / (pooled_rate * total))).otherwise(0.0)
        for n, total in ((target_count, target_total), (other_count, other_total))
    )
    return 2 * sum(terms)


def _gain_features(gains: np.ndarray) -> np.ndarray:
    """Return the feature vector: an intercept term, and log1p of the top passage's gain and window count."""
    return np.log(
        [np.e, 1 + _max_passage_gain(gains), 1 + min(len(gains), _PASSAGE_WINDOWS)]
    )


def _max_passage_gain(gains: np.ndarray) -> int:
    return (
        int(np.convolve(gains.clip(0), np.ones(_PASSAGE_WINDOWS, np.int64)).max())
        if len(gains)
        else 0
    )


def _calibrate(
    examples: DataFrame,
    fold_dictionaries: list[CompressionDictionaries],
    reg_param: float = 0.1,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to out-of-fold gain features using damped Newton steps."""

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        gain_funcs = [dictionaries.gain_meter() for dictionaries in fold_dictionaries]
        return (
            (toxic, _gain_features(gain_funcs[fold](text)))
            for fold, toxic, text in rows
        )

    featurized = map_partitions(
        examples, extract_features, "toxic boolean, evidence array<double>"
    )
    grouped_rows = sorted(featurized.groupBy("toxic", "evidence").count().collect())
    if not any(row.toxic for row in grouped_rows):
        return np.array([-np.inf, 0, 0])
    labels, features, counts = (
        np.array(column, float) for column in zip(*grouped_rows)
    )
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _logistic(features @ weights)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + reg_param * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probs - labels)) + reg_param * weights
        )
        weights -= step / max(1, np.abs(step).max())
    return weights


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
