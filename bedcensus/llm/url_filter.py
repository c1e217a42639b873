"""URL filtering with allow/block rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path, so it can detect indicative words in unseen
names. Its weights are embedded in the query plan as a literal. Classification is therefore a single projection
of DataFrame functions with no join or shuffle, and is unaffected by host skew.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from bedcensus.llm.columns import let

NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule applying ``verdict`` (allow or block) to URLs on ``host`` or its subdomains with the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        # Matches the bucket that HashingTF assigns to an integer term during training.
        buckets = array_distinct(
            transform(
                _ngram_hashes(host, path),
                lambda ngram: pmod(F.hash(ngram), len(self.weights)),
            )
        )
        margin = aggregate(
            buckets, lit(self.intercept), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + exp(-margin))


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path without the query string or fragment; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 100_000,
    num_buckets: int = 1 << 15,
    reg_param: float = 0.002,
) -> UrlModel:
    """Train on at most ``max_examples`` distinct (url, blocked) rows, sampled by hash.

    Rows with a null in either column are ignored. If the sample has only one class, the model predicts that
    class for every URL. If the sample is empty, the model allows every URL.
    """
    valid = (
        labelled_urls.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample = valid.orderBy(xxhash64("url"), "label").limit(max_examples)
    blocked_fraction = sample.agg(avg("label")).first()[0]
    if blocked_fraction in (None, 0, 1):
        return UrlModel([0.0], float("inf" if blocked_fraction else "-inf"))
    ngrams = sample.withColumn(
        "grams", _ngram_hashes(extract_host(col("url")), extract_path(col("url")))
    )
    examples = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_buckets, binary=True
    ).transform(ngrams)
    lr_model = LogisticRegression(
        regParam=reg_param, standardization=False, tol=1e-3
    ).fit(examples)
    return UrlModel(
        lr_model.coefficients.toArray().round(6).tolist(), round(lr_model.intercept, 6)
    )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` columns derived from ``url``.

    The longest matching rule takes precedence, with ties broken by input order. If none matches, ``rule`` is null
    and the URL is blocked when its probability is at least ``threshold``. Null URLs and URLs without ``://`` have
    an empty host and path.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matched_rule_field(field: str) -> Column:
        matches = (
            when(rule.fits(host, path), getattr(rule, field)) for rule in sorted_rules
        )
        return coalesce(*matches, lit(None).cast("string"))

    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return (
        df.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumns(
            {
                "rule": get_matched_rule_field("name"),
                "block_probability": model.block_probability(host, path),
            }
        )
        .withColumn(
            "verdict", coalesce(get_matched_rule_field("verdict"), model_verdict)
        )
    )


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash all host and path n-grams, namespaced so that the same n-gram hashes differently in each."""

    def hash_part(part: str, text: Column) -> Column:
        def hash_ngrams_at(start: Column) -> Column:
            return array(
                *(
                    xxhash64(lit(part), substring(text, start, length))
                    for length in NGRAM_LENGTHS
                )
            )

        return flatten(transform(sequence(lit(1), F.length(text) - 1), hash_ngrams_at))

    def normalize(text: Column) -> Column:
        """Lowercase the text, add boundary markers and cast to binary.

        Byte indexing is constant time, unlike character indexing, which keeps very long URLs cheap to process.
        """
        return concat(lit("^"), lower(text), lit("$")).cast("binary")

    return concat(
        let(normalize(host), lambda text: hash_part("host", text)),
        let(normalize(path), lambda text: hash_part("path", text)),
    )
