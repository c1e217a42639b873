"""Tests for URL filter rules on hand-written cases, and for the model on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr

from bedcensus.llm.url_filter import UrlRule, UrlModel, classify_urls, train_url_model
from bedcensus.session import create_literal_df
from tests.llm.support import random_words, get_executed_plan, with_conflicting_columns
from tests.support import assert_rows, to_tuples

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "example.org", "/es/ok"),
]
BLOCK_ALL_MODEL = UrlModel([0.0], 9.0)


def make_labelled_url_df(spark, rows):
    return create_literal_df(spark, rows, {"url": "string", "blocked": "boolean"})


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/" + "é" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/es/okay",
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            "allow",
        ),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (f"://org{long_path}", "org", long_path, "org/", "allow"),
        ("http://example.org?to=http://a.org/", "example.org", "", None, "block"),
        ("http://É.org:80/a\nb#c", "É.org:80", "/a\nb", None, "block"),
        *((url, "", "", None, "block") for url in ("example.org/", "", None, None)),
    ]
    urls_df = with_conflicting_columns(
        make_labelled_url_df(spark, [(url, None) for url, *_ in cases]),
        "host",
        "rule",
        "verdict",
    )
    classified_df = classify_urls(urls_df, BLOCK_ALL_MODEL, RULES)
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert not any(
        node in get_executed_plan(classified_df)
        for node in ("Python", "Exchange", "UDF")
    )


def test_model_detects_keywords_in_unseen_hosts_and_paths(spark):
    rng = random.Random(0)

    def generate_example():
        host_prefix, host_suffix, path_segment = random_words(
            rng, 3, "abcdefghijklmnopqrstuvwxyz"
        )
        kind = rng.randrange(6)
        return (
            f"https://{host_prefix}{'casino' if kind == 0 else host_suffix}.test/{'warez' if kind == 1 else path_segment}/1",
            kind < 2,
        )

    model = train_url_model(
        make_labelled_url_df(
            spark,
            [generate_example() for _ in range(500)] + [(None, True), ("x", None)],
        ),
        max_examples=400,
    )
    classified_df = classify_urls(
        make_labelled_url_df(spark, [generate_example() for _ in range(300)]), model
    )
    assert (
        classified_df.agg(expr("avg(int((verdict = 'block') = blocked))")).first()[0]
        >= 0.99
    )


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_empty_or_single_class_training_set_yields_constant_prediction(
    spark, labels, verdict
):
    model = train_url_model(
        make_labelled_url_df(spark, [("http://a.test/", label) for label in labels])
    )
    assert to_tuples(
        classify_urls(
            make_labelled_url_df(spark, [("http://b.test/", None)]), model
        ).select("verdict")
    ) == [(verdict,)]
    assert classify_urls(make_labelled_url_df(spark, []), model).isEmpty()
