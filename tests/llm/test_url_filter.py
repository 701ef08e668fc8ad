"""Tests for URL filtering. All URLs here are fictitious."""

import random

import numpy as np
import pytest

from bedledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    NUM_FEATURES,
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "tie.test"),
    Rule(BLOCK, "tie.test"),
]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/" + "é" * 100_000
    expected = [
        (
            "HTTP://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?to=http://a.com/", "example.com", "", None, BLOCK),
        ("http://É.telecom/a\nb#/c", "É.telecom", "/a\nb", None, BLOCK),
        ("://tie.test", "tie.test", "", "tie.test", BLOCK),
        ("http://com" + long_path, "com", long_path, "com/", ALLOW),
        ("example.com/en/", "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
    ]
    urls_df = with_conflicting_columns(
        make_df(spark, "url string", [row[:1] for row in expected])
    )
    classified_df = classify_urls(
        urls_df, UrlModel([0.0] * NUM_FEATURES + [1.0]), RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    rng = random.Random(5)

    def make_example(blocked: bool) -> tuple[str, bool]:
        host = generate_text(rng, 1)
        path = generate_text(rng, 2).replace(" ", "/")
        keyword = rng.choice(
            ["casino", "pills"] if blocked else ["library", "garden", "news"]
        )
        host, path = (
            (f"{keyword}-{host}", path)
            if rng.random() < 0.5
            else (host, f"{keyword}/{path}")
        )
        return f"https://{host}.example.org/{path}", blocked

    train_rows = [make_example(n % 5 == 0) for n in range(600)] + [
        (None, True),
        ("x", None),
        ("", False),
    ]
    train_df = with_conflicting_columns(
        make_df(spark, LABELLED_URLS_SCHEMA, train_rows)
    )
    model = fit_url_model(train_df, urls_per_class=150)
    holdout_df = make_df(
        spark, LABELLED_URLS_SCHEMA, [make_example(n % 2 == 0) for n in range(200)]
    )
    predictions = classify_urls(holdout_df, model).collect()
    assert (
        np.mean([(row.verdict == BLOCK) == row.blocked for row in predictions]) >= 0.98
    )


def test_model_fitted_without_labels_allows_all_urls(spark):
    model = fit_url_model(make_df(spark, LABELLED_URLS_SCHEMA, []))
    (prediction,) = classify_urls(
        make_df(spark, "url string", [("http://a.test/",)]), model
    ).collect()
    assert (prediction.score, prediction.verdict) == (pytest.approx(0.5), ALLOW)
    assert classify_urls(make_df(spark, "url string", []), model, RULES).isEmpty()
