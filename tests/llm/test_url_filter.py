"""Tests for URL filter rules and the URL classifier. All URLs are synthetic."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from quartercast.llm.queries import SITE_RULES
from quartercast.llm.url_filter import (
    UrlRule,
    drop_blocked,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import generate_words, with_clashing_columns
from tests.support import assert_same_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_pages_df(spark, urls):
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def generate_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    """Return (url, blocked) pairs, with a quarter blocked for a host keyword and another quarter for a path keyword."""
    keywords = [
        ("casino", "news"),
        ("garden", "warez"),
        ("garden", "news"),
        ("museum", "casino"),
    ]
    url_parts = (
        (*generate_words(seed, 2), *keywords[seed % 4], seed) for seed in seeds
    )
    return [
        (f"http://{prefix}{host}.example.org/{path}/{slug}{seed}", seed % 4 < 2)
        for prefix, slug, host, path, seed in url_parts
    ]


def test_url_parsing_and_rule_matching(spark):
    cases = {
        "https://WWW.Example.COM/en/1?x=/y#z": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "ftp://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    expected = [
        (page_id, *fields, None) for page_id, fields in enumerate(cases.values())
    ]
    assert_same_rows(
        classify_urls(make_pages_df(spark, cases), SITE_RULES, None), expected
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "org", "/x/")]
    assert (
        classify_urls(make_pages_df(spark, ["http://a.org/x/"]), rules, None)
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError):
        UrlRule("maybe", "org")


def test_model_classifies_unseen_urls_and_rules_override_it(spark):
    model = train_url_model(
        spark.createDataFrame(
            [*generate_labelled_urls(range(400)), (None, False), ("x", None)],
            LABELLED_URLS_SCHEMA,
        )
    )
    urls, labels = zip(*generate_labelled_urls(range(400, 600)))
    verdicts = (
        classify_urls(make_pages_df(spark, urls), [], model)
        .orderBy("page_id")
        .collect()
    )
    assert (
        sum((row.verdict == "block") == label for row, label in zip(verdicts, labels))
        >= 196
    )

    urls = [
        "http://casino.example.com/de/",
        "http://garden.example.org/" + "news/" * 100_000,
        *urls[:2],
    ]
    allowed_df = drop_blocked(make_pages_df(spark, urls), SITE_RULES, model)
    assert_same_rows(allowed_df, make_pages_df(spark, urls[:2]))
    assert (
        0
        < classify_urls(make_pages_df(spark, [None]), [], model)
        .first()
        .block_probability
        < 1
    )
    assert classify_urls(make_pages_df(spark, []), SITE_RULES, model).collect() == []


def test_saved_model_works_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    model = train_url_model(
        spark.createDataFrame(generate_labelled_urls(range(40)), LABELLED_URLS_SCHEMA),
        str(tmp_path / "model"),
    )
    pages_df = make_pages_df(spark, ["http://casino.example.org/"])
    assert_same_rows(
        classify_urls(pages_df, [], model),
        classify_urls(pages_df, [], PipelineModel.load(str(tmp_path / "model"))),
    )


def test_training_returns_none_without_labels_and_handles_single_class(spark):
    assert train_url_model(spark.createDataFrame([], LABELLED_URLS_SCHEMA)) is None
    model = train_url_model(
        spark.createDataFrame([("http://a.org/", True)], LABELLED_URLS_SCHEMA)
    )
    assert (
        classify_urls(make_pages_df(spark, ["http://b.org/"]), [], model)
        .first()
        .verdict
        == "block"
    )
