"""Test URL parsing, rule matching and model-based classification. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, sort_array

from retailrec.llm.urls import (
    UrlFeatures,
    fit_url_model,
    extract_host_and_path,
    classify_urls,
)
from tests.llm.corpus import generate_words
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

LABELLED_SCHEMA = "url string, blocked boolean"
EXCEPTION = "www.example.com/en/"
RULES = {"com/": "allow", "example.com/en/": "block", EXCEPTION: "allow"}


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        make_dataframe(spark, LABELLED_SCHEMA, [(None, True), ("http://a.test/", None)])
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    long_path = "/" + "é" * 200_000
    cases = [
        (
            "https://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            EXCEPTION,
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com#/en/", "example.com", "", None, "allow"),
        ("x://É.org/a\nb://c.com/", "É.org", "/a\nb://c.com/", None, "allow"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(n, case[0], 1, 2) for n, case in enumerate(cases)]
    pages = make_dataframe(spark, "n int, url string, host int, row int", rows)
    classified = classify_urls(pages, untrained, RULES).drop("row", "block_probability")
    assert [row[1:] for row in collect_sorted_rows(classified)] == cases


def test_classifies_unseen_urls_in_jvm_without_shuffle(spark, tmp_path):
    def make_example(n):
        name, page = generate_words(n, 2)
        host = f"{name}-casino" if n % 4 == 1 else name
        path = f"pills/{page}" if n % 4 == 3 else page
        return f"https://{host}.example.org/{path}", n % 2 == 1

    model = fit_url_model(
        make_dataframe(spark, LABELLED_SCHEMA, map(make_example, range(600))),
        max_examples=400,
    )
    make_dataframe(
        spark, LABELLED_SCHEMA, map(make_example, range(1_000, 1_200))
    ).write.parquet(f"{tmp_path}/urls")
    classified = classify_urls(spark.read.parquet(f"{tmp_path}/urls"), model, {})
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(classified))
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified.collect())
        >= 198
    )


def test_scoring_and_training_use_same_hash_buckets(spark):
    features = UrlFeatures(buckets=1_000)
    urls = make_dataframe(
        spark, "url string", [("http://É.example.org/a/b?c",), ("",), (None,)]
    )
    buckets = sort_array(features.of(*extract_host_and_path(col("url"))))
    for vector, scoring_buckets in (
        features.vectors(urls).select("features", buckets).collect()
    ):
        assert vector.indices.tolist() == scoring_buckets
        assert vector.values == pytest.approx(len(scoring_buckets) ** -0.5)


def test_single_class_training_data_produces_finite_model(spark):
    labelled = make_dataframe(
        spark, LABELLED_SCHEMA, [(f"http://casino{n}.test/", True) for n in range(9)]
    )
    classified = classify_urls(labelled, fit_url_model(labelled), {})
    assert all(0.5 < row.block_probability < 1 for row in classified.collect())


def test_empty_input_returns_no_rows(spark, untrained):
    assert classify_urls(
        make_dataframe(spark, "url string", []), untrained, RULES
    ).isEmpty()
