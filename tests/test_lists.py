"""Test blending and scoring of ranked lists on small, hand-checkable cases."""

import math

import pytest

from retailrec.operators import evaluation, features, lists, popularity
from retailrec.sources import schemas
from tests.support import make_dataframe, collect_sorted_rows


def make_ranked_lists(spark, **articles_by_customer):
    rows = [
        (customer, list(article_ids))
        for customer, article_ids in articles_by_customer.items()
    ]
    return lists.from_arrays(
        make_dataframe(spark, "customer_id string, article_ids array<string>", rows)
    )


def collect_lists_as_strings(entries):
    return {
        customer: "".join(articles)
        for customer, articles in collect_sorted_rows(lists.to_arrays(entries))
    }


def test_blending_deduplicates_and_ignores_empty_lists(spark):
    sources = {
        "own": make_ranked_lists(spark, u="ca", v=""),
        "fallback": make_ranked_lists(spark, u="abcde", v="xy"),
    }
    assert collect_lists_as_strings(lists.blend_lists(sources, k=4)) == {
        "u": "cabd",
        "v": "xy",
    }


def test_metrics_include_repeat_purchases_in_denominators_and_cold_starts_in_mean(
    spark,
):
    purchases = [("u", "a"), ("u", "a"), ("u", "c"), ("v", "a")]
    test_df = make_dataframe(spark, "customer_id string, article_id string", purchases)
    models = lists.union_model_lists(
        {"m": make_ranked_lists(spark, u="abc", stranger="a")}, "model"
    )
    ndcg = (1 + 1 / 2) / (1 + 1 / math.log2(3) + 1 / 2)
    expected = ("m", (1 + 2 / 3) / 3 / 2, ndcg / 2, 2 / 12 / 2, 2 / 3 / 2, 50.0, 1, 2)
    assert collect_sorted_rows(
        evaluation.compare_models(models, test_df, "model", ["m"])
    ) == [pytest.approx(expected)]


@pytest.mark.parametrize(("dense", "expected"), [(True, "bac"), (False, "bca")])
def test_short_generation_list_is_padded_by_article_id_or_global_popularity(
    spark, dense, expected
):
    rows = [("Gen Z", "b"), (None, "a"), ("Gen X", "c"), ("Gen X", "c")]
    ranks = features.generation_popularity(
        make_dataframe(spark, "age_group string, article_id string", rows), dense=dense
    )
    article_rows = [
        (article, article, 0, 0, None, rank) for rank, article in enumerate("cab", 1)
    ]
    segment_lists = popularity.build_segment_lists_from_features(
        ranks, make_dataframe(spark, schemas.ARTICLE_FEATURES, article_rows)
    )
    customers = make_dataframe(
        spark, "customer_id string, age_group string", [("u", "Gen Z"), ("v", None)]
    )
    assert collect_lists_as_strings(popularity.recommend(customers, segment_lists)) == {
        "u": expected,
        "v": "cab",
    }
