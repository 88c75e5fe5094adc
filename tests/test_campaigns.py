"""Test each signal of the campaign-aware model in isolation, using synthetic sales histories."""

from datetime import date, timedelta

import pytest

from retailrec.operators import campaigns
from retailrec.operators.cleaning import with_generation
from retailrec.plans.loading import open_star
from retailrec.queries.evaluation import campaign_aware_evaluation
from tests.support import make_dataframe, collect_sorted_rows

TODAY = date(2024, 9, 1)
SALES_SCHEMA = """t_dat date, customer_id string, article_id string, prod_name string,
    product_type_name string, index_group_name string, colour_group_name string, age_group string"""


def make_sales_rows(
    article,
    days_ago,
    num_buyers,
    product_type="top",
    colour="black",
    by="shopper",
    group="Gen X",
):
    return [
        (
            TODAY - timedelta(days=offset),
            f"{by}{buyer}",
            article,
            article,
            product_type,
            "all",
            colour,
            group,
        )
        for offset in days_ago
        for buyer in range(num_buyers)
    ]


def get_recommended_articles(spark, rows, group=None):
    customers = make_dataframe(
        spark, "customer_id string, age_group string", [("me0", group)]
    )
    recommendations = campaigns.recommend(
        make_dataframe(spark, SALES_SCHEMA, rows), customers, TODAY
    )
    return [article for _, _, article, _ in collect_sorted_rows(recommendations)]


def test_ranks_new_article_above_steady_and_declining_articles(spark):
    rows = (
        make_sales_rows("faded", range(45, 91), 9)
        + make_sales_rows("steady", range(91), 3)
        + make_sales_rows("new", range(5), 8)
    )
    assert get_recommended_articles(
        spark, rows + make_sales_rows("tomorrow", [-1], 99)
    ) == ["new", "steady", "faded"]


def test_past_campaign_spike_does_not_inflate_demand(spark):
    rows = (
        make_sales_rows("steady", range(91), 3)
        + make_sales_rows("pushed", [90], 1)
        + make_sales_rows("pushed", [6], 400)
    )
    assert get_recommended_articles(spark, rows) == ["steady", "pushed"]


def test_ranking_reflects_prior_year_seasonality(spark):
    last_year = make_sales_rows("old shorts", range(364, 392), 9, "shorts")
    last_year += make_sales_rows("old coat", range(350, 364), 9, "coat")
    rows = make_sales_rows("shorts", range(91), 3, "shorts") + make_sales_rows(
        "coat", range(91), 2, "coat"
    )
    assert get_recommended_articles(spark, rows + last_year) == ["coat", "shorts"]


def test_ranking_reflects_customer_colour_preference_and_age_group(spark):
    rows = make_sales_rows("a", range(91), 3) + make_sales_rows(
        "red", range(91), 3, colour="red"
    )
    rows += make_sales_rows("young", range(91), 3, group="Gen Z")
    rows += make_sales_rows("old red", [200], 1, colour="red", by="me")
    assert get_recommended_articles(spark, rows, "Gen Z") == ["young", "red", "a"]


def test_outperforms_popularity_baseline_on_held_out_week(spark, retail_dir):
    comparison = campaign_aware_evaluation(spark, retail_dir)
    map_at_12 = dict(collect_sorted_rows(comparison.select("model", "map_at_12")))
    assert map_at_12["campaign_aware"] > map_at_12["popular"]
