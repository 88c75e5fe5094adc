"""Queries that serve recommendations and blend or filter lists from external recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailrec.operators import lists, serving
from retailrec.plans import publishing, tables
from retailrec.plans.loading import (
    open_catalogue,
    open_lists,
    read_requests,
    open_star,
    validate_output_location,
)
from retailrec.plans.trial import ExperimentContext
from retailrec.queries.recommendations import recommend_hybrid
from retailrec.sources.inputs import read_input
from retailrec.sources.warehouse import Warehouse, get_output_warehouse

FALLBACK_MODEL = "trend"


def recommendation_lookup(
    spark: SparkSession, data_dir: str, model: str = serving.SERVED_MODEL
) -> DataFrame:
    """Join logged lookup requests to each customer's stored list and its catalogue details."""
    return _answer_lookups(
        spark, data_dir, lists.filter_by_model(open_lists(spark, data_dir), model)
    )


def hybrid_lookup(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Join logged lookup requests to the built-in hybrid recommendations and catalogue details.

    ``lists_dir`` points to a completed run or the output of ``recommend_hybrid``. If omitted,
    ``recommend_hybrid`` is run to generate the recommendations.
    """
    if lists_dir is None:
        return _answer_lookups(spark, data_dir, recommend_hybrid(spark, data_dir))
    return _answer_lookups(
        spark, data_dir, Warehouse(spark, lists_dir).read(tables.HYBRID_LISTS)
    )


def _answer_lookups(spark: SparkSession, data_dir: str, served: DataFrame) -> DataFrame:
    items_df = serving.with_item_details(served, open_catalogue(spark, data_dir))
    return serving.lookup_recommendations(read_requests(spark, data_dir), items_df)


def serve_hybrid_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reuse: bool = False,
) -> DataFrame:
    """Publish the hybrid lists and catalogue, then serve all requests, including unmatched ones.

    With ``reuse``, responses use the existing tables in ``output_dir``, which may also point to a
    completed run; only the requests are read from ``data_dir``.
    """
    requests_df = read_requests(spark, data_dir)
    warehouse = get_output_warehouse(spark, output_dir)
    if not reuse:
        validate_output_location(data_dir, warehouse)
        star = open_star(spark, data_dir)
        ExperimentContext(star).store_hybrid(warehouse)
        warehouse.write(tables.ARTICLES, star.master.articles)
    return publishing.serve_lookup_requests(requests_df, warehouse)


def recommendation_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every list as the JSON document that the recommendation service returns."""
    return publishing.export_documents(
        open_lists(spark, data_dir),
        open_catalogue(spark, data_dir),
        get_output_warehouse(spark, output_dir).folder,
    )


def blend_ranked_lists(
    spark: SparkSession,
    data_dir: str,
    primary: str = serving.SERVED_MODEL,
    fallback: str = FALLBACK_MODEL,
) -> DataFrame:
    """Pad the primary model's lists up to 12 items with the fallback model's recommendations."""
    lists_df = open_lists(spark, data_dir)
    return lists.blend_lists(
        {name: lists.filter_by_model(lists_df, name) for name in (primary, fallback)}
    )


def exclude_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove articles each customer purchased in the training period from their lists."""
    star = open_star(spark, data_dir)
    train_df = star.holdout().train(
        star.sales_to(read_input(spark, data_dir, "ranked_lists"))
    )
    return lists.exclude_purchased(
        open_lists(spark, data_dir), train_df, lists.MODEL_CUSTOMER_KEYS
    )
