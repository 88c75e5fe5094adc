"""Serve recommendations with catalogue details, per request or as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, size, struct, to_json

from retailrec.operators.joins import join_dimension
from retailrec.operators.lists import MODEL_CUSTOMER_KEYS, collect_in_rank_order
from retailrec.sources import schemas

SERVED_MODEL = "stylist"

# Maps each output field to its catalogue column and its default for unknown articles.
ITEM_FIELDS = {
    "name": ("prod_name", "Producto desconocido"),
    "category": ("product_type_name", "N/A"),
    "color": ("colour_group_name", "N/A"),
}


def with_item_details(
    recommendations: DataFrame, articles: DataFrame | None
) -> DataFrame:
    """Add item fields from the cleaned catalogue, or their defaults if no catalogue is given."""
    if articles is None:
        return recommendations.withColumns(
            {field: lit(default) for field, (_, default) in ITEM_FIELDS.items()}
        )
    details = articles.select(
        "article_id",
        *(col(column).alias(field) for field, (column, _) in ITEM_FIELDS.items()),
    )
    items = join_dimension(recommendations, details, "article_id", "left")
    return items.fillna({field: default for field, (_, default) in ITEM_FIELDS.items()})


def lookup_recommendations(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return the enriched items for each distinct request, omitting customers that have none."""
    return join_dimension(requests, items, "customer_id").select(
        schemas.LOOKUP_RESPONSES.names
    )


def lookup_recommendations_with_misses(
    requests: DataFrame, items: DataFrame
) -> DataFrame:
    """Like ``lookup_recommendations``, but a miss returns a row with rank 0 and ``found`` false."""
    return join_dimension(requests, items, "customer_id", "left").select(
        "request_id",
        coalesce("rank", lit(0)).alias("rank"),
        "customer_id",
        isnotnull("rank").alias("found"),
        "article_id",
        *ITEM_FIELDS,
    )


def build_documents(recommendations: DataFrame, articles: DataFrame) -> DataFrame:
    """Build one compact JSON ``document`` per model and customer, with items in rank order."""
    item = struct("article_id", *ITEM_FIELDS)
    grouped = with_item_details(recommendations, articles).groupBy(*MODEL_CUSTOMER_KEYS)
    return grouped.agg(collect_in_rank_order(item).alias("recommendations")).select(
        *MODEL_CUSTOMER_KEYS,
        size("recommendations").cast("long").alias("item_count"),
        to_json(struct("customer_id", "recommendations")).alias("document"),
    )
