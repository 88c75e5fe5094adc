"""Popularity recommender: recent best sellers per generation, deduplicated by product.

There are only five distinct lists: one per generation and one for customers with no generation.
They are built once and assigned to customers with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
)

from retailrec.functions.dates import date_literal
from retailrec.functions.segments import GENERATIONS, NO_GENERATION, generation_or_none
from retailrec.operators.features import (
    build_generation_conditions,
    count_purchases_by_segment,
)
from retailrec.operators.joins import explode_labels
from retailrec.operators.lists import collect_in_rank_order
from retailrec.operators.ranking import top_k_distinct
from retailrec.operators.splitting import Holdout, days_before
from retailrec.runtime import create_local_dataframe
from retailrec.settings import LIST_LENGTH, WINDOW_DAYS

SEGMENTS = (*GENERATIONS.labels, NO_GENERATION)


@dataclass(frozen=True)
class SalesWindow:
    """Date range for counting sales, plus the cutoff date for an eligible article's first sale."""

    first: date | None
    last: date | None
    horizon: date | None

    @classmethod
    def before(cls, holdout: Holdout, days: int = WINDOW_DAYS) -> SalesWindow:
        """Return the trailing window of a holdout split's training period."""
        return cls(
            days_before(holdout.train_end, days), holdout.train_end, holdout.test_end
        )

    @classmethod
    def ending(cls, end_date: date | None, days: int = WINDOW_DAYS) -> SalesWindow:
        """Return the trailing window of the full history, ending on ``end_date``."""
        return cls(days_before(end_date, days), end_date, end_date)


def segment_lists(
    sales: DataFrame, window: SalesWindow, k: int = LIST_LENGTH
) -> DataFrame:
    """Build each segment's list for a single window; see ``build_segment_lists_by_window``."""
    return build_segment_lists_by_window(sales, {0: window}, "window", k).drop("window")


def build_segment_lists_by_window(
    sales: DataFrame,
    windows: Mapping[int, SalesWindow],
    window_col: str,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Build each segment's list for several windows at once, identified by ``window_col``.

    ``sales`` holds cleaned purchases with ``age_group`` and ``prod_name``. Articles sold in the
    window rank first, by the segment's purchase count; fallback articles follow by ID. The full
    history is scanned for fallbacks only if a window has fewer than ``k`` products.
    Returns at most ``k`` rows per segment and window.
    """
    start_dates = [window.first for window in windows.values() if window.first]
    recent_sales = sales.filter(
        col("t_dat") >= date_literal(min(start_dates, default=None))
    )
    lists = _rank_products(
        _explode_windows(recent_sales, windows, window_col).filter("in_window"),
        window_col,
        k,
    )
    rows = lists.collect()
    if len(rows) < len(windows) * len(SEGMENTS) * k:
        rows = _rank_products(
            _explode_windows(sales, windows, window_col).filter("on_sale"),
            window_col,
            k,
        ).collect()
    return create_local_dataframe(sales.sparkSession, rows, lists.schema)


def _explode_windows(
    sales: DataFrame, windows: Mapping[int, SalesWindow], window_col: str
) -> DataFrame:
    """Replicate each purchase once per window, adding ``in_window`` and ``on_sale`` flags."""
    sale_date = col("t_dat")

    def build_window_flags(window_id: int, window: SalesWindow) -> Column:
        return struct(
            lit(window_id).alias(window_col),
            sale_date.between(
                date_literal(window.first), date_literal(window.last)
            ).alias("in_window"),
            (sale_date <= date_literal(window.horizon)).alias("on_sale"),
        )

    return sales.select(
        "*", inline(array(*(build_window_flags(*item) for item in windows.items())))
    )


def _rank_products(windowed_sales: DataFrame, window_col: str, k: int) -> DataFrame:
    in_window = col("in_window")
    conditions = {
        name: cond & in_window for name, cond in build_generation_conditions().items()
    }
    counts = count_purchases_by_segment(
        windowed_sales,
        [window_col, "in_window", "article_id", "prod_name"],
        {**conditions, NO_GENERATION: in_window},
    )
    order_by = [desc("in_window"), desc("purchase_count"), "article_id"]
    lists = top_k_distinct(counts, [window_col, "age_group"], "prod_name", order_by, k)
    return lists.select(
        window_col, "age_group", "rank", "article_id", "prod_name", "purchase_count"
    )


def build_segment_lists_from_features(
    generation_popularity: DataFrame, article_features: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Build each segment's list from stored generation ranks, falling back to global ranks."""
    product_names = article_features.select("article_id", "prod_name")
    generation_ranks = generation_popularity.join(
        product_names, "article_id", "left"
    ).select(
        "age_group",
        "article_id",
        coalesce("prod_name", "article_id").alias("prod_name"),
        lit(False).alias("is_fallback"),
        col("rank_in_generation").alias("place"),
    )
    fallback = article_features.select(
        *product_names.columns,
        lit(True).alias("is_fallback"),
        col("global_rank").alias("place"),
    )
    candidates = generation_ranks.unionByName(
        explode_labels(fallback, "age_group", SEGMENTS)
    )
    order_by = ["is_fallback", "place", "article_id"]
    lists = top_k_distinct(candidates, ["age_group"], "prod_name", order_by, k)
    return lists.select("age_group", "rank", "article_id", "prod_name")


def recommend(
    customers: DataFrame, lists: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join customers to their segment's list on ``age_group`` and any additional ``join_keys``.

    The broadcast is safe because each segment's list has at most ``k`` rows.
    """
    segmented = customers.withColumn("age_group", generation_or_none())
    recommendations = segmented.join(broadcast(lists), ["age_group", *join_keys])
    return recommendations.drop("age_group", "prod_name", "purchase_count")


def with_predictions(customers: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``predictions``: the customer's ``age_group`` list as space-separated IDs, or empty."""
    segments = lists.groupBy(col("age_group").alias("segment"))
    predictions = segments.agg(
        array_join(collect_in_rank_order("article_id"), " ").alias("predictions")
    )
    segmented = customers.withColumn("segment", generation_or_none())
    joined = segmented.join(broadcast(predictions), "segment", "left").drop("segment")
    return joined.fillna("", ["predictions"])
