"""Ranked lists, stored as rows of ``customer_id``, ``rank`` (1-based) and ``article_id``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    collect_list,
    collect_set,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
)

from retailrec.operators.cleaning import pad_article_ids
from retailrec.operators.joins import union_all
from retailrec.operators.ranking import row_number_in_group, top_k
from retailrec.settings import LIST_LENGTH

CUSTOMER_KEYS = ("customer_id",)
MODEL_CUSTOMER_KEYS = ("model_name", "customer_id")


def normalise_lists(submissions: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Normalise external model submissions into one ranked list per model and customer.

    Drop null and duplicate articles, order by slot and then article ID, and keep the top ``k``.
    """
    entries = pad_article_ids(submissions.dropna(subset=["article_id"]))
    deduped = entries.groupBy(*MODEL_CUSTOMER_KEYS, "article_id").agg(
        F.min("slot").alias("slot")
    )
    ranked = top_k(deduped, MODEL_CUSTOMER_KEYS, ["slot", "article_id"], k)
    return ranked.select(*MODEL_CUSTOMER_KEYS, "rank", "article_id")


def filter_by_model(lists: DataFrame, model_name: str) -> DataFrame:
    """Return the lists for a single model."""
    return lists.filter(col("model_name") == model_name).drop("model_name")


def union_model_lists(
    lists: Mapping[str, DataFrame], label_col: str = "model_name"
) -> DataFrame:
    """Union the lists of several models, storing each model's name in ``label_col``."""
    return union_all(
        *(
            df.select(lit(name).alias(label_col), "customer_id", "rank", "article_id")
            for name, df in lists.items()
        )
    )


def blend_lists(lists: Mapping[str, DataFrame], k: int = LIST_LENGTH) -> DataFrame:
    """Concatenate each customer's lists in the given order, deduplicate and keep the top ``k``.

    ``source`` identifies the list each row came from. Each customer has few rows, so a single
    shuffle by customer covers both deduplication and ranking.
    """
    entries = (
        union_model_lists(lists, "source")
        .withColumnRenamed("rank", "place")
        .repartition("customer_id")
    )
    order_by = [array_position(lit(list(lists)), col("source")), "place"]
    entries = entries.withColumn(
        "seen", row_number_in_group(["customer_id", "article_id"], order_by)
    )
    blended = top_k(entries.filter(col("seen") == 1), CUSTOMER_KEYS, order_by, k)
    return blended.select("customer_id", "rank", "article_id", "source")


def exclude_purchased(
    lists: DataFrame, purchases: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS
) -> DataFrame:
    """Remove articles the customer already purchased and re-rank, preserving ``original_rank``."""
    purchased = purchases.select("customer_id", "article_id").distinct()
    unpurchased = lists.join(purchased, ["customer_id", "article_id"], "left_anti")
    unpurchased = unpurchased.withColumnRenamed("rank", "original_rank")
    rank = row_number_in_group(keys, ["original_rank"]).alias("rank")
    return unpurchased.select(*keys, rank, "article_id", "original_rank")


def collect_in_rank_order(item_col: Column | str) -> Column:
    """Return an aggregate expression that collects items into an array in rank order."""
    item_col = col(item_col) if isinstance(item_col, str) else item_col
    return sort_array(collect_list(struct("rank", item_col.alias("item"))))["item"]


def to_arrays(lists: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS) -> DataFrame:
    """Return one row per list, with its ``article_ids`` in rank order."""
    return lists.groupBy(*keys).agg(
        collect_in_rank_order("article_id").alias("article_ids")
    )


def from_arrays(arrays: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS) -> DataFrame:
    """Explode ``to_arrays`` output back into ranked rows; empty or null arrays produce no rows."""
    entries = arrays.select(
        *keys, posexplode("article_ids").alias("index", "article_id")
    )
    return entries.select(
        *keys, (col("index") + 1).cast("long").alias("rank"), "article_id"
    )


def articles_of_line(line: str) -> Column:
    """Split a column of space-separated IDs into an array; an empty string gives an empty array."""
    return array_remove(split(line, " "), "")


def collect_model_names(submissions: DataFrame) -> Column:
    """Return an array of all submitted model names, including models with only empty lists."""
    return submissions.agg(collect_set("model_name")).scalar()
