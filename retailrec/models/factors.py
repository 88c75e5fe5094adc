"""Customer and article latent factors, learned from purchase counts by implicit ALS."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    sqrt,
    struct,
    when,
)

from retailrec.operators.joins import explode_labels, join_dimensions
from retailrec.operators.ranking import rank_all, top_k
from retailrec.runtime import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    stage,
    get_task_count,
)
from retailrec.settings import LIST_LENGTH, SEED
from retailrec.sources.schemas import FLOAT_ARRAY, STRING, schema
from retailrec.sources.warehouse import Table, Warehouse

CUSTOMER_FACTORS = Table(
    "customer_factors", schema(customer_id=STRING, factors=FLOAT_ARRAY)
)
ARTICLE_FACTORS = Table(
    "article_factors", schema(article_id=STRING, factors=FLOAT_ARRAY)
)

NUM_FACTORS = 16
NUM_ITERATIONS = 6
REGULARISATION = 0.1
CONFIDENCE = 10.0
NUM_BLOCKS = 4

# Dimensions of a single matrix multiplication.
ARTICLES_PER_PAGE = 2_048
CUSTOMERS_PER_MATMUL = 2_048

# Sizes of the article shard and customer block a task receives at a time, about 12 MB in total.
PAGES_PER_SHARD = 32
MATMULS_PER_BLOCK = 16

# Allows for single-precision rounding error when comparing a score with its upper bound.
BOUND_SLACK = 1.001


def train(
    interactions: DataFrame,
    model: Warehouse,
    seed: int = SEED,
    num_blocks: int = NUM_BLOCKS,
) -> None:
    """Fit ALS on stored or materialised counts and save the factors keyed by the original IDs.

    ALS runs one task per block and seeds each block separately, so the same ``seed`` and
    ``num_blocks`` reproduce a result on any cluster. Use one block per few million interactions.
    """
    spark = interactions.sparkSession
    row_count = interactions.count()
    tables = (CUSTOMER_FACTORS, ARTICLE_FACTORS)
    if row_count == 0:
        model.write_all(
            {table: create_local_dataframe(spark, [], table.schema) for table in tables}
        )
        return

    def build_id_mapping(key: str, index_column: str) -> DataFrame:
        keys = rank_all(interactions.select(key).distinct(), [], [key])
        return stage(keys.select(key, col("rank").cast("int").alias(index_column)))

    users, items = run_concurrently(
        spark,
        lambda: build_id_mapping("customer_id", "user"),
        lambda: build_id_mapping("article_id", "item"),
    )
    ratings = join_dimensions(interactions, {"customer_id": users, "article_id": items})
    rating = log1p("interaction_count").alias("rating")
    ratings = materialize(ratings.select("user", "item", rating))
    als = ALS(
        rank=NUM_FACTORS, maxIter=NUM_ITERATIONS, regParam=REGULARISATION, seed=seed
    )
    als.setImplicitPrefs(True).setAlpha(CONFIDENCE)
    als.setNumBlocks(num_blocks)
    als_model = als.fit(ratings)
    factor_dfs = (
        users.join(als_model.userFactors.toDF("user", "factors"), "user").drop("user"),
        items.join(als_model.itemFactors.toDF("item", "factors"), "item").drop("item"),
    )
    model.write_all(dict(zip(tables, factor_dfs, strict=True)))


def recommend(
    model: Warehouse,
    targets: DataFrame,
    interactions: DataFrame,
    k: int = LIST_LENGTH,
    *,
    page_length: int = ARTICLES_PER_PAGE,
) -> DataFrame:
    """Return the exact top ``k`` unpurchased articles for each target customer in the model.

    A score cannot exceed the product of the two vectors' norms, so articles are paged by
    descending norm. All targets are scored against the first page, and against a later page only
    if its largest norm could still beat their ``k``-th score. Later pages are grouped into shards,
    so a customer is shuffled once per shard, and an article once per customer block.
    """
    articles, customers = run_concurrently(
        model.spark,
        lambda: _assign_article_shards(model.read(ARTICLE_FACTORS), page_length),
        lambda: _in_blocks(
            model.read(CUSTOMER_FACTORS).join(targets, "customer_id", "left_semi")
        ),
    )
    purchased = interactions.join(customers, "customer_id", "left_semi").join(
        articles, "article_id"
    )
    slots = collect_list("slot").alias("bought")
    purchased = stage(purchased.groupBy("customer_id", "volume").agg(slots), "zstd")

    def score_queries(queries: DataFrame) -> DataFrame:
        return _score_shards(queries, articles, purchased, k, page_length)

    def select_top_k(scores: DataFrame) -> DataFrame:
        return top_k(scores, ["customer_id"], [desc("score"), "article_id"], k)

    initial_queries = explode_labels(customers, "volume", [0]).withColumn(
        "floor", lit(-math.inf)
    )
    initial_top_k = stage(select_top_k(score_queries(initial_queries)))
    thresholds = initial_top_k.filter(col("rank") == k).select(
        "customer_id", col("score").alias("floor")
    )
    remaining_scores = score_queries(
        _find_candidate_shards(customers, thresholds, articles)
    )
    recommendations = select_top_k(
        initial_top_k.drop("rank").unionByName(remaining_scores)
    )
    return recommendations.select("customer_id", "rank", "article_id", "score")


def _assign_article_shards(articles: DataFrame, page_length: int) -> DataFrame:
    """Add each article's shard (``volume``) and ``slot`` in it. Shard 0 is just the first page."""
    with_norms = articles.withColumn("length", _length())
    ranked = rank_all(with_norms, [], [desc("length"), "article_id"])
    offset = col("rank") - 1 - page_length
    shard_size = PAGES_PER_SHARD * page_length
    slot = when(offset < 0, offset + page_length).otherwise(offset % shard_size)
    return ranked.withColumns(
        {
            "volume": (floor(offset / shard_size) + 1).cast("int"),
            "slot": slot.cast("int"),
        }
    )


def _in_blocks(customers: DataFrame) -> DataFrame:
    customers, parallelism = (
        stage(customers),
        customers.sparkSession.sparkContext.defaultParallelism,
    )
    num_matmuls = max(1, math.ceil(customers.count() / CUSTOMERS_PER_MATMUL))
    num_blocks = max(
        min(num_matmuls, parallelism), math.ceil(num_matmuls / MATMULS_PER_BLOCK)
    )
    return customers.withColumn("block", pmod(F.hash("customer_id"), num_blocks))


def _find_candidate_shards(
    customers: DataFrame, thresholds: DataFrame, articles: DataFrame
) -> DataFrame:
    """Pair each customer with every later shard whose score upper bound meets their threshold."""
    max_norm_articles = articles.filter("slot = 0 AND volume > 0")
    max_norms = max_norm_articles.agg(collect_list(struct("volume", "length"))).scalar()
    queries = customers.join(thresholds, "customer_id", "left").fillna(
        -math.inf, ["floor"]
    )
    queries = queries.withColumns(
        {"reach": _length() * BOUND_SLACK, "ceilings": max_norms}
    )
    shards = F.filter(
        "ceilings", lambda shard: shard.length * col("reach") >= col("floor")
    )
    return queries.withColumn("volume", explode(shards["volume"]))


def _length() -> Column:
    return sqrt(aggregate("factors", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _score_shards(
    queries: DataFrame,
    articles: DataFrame,
    purchased: DataFrame,
    k: int,
    page_length: int,
) -> DataFrame:
    """Return the top ``k`` unpurchased articles per customer and shard that meet the threshold."""

    def search_pages(
        customer_factors: np.ndarray,
        article_factors: np.ndarray,
        thresholds: np.ndarray,
        exclusions: pa.ListArray,
        id_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a customer batch's top scores and slots, tightening thresholds after each page."""
        norm_bounds = (
            np.linalg.norm(customer_factors.astype(np.float64), axis=1) * BOUND_SLACK
        )
        excluded_rows = exclusions.value_parent_indices().to_numpy()
        excluded_slots = exclusions.flatten().to_numpy()
        top_scores = np.full((len(customer_factors), k), -np.inf)
        slots = np.zeros((len(customer_factors), k), np.int64)
        for start in range(0, len(article_factors), page_length):
            page = article_factors[start : start + page_length]
            upper_bounds = norm_bounds * np.linalg.norm(page[0].astype(np.float64))
            is_active = upper_bounds >= np.maximum(thresholds, top_scores[:, -1])
            rows = np.flatnonzero(is_active)
            if not len(rows):
                break
            scores = customer_factors[rows] @ page.T
            in_page = (
                is_active[excluded_rows]
                & (excluded_slots >= start)
                & (excluded_slots < start + page_length)
            )
            scores[
                np.searchsorted(rows, excluded_rows[in_page]),
                excluded_slots[in_page] - start,
            ] = -np.inf
            top_idx = np.argpartition(-scores, min(k, len(page)) - 1, axis=1)[:, :k]
            scores = np.hstack(
                [top_scores[rows], np.take_along_axis(scores, top_idx, 1)]
            )
            merged_slots = np.hstack([slots[rows], top_idx + start])
            order = np.lexsort([id_ranks[merged_slots], -scores])[:, :k]
            top_scores[rows], slots[rows] = (
                np.take_along_axis(a, order, 1) for a in (scores, merged_slots)
            )
        return top_scores, slots

    def score_tile(customers: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("slot")
        customer_factors, article_factors = (
            table["factors"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
            for table in (customers, shard)
        )
        thresholds = customers["floor"].to_numpy()
        exclusions = customers["bought"].combine_chunks()
        id_ranks = pc.rank(shard["article_id"]).to_numpy()
        batch_size = CUSTOMERS_PER_MATMUL
        batches = np.split(
            np.arange(len(customer_factors)),
            range(batch_size, len(customer_factors), batch_size),
        )
        results = (
            search_pages(
                customer_factors[b],
                article_factors,
                thresholds[b],
                exclusions.take(b),
                id_ranks,
            )
            for b in batches
        )
        top_scores, slots = map(np.vstack, zip(*results, strict=True))
        is_valid = np.isfinite(top_scores) & (top_scores >= thresholds[:, None])
        customer_ids = customers["customer_id"].take(np.nonzero(is_valid)[0])
        columns = [
            customer_ids,
            shard["article_id"].take(slots[is_valid]),
            top_scores[is_valid],
        ]
        return pa.table(columns, ["customer_id", "article_id", "score"])

    tile_keys = ["block", "volume"]
    num_partitions = get_task_count(queries.sparkSession)
    customers = queries.join(purchased, ["customer_id", "volume"], "left")
    customers = customers.select(
        *tile_keys, "customer_id", "factors", "floor", "bought"
    )
    customers = customers.repartition(num_partitions, *tile_keys)
    # Alias the keys to make them distinct from the customer-side columns, as cogroup requires.
    shards = articles.join(
        queries.select(*(col(c).alias(c) for c in tile_keys)).distinct(), "volume"
    )
    shards = shards.select(*tile_keys, "slot", "article_id", "factors").repartition(
        num_partitions, *tile_keys
    )
    tiles = customers.groupBy(tile_keys).cogroup(shards.groupBy(tile_keys))
    return tiles.applyInArrow(
        score_tile, "customer_id string, article_id string, score double"
    )
