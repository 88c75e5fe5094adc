"""Approximate statistics that trade a known error for lower cost: sketches and bootstrapping."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from retailrec.functions.dates import year_month
from retailrec.operators.distributions import ValueCounts
from retailrec.runtime import get_task_count
from retailrec.settings import SEED

SKETCH_BITS = 13
PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 10_000
MIN_FREQUENT_SHARE = 0.002
RESAMPLES = 1000
INTERVAL_LEVELS = (0.025, 0.975)
VALUES_PER_BLOCK = 2048


def build_monthly_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of buyers per article and month."""
    return purchases.groupBy("article_id", year_month("t_dat").alias("year_month")).agg(
        count("*").alias("purchases"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate each article's distinct buyers by merging the given monthly sketches."""
    total_purchases = F.sum("purchases")
    estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return sketches.groupBy("article_id").agg(
        total_purchases.alias("purchases"),
        least(greatest(estimate, lit(1)), total_purchases).alias("approx_buyers"),
    )


def estimate_price_percentiles(
    purchases: DataFrame, group_col: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price percentiles per group, with a rank error of at most 0.01% of its rows."""
    levels = [percentile / 100 for percentile in percentiles]
    per_group = purchases.groupBy(group_col).agg(
        count("*").alias("purchases"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx("price", levels, QUANTILE_ACCURACY).alias("price"),
    )
    exploded = per_group.select(
        group_col, "purchases", inline(arrays_zip("pct", "price"))
    )
    return exploded.select(group_col, "pct", "purchases", "price")


def find_frequent_articles(
    purchases: DataFrame, min_support: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return counts for the articles whose share of purchases is at least ``min_support``.

    The first pass uses a fixed number of counters to find a small superset of the frequent
    articles. The second counts only those, so the catalogue's long tail is never shuffled.
    """
    articles = purchases.select("article_id").dropna()
    candidates = articles.freqItems(["article_id"], min_support / 2).first()[0]
    article_id = col("article_id")
    masked = articles.select(
        when(article_id.isin(candidates), article_id).alias("article_id")
    )
    counts = masked.groupBy("article_id").agg(count("*").alias("approx_purchases"))
    collected = counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("approx_purchases").alias("total_purchases"),
    )
    with_total = collected.select(inline("counts"), "total_purchases").dropna()
    return with_total.filter(
        col("approx_purchases") / col("total_purchases") >= min_support
    )


def bootstrap_mean(
    values: ValueCounts, num_resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute the ``mean`` of each series with a 95% Poisson bootstrap confidence interval.

    In each resample, a value that occurs ``w`` times is drawn Poisson(``w``) times. The draws are
    independent, so blocks of distinct values are resampled separately and their partial sums
    combined. A block's random draws depend only on the seed and the block's content.
    """
    spark = values.counts.sparkSession
    num_blocks = max(1, math.ceil(values.counts.count() / VALUES_PER_BLOCK))

    def resample_block(key: tuple, block: pa.Table) -> pa.Table:
        series, block_id = (part.as_py() for part in key)
        block = block.sort_by("value")
        rng = np.random.default_rng([seed, zlib.crc32(series.encode()), block_id])
        draws = rng.poisson(block["weight"].to_numpy(), (num_resamples, block.num_rows))
        return pa.table(
            {
                "series": [series] * num_resamples,
                "resample": np.arange(num_resamples),
                "size": draws.sum(axis=1),
                "total": (draws * block["value"].to_numpy()).sum(axis=1),
            }
        )

    partial_sums = (
        values.counts.withColumn("block", pmod(xxhash64("value"), num_blocks))
        .repartition(get_task_count(spark), "series", "block")
        .groupBy("series", "block")
        .applyInArrow(
            resample_block, "series string, resample long, size long, total double"
        )
    )
    means = partial_sums.groupBy("series", "resample").agg(
        try_divide(F.sum("total"), F.sum("size")).alias("resampled")
    )
    bounds = means.groupBy("series").agg(
        F.percentile("resampled", INTERVAL_LEVELS).alias("bounds")
    )
    ci_low, ci_high = (
        least(greatest(col("bounds")[i], "min_value"), "max_value") for i in (0, 1)
    )
    stats = bounds.join(broadcast(values.extents()), "series")
    return stats.select(
        "series", "n", "mean", ci_low.alias("ci_low"), ci_high.alias("ci_high")
    )
