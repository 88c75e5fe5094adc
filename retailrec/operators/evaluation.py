"""Ranking metrics for evaluating recommendations against held-out purchases.

For a customer with ``m`` test purchases, including repeats, whose top ``k`` recommendations have
``h`` hits at ranks ``r1 < ... < rh``:

* average precision is the sum of ``j / rj``, divided by ``min(m, k)``;
* NDCG is the sum of ``1 / log2(rj + 1)``, divided by the same sum for ranks 1 to ``min(m, k)``;
* precision is ``h / k`` and recall is ``h / m``.

The means include every test customer. One without recommendations is a cold start and scores 0.
MLlib's ranking evaluator treats purchases as a set, so its results would differ.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    least,
    lit,
    log2,
    posexplode,
    repeat,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from retailrec.functions.numbers import Z_95, percent
from retailrec.operators.joins import explode_labels
from retailrec.operators.ranking import row_number_in_group
from retailrec.settings import LIST_LENGTH
from retailrec.sources import schemas

METRIC_DECIMALS = 5
COVERAGE_DECIMALS = 2
COMPARISON_DECIMALS = 9

# Score differences within this tolerance are treated as floating-point error.
SCORE_TOLERANCE = 1e-12


def get_metric_names(k: int = LIST_LENGTH) -> dict[str, str]:
    """Map each per-customer score column to the name of its mean metric."""
    return {
        "average_precision": f"map_at_{k}",
        "ndcg": f"ndcg_at_{k}",
        f"precision_at_{k}": f"precision_at_{k}",
        f"recall_at_{k}": f"recall_at_{k}",
    }


def get_report_decimals(k: int = LIST_LENGTH) -> dict[str, int]:
    """Return the number of decimal places for each metric in the comparison report."""
    decimals = dict.fromkeys(get_metric_names(k).values(), METRIC_DECIMALS)
    return {**decimals, "coverage_pct": COVERAGE_DECIMALS}


def build_comparison_schema(label_col: str, k: int = LIST_LENGTH) -> StructType:
    """Build the output schema of ``compare_models`` for models identified by ``label_col``."""
    metric_fields = dict.fromkeys(get_report_decimals(k), schemas.DOUBLE)
    count_fields = dict.fromkeys(("cold_start", "n_evaluated"), schemas.LONG)
    return schemas.schema(
        **{label_col: schemas.STRING}, **metric_fields, **count_fields
    )


def build_ground_truth_counts(test: DataFrame) -> DataFrame:
    """Count the ``units`` bought per customer and article in the test set."""
    return test.groupBy("customer_id", "article_id").agg(count("*").alias("units"))


def build_ground_truth(test: DataFrame) -> DataFrame:
    """Format each test customer's purchases as space-separated article IDs for export.

    Repeat purchases are shuffled as counts and expanded last. Scoring does not use this output.
    """
    baskets = (
        build_ground_truth_counts(test)
        .groupBy("customer_id")
        .agg(
            F.sum("units").alias("test_rows"),
            count("*").alias("unique_articles"),
            sort_array(collect_list(struct("article_id", "units"))).alias("bag"),
        )
    )

    def repeat_article_id(entry: Column) -> Column:
        repeats = repeat(
            concat(lit(" "), entry.article_id), (entry.units - 1).cast("int")
        )
        return concat(entry.article_id, repeats)

    article_ids = array_join(transform("bag", repeat_article_id), " ")
    return baskets.withColumn("article_ids", article_ids).drop("bag")


def count_test_purchases(test: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count test purchases as ``test_rows``, grouped by customer and ``group_cols``."""
    return test.groupBy(*group_cols, "customer_id").agg(count("*").alias("test_rows"))


def mark_hits(
    recs: DataFrame, test: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_hit``: whether the customer bought the recommended article in the test set."""
    join_keys = [*extra_keys, "customer_id", "article_id"]
    ground_truth = test.select(join_keys).distinct().withColumn("is_hit", lit(True))
    return recs.join(ground_truth, join_keys, "left").fillna(False, ["is_hit"])


def compute_customer_scores(
    marked_recs: DataFrame,
    customers: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute ranking metrics for every row of ``customers``, even without recommendations.

    Args:
        marked_recs: Output of ``mark_hits``.
        customers: Output of ``count_test_purchases``, including ``group_cols``.
        group_cols: Columns that distinguish a customer's recommendation lists, such as the model.
        k: Rank cutoff.
    """
    keys = [*group_cols, "customer_id"]
    hit = when(col("is_hit"), struct("rank", "article_id"))
    hits_per_list = (
        marked_recs.filter(col("rank") <= k)
        .groupBy(keys)
        .agg(
            count("*").alias("list_length"),
            sort_array(collect_list(hit)).alias("found"),
        )
    )
    customer_hits = customers.join(hits_per_list, keys, "left").withColumns(
        {"found": coalesce("found", array()), "ideal_hits": least("test_rows", lit(k))}
    )
    hit_count = size("found").cast("long")
    precisions = transform("found.rank", lambda rank, i: (i + 1) / rank)
    gains = transform("found.rank", lambda rank: 1 / log2(rank + 1))
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    return customer_hits.select(
        *(name for name in customers.columns if name != "test_rows"),
        coalesce("list_length", lit(0)).alias("list_length"),
        "test_rows",
        hit_count.alias("hits"),
        array_join("found.article_id", " ").alias("hit_ids"),
        (_array_sum(precisions) / col("ideal_hits")).alias("average_precision"),
        (
            _array_sum(gains) / element_at(ideal_dcg, col("ideal_hits").cast("int"))
        ).alias("ndcg"),
        (hit_count / k).alias(f"precision_at_{k}"),
        (hit_count / col("test_rows")).alias(f"recall_at_{k}"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def summarise_scores(
    scores: DataFrame, group_cols: Sequence[str], k: int = LIST_LENGTH
) -> DataFrame:
    """Return mean scores, the percentage of customers with a hit, and cold starts per group."""
    return scores.groupBy(*group_cols).agg(
        *(
            avg(score_col).alias(metric)
            for score_col, metric in get_metric_names(k).items()
        ),
        (count_if(col("hits") > 0) * 100.0 / count("*")).alias("coverage_pct"),
        count_if(col("list_length") == 0).alias("cold_start"),
        count("*").alias("n_evaluated"),
    )


def compare_models(
    recs: DataFrame,
    test: DataFrame,
    label_col: str,
    variants: Column | Sequence,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return a metrics row per model or setting in ``label_col``; none if ``test`` is empty."""
    customers = explode_labels(count_test_purchases(test), label_col, variants)
    return summarise_scores(
        compute_customer_scores(mark_hits(recs, test), customers, [label_col], k),
        [label_col],
        k,
    )


def compare_model_pairs(scores: DataFrame, label_col: str = "model_name") -> DataFrame:
    """Compute the MAP difference for each pair of models, with a 95% confidence interval.

    ``scores`` is the output of ``compute_customer_scores``, with a row for every model and
    customer. The paired comparison controls for variation between customers. ``winner`` is set
    only if the interval excludes 0, and the interval is null if there is only one customer.

    Each customer's scores are collected into one array with an entry per model. The differences
    are aggregated map-side, so only one row per model pair and task is shuffled.
    """
    entry = struct(
        col(label_col).alias("model"), col("average_precision").alias("score")
    )
    customers = scores.groupBy("customer_id").agg(
        sort_array(collect_list(entry)).alias("all")
    )
    exploded = customers.select("all", posexplode("all").alias("place", "a"))
    remaining_entries = F.slice("all", col("place") + 2, size("all"))
    pairs = exploded.select("a", explode(remaining_entries).alias("b")).select(
        col("a.model").alias("model_a"),
        col("b.model").alias("model_b"),
        _zero_within_tolerance(col("a.score") - col("b.score")).alias("difference"),
    )
    mean = avg("difference")
    margin = Z_95 * stddev_samp("difference") / sqrt(count("*"))
    comparison = pairs.groupBy("model_a", "model_b").agg(
        count("*").alias("n_evaluated"),
        count_if(col("difference") > 0).alias("a_better"),
        count_if(col("difference") < 0).alias("b_better"),
        _zero_within_tolerance(mean).alias("map_difference"),
        _zero_within_tolerance(mean - margin).alias("ci_low"),
        _zero_within_tolerance(mean + margin).alias("ci_high"),
    )
    a_wins = col("ci_low") > 0
    b_wins = col("ci_high") < 0
    winner = when(a_wins, col("model_a")).when(b_wins, col("model_b"))
    return comparison.withColumn("winner", winner)


def _zero_within_tolerance(value: Column) -> Column:
    return when(F.abs(value) <= SCORE_TOLERANCE, 0.0).otherwise(value)


def flag_best(comparison: DataFrame, param_col: str, k: int = LIST_LENGTH) -> DataFrame:
    """Flag the highest-MAP row of a small parameter grid, breaking ties by lowest ``param_col``."""
    order_by = [F.round(f"map_at_{k}", COMPARISON_DECIMALS).desc(), param_col]
    return comparison.withColumn("is_best", row_number_in_group([], order_by) == 1)


def compute_catalogue_coverage(
    recs: DataFrame, articles: DataFrame, models: Column | Sequence
) -> DataFrame:
    """Count distinct recommended articles and total recommendations per model and index group."""
    groups = articles.select("article_id", "index_group_name")
    sizes = groups.groupBy("index_group_name").agg(
        count("*").alias("catalogue_articles")
    )
    keys = ["model_name", "index_group_name"]
    per_article = (
        recs.groupBy("model_name", "article_id").count().join(groups, "article_id")
    )
    per_group = per_article.groupBy(keys).agg(
        count("*").alias("recommended_articles"), F.sum("count").alias("placements")
    )
    coverage = (
        explode_labels(sizes, "model_name", models)
        .join(per_group, keys, "left")
        .fillna(0)
    )
    return coverage.withColumn(
        "reach_pct", percent("recommended_articles", "catalogue_articles")
    )
