"""Feature tables used to train the recommenders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from retailrec.functions.dates import date_literal
from retailrec.functions.numbers import percent
from retailrec.functions.segments import GENERATIONS
from retailrec.operators.cleaning import with_generation
from retailrec.operators.joins import (
    aggregate_by_key,
    fits_in_broadcast,
    explode_labels,
    join_dimension,
)
from retailrec.operators.ranking import rank_all
from retailrec.operators.sieve import KeyBloomFilter
from retailrec.runtime import stage
from retailrec.settings import MIN_PURCHASES
from retailrec.sources import schemas

# Default feature values for customers with no purchases in the training set.
COLD_START_DEFAULTS = {
    "total_purchases": 0,
    "unique_articles": 0,
    "avg_price": 0.0,
    "preferred_channel": 1,
    "recency_days": 999,
    "purchase_frequency": 0.0,
}


def weekly_frequency() -> Column:
    """Return purchases per week from ``first_date`` to ``last_date``, using at least one week."""
    weeks = greatest(datediff("last_date", "first_date") / 7, lit(1.0))
    return col("total_purchases") / weeks


def compute_rfm(purchases: DataFrame, as_of: date | None) -> DataFrame:
    """Compute ``recency_days``, ``total_purchases`` and ``avg_price`` for each buyer."""
    return purchases.groupBy("customer_id").agg(
        datediff(date_literal(as_of), F.max("t_dat")).alias("recency_days"),
        count("*").alias("total_purchases"),
        avg("price").alias("avg_price"),
    )


def compute_customer_activity(purchases: DataFrame) -> DataFrame:
    """Compute each buyer's counts, mean price, dates and preferred channel (lowest ID on a tie).

    A single scan pre-aggregates purchases by channel and by article. The second aggregation only
    combines scalars, so it never holds a set of articles, however many a customer has bought.
    """
    return aggregate_by_key(
        purchases,
        "customer_id",
        lambda df: _aggregate_activity(_aggregate_purchase_totals(df)),
    )


def materialise_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Stage the totals shared by ``customer_features`` and ``interactions``, in one shuffle."""
    return stage(
        aggregate_by_key(purchases, "customer_id", _aggregate_purchase_totals), "zstd"
    )


def _aggregate_purchase_totals(purchases: DataFrame) -> DataFrame:
    per_channel = col("per_channel")
    channel = when(per_channel, col("sales_channel_id")).alias("sales_channel_id")
    article = when(~per_channel, col("article_id")).alias("article_id")
    price, purchase_date = (when(per_channel, col(name)) for name in ("price", "t_dat"))
    exploded = explode_labels(purchases, "per_channel", [True, False])
    return exploded.groupBy("customer_id", per_channel, channel, article).agg(
        count("*").alias("units"),
        F.sum(price).alias("spend"),
        F.min(purchase_date).alias("first_date"),
        F.max(purchase_date).alias("last_date"),
    )


def _aggregate_activity(totals: DataFrame) -> DataFrame:
    per_channel = col("per_channel")
    units, spend = (when(per_channel, col(name)) for name in ("units", "spend"))
    channel_sort_key = units * 256 - col("sales_channel_id")
    activity = totals.groupBy("customer_id").agg(
        F.sum(units).alias("total_purchases"),
        count_if(~per_channel).alias("unique_articles"),
        (F.sum(spend) / F.sum(units)).alias("avg_price"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        max_by("sales_channel_id", channel_sort_key).alias("preferred_channel"),
    )
    return activity.withColumn("purchase_frequency", weekly_frequency())


def customer_features(
    customers: DataFrame,
    train: DataFrame,
    as_of: date | None,
    master_columns: Sequence[str] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build generation and purchase features for every customer, with recency as of ``as_of``.

    The customers' ``master_columns`` are appended after the features. Pass the output of
    ``materialise_purchase_totals(train)`` as ``totals`` to avoid shuffling ``train`` again.
    """
    customers = customers.select("customer_id", "age", *master_columns)
    activity = (
        compute_customer_activity(train)
        if totals is None
        else _aggregate_activity(totals)
    )
    features = with_activity(customers, activity, as_of)
    return features.select(*schemas.CUSTOMER_FEATURES.names, *master_columns)


def with_activity(
    customers: DataFrame, activity: DataFrame, as_of: date | None
) -> DataFrame:
    """Add generation, activity and recency columns, filling nulls with ``COLD_START_DEFAULTS``."""
    activity = activity.withColumn(
        "recency_days", datediff(date_literal(as_of), "last_date")
    )
    return (
        with_generation(customers)
        .join(activity, "customer_id", "left")
        .fillna(COLD_START_DEFAULTS)
    )


def article_features(
    articles: DataFrame, recent: DataFrame, master_columns: Sequence[str] = ()
) -> DataFrame:
    """Build recent sales and rank features for every article. Unsold articles share the last rank.

    The articles' ``master_columns`` are appended after the features.
    """
    sales = recent.groupBy("article_id").agg(
        count("*").alias("global_popularity"),
        count_distinct("customer_id").alias("unique_buyers"),
        avg("price").alias("avg_price_sold"),
    )
    ranked = rank_all(sales, [], [desc("global_popularity"), "article_id"])
    last_rank = ranked.agg(count("*") + 1).scalar()
    features = articles.select("article_id", "prod_name", *master_columns)
    features = features.join(ranked, "article_id", "left")
    features = features.fillna(0, ["global_popularity", "unique_buyers"])
    features = features.withColumn("global_rank", coalesce("rank", last_rank))
    return features.select(*schemas.ARTICLE_FEATURES.names, *master_columns)


def count_purchases_by_segment(
    purchases: DataFrame, keys: Sequence[str], segments: dict[str, Column]
) -> DataFrame:
    """Count purchases per key and ``age_group`` in a single aggregation, including zero counts.

    ``segments`` maps each label to the condition that selects its purchases.
    """
    counts = [
        struct(
            lit(label).alias("age_group"), count_if(condition).alias("purchase_count")
        )
        for label, condition in segments.items()
    ]
    per_key = purchases.groupBy(*keys).agg(array(*counts).alias("counts"))
    return per_key.select(*keys, inline("counts"))


def build_generation_conditions() -> dict[str, Column]:
    """Map each generation label to a filter condition on ``age_group``."""
    return {label: col("age_group") == label for label in GENERATIONS.labels}


def generation_popularity(recent: DataFrame, *, dense: bool = True) -> DataFrame:
    """Rank articles within each generation by recent purchases that have an ``age_group``.

    If ``dense``, each generation also ranks articles bought only by others, with a count of 0.
    """
    counts = count_purchases_by_segment(
        recent, ["article_id"], build_generation_conditions()
    )
    if not dense:
        counts = counts.filter(col("purchase_count") > 0)
    ranked = rank_all(counts, ["age_group"], [desc("purchase_count"), "article_id"])
    ranked = ranked.withColumnRenamed("rank", "rank_in_generation")
    return ranked.select(schemas.GENERATION_POPULARITY.names)


def count_purchases(purchases: DataFrame, **conditions: Column) -> DataFrame:
    """Count the units bought per customer and article.

    Each entry in ``conditions`` adds a column counting the matching units, or null if none match.
    """
    keys, aggs = ["customer_id", "article_id"], [count("*").alias("interaction_count")]
    aggs += [
        F.sum(when(condition, 1)).alias(name) for name, condition in conditions.items()
    ]
    return aggregate_by_key(
        purchases, "customer_id", lambda df: df.groupBy(keys).agg(*aggs)
    )


def filter_active_customers(
    counts: DataFrame, min_purchases: int = MIN_PURCHASES
) -> DataFrame:
    """Filter stored counts to customers who bought at least ``min_purchases`` units in total.

    The few inactive customers are found by aggregation and removed, as a window would put all of
    a heavy buyer's articles in one task. Only rows that may belong to them are shuffled to join.
    """
    totals = counts.groupBy("customer_id").agg(
        F.sum("interaction_count").alias("units")
    )
    inactive = stage(totals.filter(col("units") < min_purchases))

    def drop_inactive(df: DataFrame) -> DataFrame:
        joined = join_dimension(df, inactive, "customer_id", "left")
        return joined.filter(isnull("units")).select(counts.columns)

    if fits_in_broadcast(inactive):
        return drop_inactive(counts)
    flagged = KeyBloomFilter(inactive, "customer_id").mark(counts, "_doubtful")
    known_active = flagged.filter("NOT _doubtful").select(counts.columns)
    return drop_inactive(flagged.filter("_doubtful")).union(known_active)


def interactions(
    train: DataFrame,
    min_purchases: int = MIN_PURCHASES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the non-zero entries of the user-item matrix, reusing purchase ``totals`` if given."""
    if totals is None:
        counts = stage(count_purchases(train), "zstd")
    else:
        units = col("units").alias("interaction_count")
        counts = totals.filter("NOT per_channel").select(
            "customer_id", "article_id", units
        )
    return filter_active_customers(counts, min_purchases)


def compute_interaction_density(
    counts: DataFrame, min_purchases: int = MIN_PURCHASES
) -> DataFrame:
    """Return one row with the size and density of the matrix built from ``count_purchases``."""
    matrix_size = filter_active_customers(counts, min_purchases).agg(
        count_distinct("customer_id").alias("n_users"),
        count_distinct("article_id").alias("n_items"),
        count("*").alias("n_pairs"),
    )
    density = percent("n_pairs", col("n_users").cast("double") * col("n_items"))
    return matrix_size.select(
        counts.agg(count_distinct("customer_id")).scalar().alias("train_customers"),
        *matrix_size.columns,
        coalesce(density, lit(0.0)).alias("density_pct"),
    )
