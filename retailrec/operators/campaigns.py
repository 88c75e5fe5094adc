"""Recommendations based on seasonality, trends, launches and customer colour preferences.

Plain popularity weights all purchases from the last three months equally, so it keeps recommending
articles from past campaigns and those in decline. Here an article's score for a customer is

    demand x seasonal lift x generation affinity x customer style affinity,

where a style is a colour within a catalogue index group, such as navy in menswear.
"""

from __future__ import annotations

import math
import statistics
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from retailrec.functions.dates import date_literal
from retailrec.functions.segments import GENERATIONS, NO_GENERATION, generation_or_none
from retailrec.operators.joins import join_dimension
from retailrec.operators.ranking import top_k_distinct
from retailrec.operators.splitting import days_before, filter_trailing_window
from retailrec.runtime import run_concurrently, materialize, stage, get_task_count
from retailrec.settings import LIST_LENGTH, WINDOW_DAYS

STYLE_COLUMNS = ("index_group_name", "colour_group_name")
ATTRIBUTE_COLUMNS = ("prod_name", "product_type_name", *STYLE_COLUMNS)

# A purchase's weight halves after this many days.
HALF_LIFE_DAYS = 21

# Zero-sales days assumed before a launch, so a single early sale is not treated as a trend.
LAUNCH_SMOOTHING_DAYS = 3

# Exactly 52 weeks, to align weekdays and therefore annual campaigns.
YEAR_DAYS = 364
SEASON_LOOKBACK_DAYS = 28
SEASON_LOOKAHEAD_DAYS = 14

# Pseudo-counts, in purchases, that shrink each estimate towards the population average.
SEASON_PRIOR = 50
GENERATION_PRIOR = 3
STYLE_PRIOR = 100


def recommend(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date | None,
    k: int = LIST_LENGTH,
    surrogate_key: Column | None = None,
) -> DataFrame:
    """Return each customer's top ``k`` products and their ``score`` for the days after ``as_of``.

    Args:
        sales: Cleaned purchases with ``age_group`` and the ``ATTRIBUTE_COLUMNS``.
        customers: Target customers, with their ``age_group``.
        as_of: Inclusive cutoff date. Later sales are ignored.
        k: Number of recommendations per customer, deduplicated by product name.
        surrogate_key: Expression mapping a customer ID to its surrogate key, if ``sales`` uses one.

    An affinity can only boost a style, and boosts all its articles equally. A customer's top ``k``
    are therefore among the overall top ``k`` and the top ``k`` of each style they purchased. The
    latter only matter if their boosted score reaches the ``k``-th overall score.
    """
    order_by = [desc("score"), "article_id"]

    def get_top_k_per_style() -> DataFrame:
        forecast = forecast_article_demand(sales, as_of)
        return stage(
            top_k_distinct(
                forecast, ["age_group", *STYLE_COLUMNS], "prod_name", order_by, k
            )
        )

    top_by_style, affinities = run_concurrently(
        sales.sparkSession,
        get_top_k_per_style,
        lambda: compute_style_affinities(
            filter_trailing_window(sales, as_of, YEAR_DAYS)
        ),
    )
    top_overall = materialize(
        top_k_distinct(top_by_style, ["age_group"], "prod_name", order_by, k)
    )
    buyer_key = (col("customer_id") if surrogate_key is None else surrogate_key).alias(
        "buyer"
    )
    customers = customers.select(
        "customer_id", buyer_key, generation_or_none().alias("age_group")
    )
    affinities = affinities.withColumnRenamed("customer_id", "buyer")
    # Co-partition by buyer before the joins fan out, so ranking needs no further shuffle.
    num_partitions = get_task_count(sales.sparkSession)
    customers, affinities = (
        df.repartition(num_partitions, "buyer") for df in (customers, affinities)
    )
    boosted = affinities.join(customers.hint("merge"), "buyer").join(
        top_by_style, ["age_group", *STYLE_COLUMNS]
    )
    boosted = boosted.withColumn("score", col("score") * col("liking"))
    thresholds = top_overall.filter(col("rank") == k).select(
        "age_group", col("score").alias("bar")
    )
    boosted = boosted.join(broadcast(thresholds), "age_group", "left").filter(
        "bar IS NULL OR score >= bar"
    )
    baseline = customers.join(broadcast(top_overall), "age_group")
    columns = ["buyer", "customer_id", "article_id", "prod_name", "score"]
    candidates = baseline.select(columns).unionByName(boosted.select(columns))
    recommendations = top_k_distinct(candidates, ["buyer"], "prod_name", order_by, k)
    return recommendations.select("customer_id", "rank", "article_id", "score")


def forecast_article_demand(sales: DataFrame, as_of: date | None) -> DataFrame:
    """Score each recently sold article per ``age_group``, before applying style affinities.

    Demand is the weighted purchase count divided by the weighted number of days since the
    article's first sale in the window, so new launches are not penalised. Each customer counts
    once per article and day, which keeps bulk buyers from skewing the trend.
    """
    recent = filter_trailing_window(sales, as_of, WINDOW_DAYS)
    days_ago = datediff(date_literal(as_of), "t_dat")
    daily_counts = materialize(
        recent.groupBy(
            "article_id", *ATTRIBUTE_COLUMNS, "age_group", days_ago.alias("ago")
        ).agg(count_distinct("customer_id").alias("buyers"))
    )
    weighted = daily_counts.withColumn(
        "weight", col("buyers") * _day_weights(daily_counts)[col("ago")]
    )
    weight = col("weight")
    generation_totals = array(
        *(
            F.sum(when(col("age_group") == g, weight).otherwise(0))
            for g in GENERATIONS.labels
        )
    )
    generation_shares = weighted.agg(
        transform(generation_totals, lambda x: x / F.sum(weight))
    ).scalar()
    articles = weighted.groupBy("article_id", *ATTRIBUTE_COLUMNS).agg(
        F.sum(weight).alias("sold"),
        generation_totals.alias("parts"),
        F.max("ago").alias("on_sale"),
    )
    articles = join_dimension(
        articles, compute_seasonal_lift(sales, as_of), "product_type_name", "left"
    )
    exposure = 1 - F.pow(
        0.5, (col("on_sale") + 1 + LAUNCH_SMOOTHING_DAYS) / HALF_LIFE_DAYS
    )
    daily_rate = col("sold") * math.log(2) / HALF_LIFE_DAYS / exposure
    demand = daily_rate * coalesce("lift", lit(1.0))

    def compute_generation_affinity(index: int) -> Column:
        expected = col("sold") * col("mix")[index]
        return (col("parts")[index] + GENERATION_PRIOR) / (expected + GENERATION_PRIOR)

    affinities = {
        label: compute_generation_affinity(i)
        for i, label in enumerate(GENERATIONS.labels)
    }
    scores = [
        struct(lit(label).alias("age_group"), (demand * factor).alias("score"))
        for label, factor in {**affinities, NO_GENERATION: lit(1.0)}.items()
    ]
    articles = articles.withColumn("mix", generation_shares)
    return articles.select(
        "article_id", "prod_name", *STYLE_COLUMNS, inline(array(*scores))
    )


def _day_weights(daily_counts: DataFrame) -> Column:
    """Return an array of purchase weights indexed by age in days.

    Weights decay exponentially, and campaign peaks are scaled down to the median daily volume.
    """
    volumes = dict(daily_counts.groupBy("ago").agg(F.sum("buyers")).collect())
    median = statistics.median(volumes.values()) if volumes else 1
    damping = [
        min(1.0, median / volumes.get(days_ago, median))
        for days_ago in range(WINDOW_DAYS + 1)
    ]
    return lit(
        [
            factor * 0.5 ** (days_ago / HALF_LIFE_DAYS)
            for days_ago, factor in enumerate(damping)
        ]
    )


def compute_seasonal_lift(sales: DataFrame, as_of: date | None) -> DataFrame:
    """Compute the ``lift`` in each product type's share of sales at this time last year.

    This captures both seasonality and recurring annual campaigns. It also includes that year's
    one-off launches, so the change is damped by taking its square root.
    """
    year_ago = days_before(as_of, YEAR_DAYS)
    window_days = SEASON_LOOKBACK_DAYS + SEASON_LOOKAHEAD_DAYS - 1
    window_sales = filter_trailing_window(
        sales, days_before(year_ago, -SEASON_LOOKAHEAD_DAYS), window_days
    )
    is_lookahead = col("t_dat") > date_literal(year_ago)
    type_counts = stage(
        window_sales.groupBy("product_type_name").agg(
            count_if(is_lookahead).alias("ahead"),
            count_if(~is_lookahead).alias("behind"),
        )
    )
    growth = type_counts.agg(try_divide(F.sum("ahead"), F.sum("behind"))).scalar()
    lift = (col("ahead") + SEASON_PRIOR) / (col("behind") * growth + SEASON_PRIOR)
    return type_counts.select("product_type_name", sqrt(lift).alias("lift"))


def compute_style_affinities(sales: DataFrame) -> DataFrame:
    """Estimate how likely each customer is to buy a style, relative to never having bought it."""
    per_style = sales.groupBy("customer_id", *STYLE_COLUMNS)
    counts = materialize(per_style.agg(count_distinct("article_id").alias("articles")))
    total = counts.agg(F.sum("articles")).scalar()
    style_shares = stage(
        counts.groupBy(*STYLE_COLUMNS).agg((F.sum("articles") / total).alias("share"))
    )
    affinity = 1 + col("articles") / (STYLE_PRIOR * col("share"))
    return counts.join(style_shares, list(STYLE_COLUMNS)).select(
        "customer_id", *STYLE_COLUMNS, affinity.alias("liking")
    )
