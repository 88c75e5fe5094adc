"""Aggregations for the sales charts. Rows with a null grouping key are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    when,
)

from retailrec.functions.dates import DAY_NAMES, weekday_name, weekday_number
from retailrec.functions.numbers import Z_95, percent
from retailrec.operators.joins import explode_labels
from retailrec.operators.ranking import rank_with_running_total, top_k
from retailrec.runtime import materialize, stage

TOP_N = 10
SHORT_TOP_N = 5
OUTLIER_PRICE = 0.1
CORE_PERCENT = 80
DEPARTMENTS = ("ladieswear", "menswear")


def _count(frame: DataFrame) -> Column:
    """Return an aggregate expression that sums ``units`` if present and otherwise counts rows."""
    return F.sum("units") if "units" in frame.columns else count("*")


def count_by(frame: DataFrame, *keys: str, name: str = "purchases") -> DataFrame:
    """Count rows, or sum ``units`` if present, for each observed combination of keys."""
    return frame.groupBy(*keys).agg(_count(frame).alias(name)).dropna(subset=list(keys))


def count_values(frame: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Count values of several string columns in one scan, keyed by ``attribute`` and ``value``."""
    unpivoted = frame.unpivot([], list(columns), "attribute", "value")
    return count_by(unpivoted, "attribute", "value", name=name)


def get_top_values(
    frame: DataFrame, columns: Sequence[str], name: str, n: int = TOP_N
) -> DataFrame:
    """Return each column's ``n`` most frequent values, with their share of the top-``n`` total."""
    top = top_k(
        count_values(frame, columns, name), ["attribute"], [desc(name), "value"], n
    )
    share = percent(name, F.sum(name).over(Window.partitionBy("attribute")))
    return top.select("attribute", "rank", "value", name, share.alias("share_pct"))


def channel_share(purchases: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return purchases and percentage per channel. One-byte channel IDs keep the window small."""
    share = percent("purchases", F.sum("purchases").over(Window.partitionBy(*group_by)))
    return count_by(purchases, *group_by, "sales_channel_id").withColumn(
        "share_pct", share
    )


def ticket_and_frequency(purchases: DataFrame) -> DataFrame:
    """Return one row with the mean unit price and the mean and maximum units per customer."""
    customer_totals = purchases.groupBy("customer_id").agg(
        count("*").alias("units"), F.sum("price").alias("spend")
    )
    return customer_totals.agg(
        coalesce(F.sum("units"), lit(0)).alias("purchases"),
        count("*").alias("customers"),
        (F.sum("spend") / F.sum("units")).alias("avg_ticket"),
        avg("units").alias("avg_per_customer"),
        F.max("units").alias("max_per_customer"),
    )


def weekday_sales(purchases: DataFrame) -> DataFrame:
    """Count purchases by day of the week, including days with no sales."""
    days = purchases.sparkSession.range(1, len(DAY_NAMES) + 1, numPartitions=1)
    days = days.select(col("id").cast("int").alias("weekday_no"), lit(0).alias("units"))
    weight = col("units") if "units" in purchases.columns else lit(1)
    units = purchases.select(
        weekday_number("t_dat").alias("weekday_no"), weight.alias("units")
    )
    totals = (
        units.unionByName(days)
        .groupBy("weekday_no")
        .agg(F.sum("units").alias("purchases"))
    )
    day_name = weekday_name(col("weekday_no")).alias("day_name")
    return totals.dropna().select("weekday_no", day_name, "purchases")


def get_best_sellers(
    purchases: DataFrame, item_col: str, group_by: Sequence[str] = (), n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most purchased items, overall or per group; ties sort by ascending item."""
    top = top_k(
        count_by(purchases, *group_by, item_col),
        group_by,
        [desc("purchases"), item_col],
        n,
    )
    return top.select(*group_by, "rank", item_col, "purchases")


def get_best_sellers_with_total(
    purchases: DataFrame, item_col: str, group_by: Sequence[str], n: int = TOP_N
) -> DataFrame:
    """Like ``get_best_sellers``, but add ``period_purchases``, the group total across all items."""
    counts = materialize(count_by(purchases, *group_by, item_col))
    totals = counts.groupBy(*group_by).agg(F.sum("purchases").alias("period_purchases"))
    top = top_k(counts, group_by, [desc("purchases"), item_col], n).join(
        totals, list(group_by)
    )
    return top.select(*group_by, "rank", item_col, "purchases", "period_purchases")


def compute_mean_price(purchases: DataFrame, *group_by: str) -> DataFrame:
    """Compute each group's mean price and 95% confidence interval (null for a single purchase)."""
    mean = avg("price")
    margin = Z_95 * stddev_samp("price") / sqrt(count("*"))
    price_stats = purchases.groupBy(*group_by).agg(
        count("*").alias("purchases"),
        mean.alias("avg_price"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )
    return price_stats.dropna(subset=list(group_by))


def outliers_by(outliers: DataFrame, group: str) -> DataFrame:
    """Count outliers per group; the ``all_outliers`` total includes rows with a null group key."""
    counts = materialize(outliers.groupBy(group).agg(count("*").alias("outliers")))
    total = counts.agg(F.sum("outliers")).scalar()
    return counts.dropna(subset=[group]).withColumn("all_outliers", total)


def most_expensive(purchases: DataFrame, n: int = SHORT_TOP_N) -> DataFrame:
    """Return the ``n`` highest-priced distinct (product name, price) pairs, keeping null names."""
    product_prices = purchases.select("prod_name", "price").distinct()
    top = top_k(product_prices, [], [desc("price"), asc_nulls_last("prod_name")], n)
    return top.select("rank", "prod_name", "price")


def compute_colour_shares(
    purchases: DataFrame, group: str, labels: Sequence[str], n: int = TOP_N
) -> DataFrame:
    """Compute the purchase share of the ``n`` best-selling colours for each group in ``labels``.

    Top colours are selected from all input purchases. Shares are relative to all colours, so they
    may not sum to 100. Every label gets a row per colour, with a null share if it has no purchases.
    """
    colour_col = "colour_group_name"
    counts = materialize(
        purchases.groupBy(group, colour_col).agg(_count(purchases).alias("purchases"))
    )
    colour_totals = counts.groupBy(colour_col).agg(F.sum("purchases").alias("sold"))
    top_colours = (
        colour_totals.orderBy(desc("sold"), colour_col).limit(n).select(colour_col)
    )
    label_counts = counts.filter(col(group).isin(*labels))
    totals = label_counts.groupBy(group).agg(F.sum("purchases").alias("total"))
    top_counts = label_counts.join(broadcast(top_colours), colour_col, "left_semi")
    grid = explode_labels(top_colours, group, labels).join(
        broadcast(top_counts), [group, colour_col], "left"
    )
    grid = grid.fillna(0, ["purchases"]).join(broadcast(totals), group, "left")
    return grid.select(
        group, colour_col, "purchases", percent("purchases", "total").alias("share_pct")
    )


def compute_cross_sell_lift(
    purchases: DataFrame, item_col: str = "product_type_name"
) -> DataFrame:
    """Compute lift for product type pairs: observed over expected basket co-occurrence.

    A basket is the set of types a customer bought on one day, so its size is bounded by the number
    of types regardless of purchase volume. Identical baskets are aggregated before pairing types.
    """
    basket_items = purchases.select("customer_id", "t_dat", item_col).distinct()
    baskets = basket_items.groupBy("customer_id", "t_dat").agg(
        sort_array(collect_list(item_col)).alias("types")
    )
    basket_counts = materialize(
        baskets.groupBy("types").agg(count("*").alias("baskets"))
    )
    exploded = basket_counts.select("*", posexplode("types").alias("place", "type_a"))
    remaining_types = F.slice("types", col("place") + 2, size("types"))
    pairs = exploded.select(
        "type_a", explode(remaining_types).alias("type_b"), "baskets"
    )
    pair_counts = pairs.groupBy("type_a", "type_b").agg(
        F.sum("baskets").alias("baskets_both")
    )
    type_counts = exploded.groupBy("type_a").agg(F.sum("baskets").alias("baskets_a"))
    counts = pair_counts.join(type_counts, "type_a").join(
        type_counts.toDF("type_b", "baskets_b"), "type_b"
    )
    total_baskets = basket_counts.agg(F.sum("baskets")).scalar()
    lift = col("baskets_both") / col("baskets_a") * total_baskets / col("baskets_b")
    return counts.select(
        *pair_counts.columns, "baskets_a", "baskets_b", lift.alias("lift")
    )


def compute_article_lifetimes(purchases: DataFrame) -> DataFrame:
    """Compute each article's purchases, first and last sale dates, and days to half of its sales.

    The window runs over daily counts, so its size is bounded by the date range, not sales volume.
    """
    daily_sales = purchases.groupBy("article_id", "t_dat").agg(
        _count(purchases).alias("units")
    )
    window = Window.partitionBy("article_id")
    reached_half = 2 * F.sum("units").over(window.orderBy("t_dat")) >= F.sum(
        "units"
    ).over(window)
    flagged_sales = daily_sales.withColumn(
        "later_date", when(reached_half, col("t_dat"))
    )
    return flagged_sales.groupBy("article_id").agg(
        F.sum("units").alias("purchases"),
        F.min("t_dat").alias("first_date"),
        F.max("t_dat").alias("last_date"),
        datediff(F.min("later_date"), F.min("t_dat")).alias("days_to_half"),
    )


def compute_catalogue_turnover(
    purchases: DataFrame, core_percent: int = CORE_PERCENT
) -> DataFrame:
    """Extend ``compute_article_lifetimes`` with each article's sales rank and cumulative share.

    ``is_core`` flags the smallest set of best sellers covering ``core_percent`` of all purchases.
    """
    articles = stage(compute_article_lifetimes(purchases))
    total = articles.agg(F.sum("purchases")).scalar()
    ranked = rank_with_running_total(
        articles, [desc("purchases"), "article_id"], "purchases"
    )
    preceding_total = col("running_total") - col("purchases")
    return ranked.select(
        *articles.columns,
        col("rank").alias("sales_rank"),
        percent("running_total", total).alias("cumulative_pct"),
        (preceding_total * 100 < total * core_percent).alias("is_core"),
    )
