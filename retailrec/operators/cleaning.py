"""Cleaning rules for raw customers, articles and purchases."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from retailrec.functions.numbers import exceeds_threshold, nan_to_null
from retailrec.functions.segments import GENERATIONS, AgeSegments
from retailrec.functions.text import named, normalise_text, pad_id

FLAG_COLUMNS = ("fn", "active")
SMALLINT_LIMIT = 2**15 + 1


def impute_median(df: DataFrame, column: str = "age") -> DataFrame:
    """Fill missing values with the exact median, then truncate the column to ``smallint``."""
    median = lit(_estimate_median(df, column))
    return df.withColumn(
        column, coalesce(nan_to_null(column), median).try_cast("smallint")
    )


def _estimate_median(df: DataFrame, column: str) -> float | None:
    """Estimate the median from a histogram with integer bins. The integer part is exact.

    If the two middle values share a bin, any value in that bin is sufficient. Otherwise they are
    the maximum of one bin and the minimum of the next. Bins are clamped to the ``smallint`` range.
    """
    values = df.select(nan_to_null(column).alias("value")).dropna()
    bin_key = least(greatest("value", lit(-SMALLINT_LIMIT)), lit(SMALLINT_LIMIT)).cast(
        "int"
    )
    histogram = values.groupBy(bin_key).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bins = sorted(histogram.collect())
    if not bins:
        return None
    cum_counts = list(accumulate(row.size for row in bins))
    lower, upper = (
        bins[bisect_right(cum_counts, n // 2)]
        for n in (cum_counts[-1] - 1, cum_counts[-1])
    )
    return (lower.high + upper.low) / 2


def fill_flags(
    customers: DataFrame, columns: Sequence[str] = FLAG_COLUMNS
) -> DataFrame:
    """Fill missing flags with 0, since accounts that never opted in have no value."""
    return customers.withColumns(
        {
            name: coalesce(nan_to_null(name), lit(0)).try_cast("tinyint")
            for name in columns
        }
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Fill missing ages and flags, leaving text columns unchanged."""
    return fill_flags(impute_median(customers))


def with_generation(df: DataFrame, segments: AgeSegments = GENERATIONS) -> DataFrame:
    """Add an ``age_group`` column derived from ``age``."""
    return df.withColumn("age_group", segments.label())


def pad_article_ids(df: DataFrame) -> DataFrame:
    """Zero-pad ``article_id`` to the format used as the join key across tables."""
    return df.withColumn("article_id", pad_id("article_id"))


def normalise_text_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise all string columns except those in ``keep``; other columns are unchanged."""
    text_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    return df.withColumns({name: normalise_text(named(name)) for name in text_columns})


def clean_articles(articles: DataFrame) -> DataFrame:
    """Pad article IDs and normalise all other string columns."""
    return normalise_text_columns(pad_article_ids(articles), keep=["article_id"])


def filter_above_price(purchases: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Return purchases with a non-missing price strictly above ``threshold``."""
    return purchases.filter(exceeds_threshold("price", threshold))


def filter_referenced_dimension(
    dimension: DataFrame, purchases: DataFrame, join_key: str
) -> DataFrame:
    """Return the customer or article rows referenced by ``purchases``."""
    return dimension.join(purchases.select(join_key).distinct(), join_key, "left_semi")


def sort_purchase_history(purchases: DataFrame) -> DataFrame:
    """Sort by customer and date, with range partitions that spread a skewed account across tasks.

    Using the source partition ID as the last sort key lets even one account's single day be split.
    """
    with_partition_id = purchases.withColumn("origin", spark_partition_id())
    return with_partition_id.orderBy("customer_id", "t_dat", "origin").drop("origin")
