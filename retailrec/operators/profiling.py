"""Profiling and data quality checks for raw tables. Issues are reported; no rows are removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
)

from retailrec.functions.numbers import nan_to_null, percent
from retailrec.functions.text import named
from retailrec.operators.cleaning import pad_article_ids
from retailrec.operators.joins import explode_labels, union_all

CATEGORY_THRESHOLD = 200
VALID_AGE_RANGE = (0, 150)
PREVIEW_ROWS = 5


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(named(name)) for name in float_cols})


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and non-null and null counts, in one scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(named(name)).alias("filled_count"),
        )
        for name, dtype in df.dtypes
    ]
    aggregated = replace_nans_with_null(df).agg(array(*column_stats).alias("columns"))
    null_count = col("row_count") - col("filled_count")
    profile = aggregated.select(inline("columns")).withColumn("null_count", null_count)
    null_pct = coalesce(percent("null_count", "row_count"), lit(0.0))
    return profile.withColumn("null_pct", null_pct)


def build_null_report(df: DataFrame, *, only_affected: bool = False) -> DataFrame:
    """Report missing values per column, sorted by descending null count."""
    report = profile_columns(df).select("column_name", "null_count", "null_pct")
    if only_affected:
        report = report.filter(col("null_count") > 0)
    return report.orderBy(desc("null_count"), "column_name")


def compute_text_cardinality(
    df: DataFrame, threshold: int = CATEGORY_THRESHOLD
) -> DataFrame:
    """Compute each string column's exact cardinality; below ``threshold`` counts as categorical."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot(
        [], [named(name) for name in string_cols], "column_name", "value"
    )
    placeholders = explode_labels(
        df.sparkSession.range(1), "column_name", string_cols
    ).drop("id")
    unpivoted = unpivoted.unionByName(placeholders, allowMissingColumns=True)
    counts = unpivoted.groupBy("column_name").agg(
        count_distinct("value").alias("distinct_values")
    )
    return counts.withColumn("is_category", col("distinct_values") < threshold)


def count_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Count rows beyond the first per key (default: all columns), treating nulls as equal."""
    grouped = df.groupBy(*(named(name) for name in keys or df.columns))
    duplicate_counts = grouped.agg((count("*") - 1).alias("extra_copies"))
    return duplicate_counts.agg(
        coalesce(F.sum("extra_copies"), lit(0)).alias("repeats")
    )


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return non-null fact keys that are missing from the dimension, with their row counts."""
    key_counts = (
        facts.dropna(subset=[key]).groupBy(key).agg(count("*").alias("purchases"))
    )
    return key_counts.join(dimension, key, "left_anti").withColumnRenamed(
        key, "key_value"
    )


def check_value_ranges(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row with the count of non-positive prices and the min, max and mean age."""
    non_positive_count = purchases.filter(col("price") <= 0).agg(count("*")).scalar()
    age_stats = replace_nans_with_null(customers).agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        avg("age").alias("mean_age"),
    )
    return age_stats.select(
        non_positive_count.alias("non_positive_prices"), *age_stats.columns
    )


def audit(customers: DataFrame, articles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Run data quality checks on the three raw tables and count the ``findings`` per check."""
    customers = replace_nans_with_null(customers)
    articles = pad_article_ids(articles)
    purchases = replace_nans_with_null(pad_article_ids(purchases))
    age, price = col("age"), col("price")
    checks = [
        count_duplicates(customers, ["customer_id"]).toDF("customer_key_repeats"),
        count_duplicates(articles, ["article_id"]).toDF("article_key_repeats"),
        count_duplicates(purchases).toDF("purchase_row_repeats"),
        find_orphan_keys(purchases, customers, "customer_id")
        .groupBy()
        .count()
        .toDF("orphan_customers"),
        find_orphan_keys(purchases, articles, "article_id")
        .groupBy()
        .count()
        .toDF("orphan_articles"),
        purchases.agg(
            count_if(isnull("customer_id") | isnull("article_id")).alias("missing_ids"),
            count_if(price.isNull()).alias("missing_prices"),
            count_if(price <= 0).alias("non_positive_prices"),
        ),
        customers.agg(
            count_if(age.isNull()).alias("missing_ages"),
            count_if(~age.between(*VALID_AGE_RANGE)).alias("impossible_ages"),
        ),
    ]
    return union_all(
        *(check.unpivot([], None, "check_name", "findings") for check in checks)
    )
