"""Exploratory analysis of the raw data: build check and chart tables, individually or together."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month

from retailrec.functions.segments import DECADES
from retailrec.operators import cleaning, profiling, sales, sampling
from retailrec.operators.distributions import (
    ValueCounts,
    fill_missing_series,
    compute_histogram,
)
from retailrec.operators.joins import union_all
from retailrec.operators.star import MasterData, StarSchema, with_article
from retailrec.plans.loading import STAR_INPUTS
from retailrec.runtime import run_concurrently, create_local_dataframe, stage
from retailrec.sources import schemas
from retailrec.sources.warehouse import Warehouse

PREVIEW_WIDTH = 64
NUMERIC_COLUMNS = ("price", "sales_channel_id", "age")
CATALOGUE_ATTRIBUTES = (
    "product_type_name",
    "product_group_name",
    "colour_group_name",
    "index_group_name",
)

# A table's control total is the sum of the first of these columns that it has.
CONTROL_COLUMNS = (
    "findings",
    "null_count",
    "outliers",
    "purchases",
    "articles",
    "customers",
    "n",
)
SUMMARY_SCHEMA = schemas.schema(
    table_name=schemas.STRING, row_count=schemas.LONG, control_total=schemas.LONG
)


def show_previews(inputs: Sequence[DataFrame]) -> None:
    """Print a few rows of the raw customers, articles and purchases, with all their columns."""
    for name, table in zip(STAR_INPUTS, inputs, strict=True):
        print(f"First rows of {name}:")
        profiling.preview(table).show(truncate=PREVIEW_WIDTH)


def select_declared_columns(inputs: Sequence[DataFrame]) -> list[DataFrame]:
    """Select only the schema-declared columns of the raw customers, articles and purchases."""
    named_inputs = zip(STAR_INPUTS, inputs, strict=True)
    return [table.select(schemas.INPUTS[name].names) for name, table in named_inputs]


def null_profile(inputs: Sequence[DataFrame]) -> DataFrame:
    """Profile every declared column of the raw customers, articles and purchases."""
    return union_all(
        *(
            profiling.profile_columns(table).select(lit(name).alias("table_name"), "*")
            for name, table in zip(
                STAR_INPUTS, select_declared_columns(inputs), strict=True
            )
        )
    )


def orphan_keys(star: StarSchema) -> DataFrame:
    """Return the customer and article IDs in purchases that are missing from the dimensions."""

    def find_orphans(entity: str, dimension: DataFrame) -> DataFrame:
        keys = profiling.find_orphan_keys(star.purchases, dimension, f"{entity}_id")
        return keys.select(lit(entity).alias("key_kind"), "*")

    return union_all(
        find_orphans("customer", star.master.raw_customers),
        find_orphans("article", star.master.articles),
    )


def numeric_values(customers: DataFrame, purchases: DataFrame) -> ValueCounts:
    """Return value counts for the raw price, channel and age columns."""
    combined = purchases.unionByName(customers, allowMissingColumns=True)
    return ValueCounts.of_columns(combined, NUMERIC_COLUMNS)


def numeric_summary(values: ValueCounts) -> DataFrame:
    """Return the moments, range and quartiles of each series in ``numeric_values``."""
    summary = fill_missing_series(values.summary(), NUMERIC_COLUMNS)
    return summary.withColumnRenamed("series", "column_name")


def price_box_stats(values: ValueCounts) -> DataFrame:
    """Return box plot statistics for the price series."""
    prices = ValueCounts(values.counts.filter(col("series") == "price"))
    return fill_missing_series(prices.box_stats(), ["price"]).drop("series")


def age_histogram(customers: DataFrame) -> DataFrame:
    """Count cleaned customers in equal-width age bins."""
    return compute_histogram(customers, "age").withColumnRenamed("count", "customers")


def age_density_curve(customers: DataFrame) -> DataFrame:
    """Estimate the age density of cleaned customers."""
    return ValueCounts.of_columns(customers, ["age"]).density().drop("series")


def top_catalogue_values(articles: DataFrame) -> DataFrame:
    """Return the most frequent values of each catalogue attribute in the cleaned articles."""
    return sales.get_top_values(articles, CATALOGUE_ATTRIBUTES, "articles")


def publish_exploration(inputs: Sequence[DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write every exploratory table and return the stored row counts and control totals."""

    def publish(
        name: str, build: Callable[[], DataFrame]
    ) -> tuple[str, int, int | None]:
        stored = warehouse.store(name, build())
        control_col = next(
            (column for column in CONTROL_COLUMNS if column in stored.columns), None
        )
        control_total = (
            coalesce(F.sum(control_col), lit(0)) if control_col else lit(None)
        )
        return name, *stored.agg(count("*"), control_total).first()

    jobs = (
        partial(publish, *analysis)
        for analysis in _get_analysis_builders(inputs).items()
    )
    return create_local_dataframe(
        warehouse.spark, run_concurrently(warehouse.spark, *jobs), SUMMARY_SCHEMA
    )


def _get_analysis_builders(
    inputs: Sequence[DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each table. Seven of them share three passes over the purchases."""
    customers, articles, purchases = select_declared_columns(inputs)
    master = MasterData(customers, articles)
    star = StarSchema(master, purchases)
    value_counts, units, outliers = run_concurrently(
        purchases.sparkSession,
        partial(numeric_values, customers, purchases),
        lambda: stage(_count_daily_units(star)),
        lambda: stage(_find_price_outliers(master, purchases)),
    )
    return {
        "data_quality_audit": partial(profiling.audit, *inputs),
        "stratified_month_sample": partial(sampling.per_calendar_month, purchases),
        "balanced_month_sample": partial(sampling.per_month_of_year, purchases),
        "numeric_summary": partial(numeric_summary, value_counts),
        "price_box_stats": partial(price_box_stats, value_counts),
        "column_null_profile": partial(null_profile, inputs),
        "orphan_keys": partial(orphan_keys, star),
        "top_catalogue_values": partial(top_catalogue_values, master.articles),
        "age_histogram": partial(age_histogram, master.customers),
        "age_density_curve": partial(age_density_curve, master.customers),
        "price_outliers_by_category": partial(
            sales.outliers_by, outliers, "index_group_name"
        ),
        "most_expensive_products": partial(sales.most_expensive, outliers),
        "age_band_category_sales": partial(
            sales.count_by, units, "age_band", "index_group_name"
        ),
        "monthly_category_sales": partial(
            sales.count_by, units, "month_no", "index_group_name"
        ),
        "weekday_sales": partial(sales.weekday_sales, units),
    }


def _count_daily_units(star: StarSchema) -> DataFrame:
    """Count all purchases by day, age band and index group; the last two may be null."""
    purchases = star.enriched("age", "index_group_name").withColumn(
        "age_band", DECADES.label()
    )
    grouped = purchases.groupBy("t_dat", "age_band", "index_group_name")
    return grouped.agg(count("*").alias("units")).withColumn("month_no", month("t_dat"))


def _find_price_outliers(master: MasterData, purchases: DataFrame) -> DataFrame:
    outliers = cleaning.filter_above_price(
        purchases.select("article_id", "price"), sales.OUTLIER_PRICE
    )
    return with_article(outliers, master.articles, "prod_name", "index_group_name")
