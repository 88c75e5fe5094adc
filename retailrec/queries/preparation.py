"""Data preparation queries: parsing, cleaning, storage and incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, count_distinct, lit

from retailrec.functions.dates import season, weekday_name, weekday_number, year_month
from retailrec.functions.segments import DECADES
from retailrec.operators import cleaning
from retailrec.operators.joins import join_dimensions
from retailrec.operators.profiling import replace_nans_with_null
from retailrec.operators.sales import count_by
from retailrec.operators.splitting import summarise_split
from retailrec.operators.star import StarSchema
from retailrec.plans import loading, stages, tables
from retailrec.plans.incremental import InteractionStore, PurchaseHistory
from retailrec.plans.loading import open_star
from retailrec.settings import COHORT_FRACTION, HOLDOUT_WEEKS, SEED, Settings
from retailrec.sources import schemas
from retailrec.sources.inputs import read_input, read_validated_input
from retailrec.sources.warehouse import get_output_warehouse


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and flags, and add generation and age band for all customers."""
    customers = cleaning.clean_customers(read_input(spark, data_dir, "customers"))
    return cleaning.with_generation(customers).withColumn("age_band", DECADES.label())


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalogue with IDs padded and all text columns trimmed and lowercased."""
    return cleaning.clean_articles(read_validated_input(spark, data_dir, "articles"))


def enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw purchases with article, customer and calendar attributes for ad-hoc analysis."""
    attributes = ("prod_name", "index_group_name", "colour_group_name", "age")
    purchases = replace_nans_with_null(open_star(spark, data_dir).enriched(*attributes))
    return cleaning.with_generation(purchases).withColumns(
        {
            "year_month": year_month("t_dat"),
            "day_name": weekday_name(weekday_number("t_dat")),
            "season": season("t_dat"),
        }
    )


def ingest_purchase_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse outlet CSV lines into typed and quarantine tables, and return each line's status."""
    warehouse = get_output_warehouse(spark, output_dir)
    loading.ingest_purchase_lines(
        read_input(spark, data_dir, "purchase_csv"), warehouse
    )
    accepted = warehouse.read(tables.ACCEPTED_LINES).withColumn("accepted", lit(True))
    rejected = warehouse.read(tables.QUARANTINED_LINES).withColumn(
        "accepted", lit(False)
    )
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line_id", "accepted", *schemas.PURCHASES.names, "reason")


def clean_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write consistent, clean customer, article and purchase tables, then reload and join them."""
    warehouse = get_output_warehouse(spark, output_dir)
    loading.load_clean_star(data_dir, warehouse, Settings())
    customers, articles, purchases = map(warehouse.read, tables.STAR_TABLES)
    customer_columns = ("age", "fn", "active")
    article_columns = ("prod_name", "index_group_name")
    dimensions = {
        "customer_id": customers.select("customer_id", *customer_columns),
        "article_id": articles.select("article_id", *article_columns),
    }
    return join_dimensions(purchases, dimensions).select(
        *purchases.columns, *customer_columns, *article_columns
    )


def clean_customer_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = COHORT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the clean star schema for a seeded customer sample and return per-customer totals."""
    warehouse = get_output_warehouse(spark, output_dir)
    settings = Settings(sample_fraction=fraction, seed=seed)
    sampled_customers = loading.load_clean_star(data_dir, warehouse, settings).customers
    totals = (
        warehouse.read(tables.PURCHASES)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_purchases"),
            count_distinct("article_id").alias("unique_articles"),
        )
    )
    cohort = sampled_customers.select("customer_id", "age").join(
        totals, "customer_id", "left"
    )
    return cohort.fillna(0, ["total_purchases", "unique_articles"])


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Write and summarise a train/test split of clean purchases, holding out the last ``weeks``."""
    star = open_star(spark, data_dir)
    warehouse = get_output_warehouse(spark, output_dir)
    holdout = star.holdout(weeks)
    stages.write_split(star.sales(), holdout, warehouse)
    return summarise_split(
        warehouse.read(tables.TRAIN), warehouse.read(tables.TEST), holdout.cutoff
    )


def catalogue_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw catalogue to CSV and reload it, preserving text exactly."""
    return loading.export_and_reload(
        data_dir, "articles", get_output_warehouse(spark, output_dir)
    )


def customers_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw customers to CSV and reload them with their declared schema."""
    return loading.export_and_reload(
        data_dir, "customers", get_output_warehouse(spark, output_dir)
    )


def purchases_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw purchases to CSV and reload them, preserving dates, zeros and prices."""
    return loading.export_and_reload(
        data_dir, "purchases", get_output_warehouse(spark, output_dir)
    )


def monthly_purchase_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean purchases partitioned by month.

    Return each month's row count, both in total and within the trailing 91-day window.
    """
    warehouse = get_output_warehouse(spark, output_dir)
    loading.write_monthly_purchases(open_star(spark, data_dir).sales(), warehouse)
    stored_counts = count_by(
        warehouse.read(tables.MONTHLY_PURCHASES), "year_month", name="stored_rows"
    )
    window_counts = count_by(
        loading.reload_trailing_window(warehouse), "year_month", name="window_rows"
    )
    return stored_counts.join(broadcast(window_counts), "year_month", "left").fillna(0)


def append_purchase_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchase history, append new batches and return daily row counts by source."""
    star = open_star(spark, data_dir)
    warehouse_dir = get_output_warehouse(spark, output_dir).folder
    history = PurchaseHistory(spark, warehouse_dir)
    history.load(star.sales())
    history.append(
        StarSchema(star.master, read_input(spark, data_dir, "purchase_batches")).sales()
    )
    return history.daily_rows()


def merge_batches_into_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write historical interaction counts, then merge new purchase batches into them."""
    star = open_star(spark, data_dir)
    warehouse_dir = get_output_warehouse(spark, output_dir).folder
    store = InteractionStore(spark, warehouse_dir)
    store.load(star.sales())
    store.merge(
        StarSchema(star.master, read_input(spark, data_dir, "purchase_batches")).sales()
    )
    return store.interactions()
