"""Readers for the raw star schema, and jobs that load raw data into cleaned tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retailrec.errors import RunError
from retailrec.functions.dates import year_month
from retailrec.operators import cleaning
from retailrec.operators.lists import normalise_lists
from retailrec.operators.sampling import sample_customers
from retailrec.operators.splitting import get_latest_date, filter_trailing_partitions
from retailrec.operators.star import MasterData, StarSchema
from retailrec.plans import tables
from retailrec.runtime import run_concurrently, materialize
from retailrec.settings import WINDOW_DAYS, Settings
from retailrec.sources import csv_files, filesystem, schemas
from retailrec.sources.inputs import read_input, read_validated_input
from retailrec.sources.purchase_lines import parse_purchase_lines
from retailrec.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAR_INPUTS = ("customers", "articles", "purchases")


def open_master_data(spark: SparkSession, folder: str) -> MasterData:
    """Read the customer and article dimensions from an input folder."""
    return MasterData(
        read_input(spark, folder, "customers"), read_input(spark, folder, "articles")
    )


def open_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read the three raw star schema tables from an input folder."""
    readers = (partial(read_input, spark, folder, name) for name in STAR_INPUTS)
    customers, articles, purchases = run_concurrently(spark, *readers)
    return StarSchema(MasterData(customers, articles), purchases)


def open_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the articles in an input folder."""
    return cleaning.clean_articles(read_input(spark, folder, "articles"))


def open_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ranked lists from external models, normalised to one per model and customer."""
    return normalise_lists(read_input(spark, folder, "ranked_lists"))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logged lookup requests from an input folder, deduplicating retries."""
    return read_input(spark, folder, "lookup_requests").drop("requested_at").distinct()


def read_validated_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read raw customers, articles and purchases; raise on a missing table or declared column."""
    readers = (
        partial(read_validated_input, spark, folder, name) for name in STAR_INPUTS
    )
    return run_concurrently(spark, *readers)


@dataclass(frozen=True)
class StarLoadResult:
    """The cleaned ``customers`` used by a load, and the row count per output table (``rows``)."""

    customers: DataFrame
    rows: dict[str, int]


def load_clean_star(
    input_dir: str, warehouse: Warehouse, settings: Settings
) -> StarLoadResult:
    """Clean the raw tables and write a star schema with referential integrity.

    If ``sample_fraction`` is below 1, customers are sampled, each with their full purchase
    history. The median age is computed before sampling. Customers and articles without a valid
    purchase are not written.
    """
    spark = warehouse.spark
    validate_output_location(input_dir, warehouse)
    raw_customers, raw_articles, raw_purchases = read_validated_inputs(spark, input_dir)
    customers = cleaning.clean_customers(raw_customers)
    customers = sample_customers(customers, settings.sample_fraction, settings.seed)
    star = StarSchema(MasterData(customers, raw_articles), raw_purchases)

    warehouse.write(tables.PURCHASES, cleaning.sort_purchase_history(star.sales()))
    purchases = warehouse.read(tables.PURCHASES)
    warehouse.write_all(
        {
            tables.CUSTOMERS: cleaning.filter_referenced_dimension(
                customers, purchases, "customer_id"
            ),
            tables.ARTICLES: cleaning.filter_referenced_dimension(
                star.master.articles, purchases, "article_id"
            ),
        }
    )
    counts = run_concurrently(
        spark, *(warehouse.read(table).count for table in tables.STAR_TABLES)
    )
    row_counts = {
        table.name: count
        for table, count in zip(tables.STAR_TABLES, counts, strict=True)
    }
    log.info("Wrote the clean star to %s: %s", warehouse.folder, row_counts)
    return StarLoadResult(customers, row_counts)


def export_and_reload(
    input_dir: str, table_name: str, warehouse: Warehouse
) -> DataFrame:
    """Export a raw input table as CSV with a header, then read it back."""
    validate_output_location(input_dir, warehouse)
    spark = warehouse.spark
    path = f"{warehouse.folder}/{table_name}.csv"
    csv_files.write_csv(read_input(spark, input_dir, table_name), path)
    return csv_files.read_csv(spark, path, schemas.INPUTS[table_name])


def validate_output_location(input_dir: str, warehouse: Warehouse) -> None:
    """Raise if the output and input folders match, as same-named inputs would be overwritten."""
    spark = warehouse.spark
    if filesystem.qualify_path(spark, input_dir) == filesystem.qualify_path(
        spark, warehouse.folder
    ):
        raise RunError(f"The output folder must not be the input folder {input_dir}")


def ingest_purchase_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Write valid lines to a typed table and quarantine the rest with a rejection reason."""
    parsed = materialize(parse_purchase_lines(lines))
    accepted_table = tables.ACCEPTED_LINES
    quarantine_table = tables.QUARANTINED_LINES
    warehouse.write_all(
        {
            accepted_table: parsed.filter("accepted").select(
                accepted_table.schema.names
            ),
            quarantine_table: parsed.filter("NOT accepted").select(
                quarantine_table.schema.names
            ),
        }
    )


def write_monthly_purchases(purchases: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the monthly purchases table, partitioned by calendar month."""
    monthly_purchases = purchases.withColumn("year_month", year_month("t_dat"))
    warehouse.write(tables.MONTHLY_PURCHASES, monthly_purchases)


def reload_trailing_window(warehouse: Warehouse, days: int = WINDOW_DAYS) -> DataFrame:
    """Read the trailing window of the monthly purchases table, using partition pruning."""
    purchases = warehouse.read(tables.MONTHLY_PURCHASES)
    return filter_trailing_partitions(purchases, get_latest_date(purchases), days)
