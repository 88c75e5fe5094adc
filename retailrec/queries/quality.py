"""Profiling and data quality queries for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailrec.operators import profiling
from retailrec.plans import exploration
from retailrec.plans.loading import open_catalogue, open_star, read_validated_inputs
from retailrec.sources.inputs import read_input
from retailrec.sources.warehouse import get_output_warehouse


def raw_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview raw tables, publish 15 checks and charts, and return their row counts and totals."""
    inputs = read_validated_inputs(spark, data_dir)
    exploration.show_previews(inputs)
    return exploration.publish_exploration(
        inputs, get_output_warehouse(spark, output_dir)
    )


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and preview raw tables; count duplicates, orphans and missing or invalid values."""
    inputs = read_validated_inputs(spark, data_dir)
    exploration.show_previews(inputs)
    return profiling.audit(*inputs)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and non-null and null counts for each column of the three raw tables."""
    return exploration.null_profile(read_validated_inputs(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and article IDs in purchases that are missing from the dimension tables."""
    return exploration.orphan_keys(open_star(spark, data_dir))


def text_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cleaned values per catalogue column and flag low-cardinality columns."""
    return profiling.compute_text_cardinality(open_catalogue(spark, data_dir))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-positive prices and the range and mean of raw ages as a sanity check."""
    customers = read_input(spark, data_dir, "customers")
    purchases = read_input(spark, data_dir, "purchases")
    return profiling.check_value_ranges(customers, purchases)
