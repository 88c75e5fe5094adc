"""Run streaming jobs over all available input. Reusing an ``output_dir`` resumes the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailrec.operators.lists import filter_by_model
from retailrec.operators.serving import SERVED_MODEL
from retailrec.plans.loading import (
    open_catalogue,
    open_lists,
    open_master_data,
    open_star,
)
from retailrec.sources.warehouse import get_output_warehouse
from retailrec.streaming.deliveries import CleanDeliveries, ListHits, LookupResponses
from retailrec.streaming.job import read_input_stream
from retailrec.streaming.purchases import (
    CustomerActivity,
    DailySales,
    GenerationBestSellers,
)


def stream_clean_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming purchase batches and write each purchased unit exactly once."""
    output_path = get_output_warehouse(spark, output_dir).folder
    job = CleanDeliveries(spark, output_path, open_master_data(spark, data_dir))
    return job.catch_up(read_input_stream(spark, data_dir, "purchase_batches"))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate sales by day and channel; late rows count toward their event date."""
    job = DailySales(spark, get_output_warehouse(spark, output_dir).folder)
    return job.catch_up(read_input_stream(spark, data_dir, "purchases"))


def stream_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's purchase features."""
    output_path = get_output_warehouse(spark, output_dir).folder
    job = CustomerActivity(spark, output_path, open_star(spark, data_dir))
    return job.catch_up(read_input_stream(spark, data_dir, "purchases"))


def stream_generation_bestsellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each generation's 12 best sellers over a rolling 91-day window."""
    output_path = get_output_warehouse(spark, output_dir).folder
    job = GenerationBestSellers(spark, output_path, open_master_data(spark, data_dir))
    return job.catch_up(read_input_stream(spark, data_dir, "purchases"))


def stream_lookup_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = SERVED_MODEL,
) -> DataFrame:
    """Serve incoming lookup requests and return hourly counts of matched and unmatched requests."""
    output_path = get_output_warehouse(spark, output_dir).folder
    recommendations_df = filter_by_model(open_lists(spark, data_dir), model)
    job = LookupResponses(
        spark, output_path, recommendations_df, open_catalogue(spark, data_dir)
    )
    return job.catch_up(read_input_stream(spark, data_dir, "lookup_requests"))


def stream_list_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily hit rate of incoming purchases against each buyer's recommendations."""
    job = ListHits(
        spark,
        get_output_warehouse(spark, output_dir).folder,
        open_lists(spark, data_dir),
    )
    return job.catch_up(read_input_stream(spark, data_dir, "purchase_batches"))
