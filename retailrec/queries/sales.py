"""Sales analysis queries by product, time period and customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from retailrec.functions.segments import DECADES, REPORT_GENERATIONS
from retailrec.operators import cleaning, sales
from retailrec.operators.star import with_article
from retailrec.plans import exploration
from retailrec.plans.analysis import SalesAnalysis, publish_sales_report
from retailrec.plans.loading import open_catalogue, open_star
from retailrec.sources.inputs import read_input
from retailrec.sources.warehouse import get_output_warehouse


def _load_sales_analysis(spark: SparkSession, data_dir: str) -> SalesAnalysis:
    return SalesAnalysis.of(open_star(spark, data_dir))


def _load_enriched_raw_purchases(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    purchases = read_input(spark, data_dir, "purchases")
    return with_article(purchases, open_catalogue(spark, data_dir), *attributes)


def sales_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 15 sales analysis tables in one job and return their row counts."""
    return publish_sales_report(
        open_star(spark, data_dir), get_output_warehouse(spark, output_dir)
    )


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of clean purchases per sales channel."""
    return _load_sales_analysis(spark, data_dir).channel_share()


def channel_share_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales channel shares per generation to show whether preference varies with age."""
    purchases = open_star(spark, data_dir).sales("age")
    purchases = cleaning.with_generation(purchases, REPORT_GENERATIONS)
    return sales.channel_share(purchases, ["age_group"])


def ticket_and_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average ticket size and the mean and maximum units purchased per customer."""
    return _load_sales_analysis(spark, data_dir).ticket_and_frequency()


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean purchases per day."""
    return _load_sales_analysis(spark, data_dir).daily_sales()


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days by clean purchase count."""
    return _load_sales_analysis(spark, data_dir).peak_days()


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw purchases per day of the week."""
    return sales.weekday_sales(read_input(spark, data_dir, "purchases"))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank index groups by clean purchase count."""
    return _load_sales_analysis(spark, data_dir).category_sales()


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw purchases per month of the year and index group."""
    purchases = _load_enriched_raw_purchases(spark, data_dir, "index_group_name")
    purchases_with_month = purchases.withColumn("month_no", month("t_dat"))
    return sales.count_by(purchases_with_month, "month_no", "index_group_name")


def age_band_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw purchases per ten-year age band and index group."""
    purchases = open_star(spark, data_dir).enriched("age", "index_group_name")
    purchases_with_age_band = purchases.withColumn("age_band", DECADES.label())
    return sales.count_by(purchases_with_age_band, "age_band", "index_group_name")


def customer_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with purchases by generation, member status and newsletter frequency."""
    return _load_sales_analysis(spark, data_dir).customer_value_counts()


def top_catalogue_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's ten most frequent product types, groups, colours and ranges.

    Counts include unsold articles.
    """
    return exploration.top_catalogue_values(open_catalogue(spark, data_dir))


def price_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean purchase price per generation, with a 95% confidence interval."""
    return _load_sales_analysis(spark, data_dir).price_by_generation()


def price_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean purchase price per year and season, with a 95% confidence interval."""
    return _load_sales_analysis(spark, data_dir).price_by_season()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between price, customer age, channel and season."""
    return _load_sales_analysis(spark, data_dir).correlation_matrix()


def price_outliers(
    spark: SparkSession, data_dir: str, threshold: float = sales.OUTLIER_PRICE
) -> DataFrame:
    """Return raw purchases priced above the threshold, with product name and index group."""
    purchases = _load_enriched_raw_purchases(
        spark, data_dir, "prod_name", "index_group_name"
    )
    return cleaning.filter_above_price(purchases, threshold)


def price_outliers_by_category(
    spark: SparkSession, data_dir: str, threshold: float = sales.OUTLIER_PRICE
) -> DataFrame:
    """Aggregate ``price_outliers`` by index group."""
    return sales.outliers_by(
        price_outliers(spark, data_dir, threshold), "index_group_name"
    )


def most_expensive_products(
    spark: SparkSession, data_dir: str, threshold: float = sales.OUTLIER_PRICE
) -> DataFrame:
    """Return the five highest distinct product prices in ``price_outliers``."""
    return sales.most_expensive(price_outliers(spark, data_dir, threshold))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products, aggregated across colour variants."""
    return _load_sales_analysis(spark, data_dir).top_products()


def top_products_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per season, aggregated across years."""
    return _load_sales_analysis(spark, data_dir).top_products_by_season()


def top_products_by_year_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per year and season for trend analysis."""
    return _load_sales_analysis(spark, data_dir).top_products_by_year_season()


def top_products_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per generation."""
    return _load_sales_analysis(spark, data_dir).top_products_by_generation()


def colour_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales shares of the top ten colours in ladieswear and in menswear."""
    return _load_sales_analysis(spark, data_dir).colour_share_by_department()


def colour_share_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales shares of the top ten colours in each generation."""
    return _load_sales_analysis(spark, data_dir).colour_share_by_generation()


def cross_sell_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift to identify product types bought together more often than expected by chance."""
    return sales.compute_cross_sell_lift(
        open_star(spark, data_dir).sales("product_type_name")
    )


def catalogue_turnover(
    spark: SparkSession, data_dir: str, core_percent: int = sales.CORE_PERCENT
) -> DataFrame:
    """Compute each article's sales lifespan and identify the core articles.

    Core articles together account for ``core_percent`` of all sales (80% by default).
    """
    return sales.compute_catalogue_turnover(
        open_star(spark, data_dir).sales(), core_percent
    )
