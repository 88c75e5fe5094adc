"""Sales analysis: build each chart's table individually, or publish them all together."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, year

from retailrec.functions.dates import season, season_code
from retailrec.functions.segments import COLOUR_GENERATIONS, REPORT_GENERATIONS
from retailrec.operators import distributions
from retailrec.operators import sales as charts
from retailrec.operators.cleaning import filter_referenced_dimension, with_generation
from retailrec.operators.ranking import row_number_in_group
from retailrec.operators.star import (
    MasterData,
    StarSchema,
    count_units_by_attributes,
    with_month,
)
from retailrec.runtime import run_concurrently, create_local_dataframe, stage
from retailrec.sources import schemas
from retailrec.sources.warehouse import Warehouse

REPORT_TABLES = (
    "channel_share",
    "ticket_and_frequency",
    "daily_sales",
    "peak_days",
    "category_sales",
    "customer_value_counts",
    "price_by_generation",
    "price_by_season",
    "correlation_matrix",
    "top_products",
    "top_products_by_season",
    "top_products_by_year_season",
    "top_products_by_generation",
    "colour_share_by_department",
    "colour_share_by_generation",
)
DAILY_GRAIN = ("t_dat", "sales_channel_id")
ARTICLE_GRAIN = ("month", "age", "prod_name", "index_group_name", "colour_group_name")
CUSTOMER_ATTRIBUTES = ("age_group", "club_member_status", "fashion_news_frequency")
CORRELATION_COLUMNS = ("price", "age", "sales_channel_id", "season_code")


class SalesAnalysis:
    """Analyses of valid purchases, each of which requests only the columns it needs.

    Count-only analyses read ``units``, which may be pre-aggregated; the others read ``sales``.
    """

    def __init__(
        self,
        sales: Callable[..., DataFrame],
        units: Callable[..., DataFrame],
        master: MasterData,
    ) -> None:
        self._sales = sales
        self._units = units
        self._master = master

    @classmethod
    def of(cls, star: StarSchema) -> SalesAnalysis:
        """Create an instance that cleans the raw tables on demand; best for a single analysis."""
        return cls(star.sales, star.units, star.master)

    def channel_share(self) -> DataFrame:
        """Return the purchase count and share per sales channel."""
        return charts.channel_share(self._units("sales_channel_id"))

    def ticket_and_frequency(self) -> DataFrame:
        """Return the mean price, and the mean and maximum units per buyer."""
        return charts.ticket_and_frequency(self._sales())

    def daily_sales(self) -> DataFrame:
        """Count purchases per trading day."""
        return charts.count_by(self._units("t_dat"), "t_dat")

    def peak_days(self) -> DataFrame:
        """Return the five days with the most purchases."""
        return charts.get_best_sellers(
            self._units("t_dat"), "t_dat", n=charts.SHORT_TOP_N
        )

    def category_sales(self) -> DataFrame:
        """Rank the catalogue's few index groups by purchase count."""
        counts = charts.count_by(self._units("index_group_name"), "index_group_name")
        return counts.withColumn(
            "rank", row_number_in_group([], [desc("purchases"), "index_group_name"])
        )

    def customer_value_counts(self) -> DataFrame:
        """Count buyers by generation, member status and newsletter frequency."""
        buyers = filter_referenced_dimension(
            self._master.customers, self._sales(), "customer_id"
        )
        return charts.count_values(
            with_generation(buyers), CUSTOMER_ATTRIBUTES, "customers"
        )

    def price_by_generation(self) -> DataFrame:
        """Return the mean price per generation, with a 95% confidence interval."""
        return charts.compute_mean_price(
            _with_report_generation(self._sales("age")), "age_group"
        )

    def price_by_season(self) -> DataFrame:
        """Return the mean price per year and season, with a 95% confidence interval."""
        return charts.compute_mean_price(
            _with_season(with_month(self._sales())), "year_no", "season"
        )

    def correlation_matrix(self) -> DataFrame:
        """Return the correlation matrix of price, age, channel and season."""
        sales = self._sales("age").withColumn("season_code", season_code("t_dat"))
        return distributions.correlation_matrix(sales, CORRELATION_COLUMNS)

    def top_products(self) -> DataFrame:
        """Return the ten best-selling products, aggregated across colour variants."""
        return charts.get_best_sellers(self._units("prod_name"), "prod_name")

    def top_products_by_season(self) -> DataFrame:
        """Return the ten best sellers per season, aggregated across years."""
        sales = _with_season(self._units("month", "prod_name"))
        return charts.get_best_sellers(sales, "prod_name", ["season"])

    def top_products_by_year_season(self) -> DataFrame:
        """Return the ten best sellers and the total for each year and season."""
        sales = _with_season(self._units("month", "prod_name"))
        return charts.get_best_sellers_with_total(
            sales, "prod_name", ["year_no", "season"]
        )

    def top_products_by_generation(self) -> DataFrame:
        """Return the five best sellers per generation."""
        sales = _with_report_generation(self._units("age", "prod_name"))
        return charts.get_best_sellers(
            sales, "prod_name", ["age_group"], charts.SHORT_TOP_N
        )

    def colour_share_by_department(self) -> DataFrame:
        """Return the shares of the top colours in ladieswear and in menswear."""
        sales = self._units("index_group_name", "colour_group_name")
        sales = sales.filter(col("index_group_name").isin(*charts.DEPARTMENTS))
        shares = charts.compute_colour_shares(
            sales, "index_group_name", charts.DEPARTMENTS
        )
        return shares.filter(col("purchases") > 0)

    def colour_share_by_generation(self) -> DataFrame:
        """Return the shares of the top colours in each generation."""
        sales = with_generation(
            self._units("age", "colour_group_name"), COLOUR_GENERATIONS
        )
        return charts.compute_colour_shares(
            sales, "age_group", COLOUR_GENERATIONS.labels
        )


def _with_report_generation(sales: DataFrame) -> DataFrame:
    return with_generation(sales, REPORT_GENERATIONS)


def _with_season(sales: DataFrame) -> DataFrame:
    return sales.withColumns({"year_no": year("month"), "season": season("month")})


def publish_sales_report(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Write each analysis to a table of the same name and return the stored row counts.

    The purchases are cleaned once and staged without catalogue text. Ten of the tables derive from
    two shared aggregates, by day and by article; the rest read a few narrow columns.
    """
    spark = warehouse.spark
    sales = stage(star.sales("age"))
    daily_units, article_units = run_concurrently(
        spark,
        lambda: stage(sales.groupBy(*DAILY_GRAIN).agg(count("*").alias("units"))),
        lambda: stage(
            count_units_by_attributes(
                with_month(sales), star.master.articles, ARTICLE_GRAIN
            )
        ),
    )

    def get_units(*columns: str) -> DataFrame:
        return daily_units if set(columns) <= set(DAILY_GRAIN) else article_units

    analysis = SalesAnalysis(lambda *_: sales, get_units, star.master)

    def publish(name: str) -> tuple[str, int]:
        return name, warehouse.store(name, getattr(analysis, name)()).count()

    row_counts = run_concurrently(
        spark, *(partial(publish, name) for name in REPORT_TABLES)
    )
    summary_schema = schemas.schema(table_name=schemas.STRING, row_count=schemas.LONG)
    return create_local_dataframe(spark, row_counts, summary_schema)
