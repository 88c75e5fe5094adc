"""Running aggregates over a purchase stream. Late rows are attributed to their event date."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, isnull, mode

from retailrec.operators.cleaning import filter_above_price, with_generation
from retailrec.operators.features import weekly_frequency
from retailrec.operators.ranking import top_k
from retailrec.operators.splitting import (
    days_before,
    get_latest_date,
    filter_trailing_window,
)
from retailrec.operators.star import MasterData, StarSchema
from retailrec.settings import LIST_LENGTH, WINDOW_DAYS
from retailrec.sources.schemas import BYTE, DATE, DOUBLE, LONG, STRING, schema
from retailrec.sources.warehouse import Table
from retailrec.streaming.job import StatefulJob, StreamingJob

DAILY_SALES = Table(
    "daily_sales",
    schema(t_dat=DATE, sales_channel_id=BYTE, purchases=LONG, avg_price=DOUBLE),
)
CUSTOMER_ACTIVITY = Table(
    "customer_activity",
    schema(
        customer_id=STRING,
        total_purchases=LONG,
        unique_articles=LONG,
        avg_price=DOUBLE,
        first_date=DATE,
        last_date=DATE,
        preferred_channel=BYTE,
        purchase_frequency=DOUBLE,
    ),
)
DAILY_COUNTS = Table(
    "daily_counts",
    schema(t_dat=DATE, age_group=STRING, article_id=STRING, purchases=LONG),
)
BEST_SELLERS = Table(
    "best_sellers",
    schema(age_group=STRING, rank=LONG, article_id=STRING, purchase_count=LONG),
)


class DailySales(StatefulJob):
    """Purchase count and average price per day and channel. State is bounded by the date range."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = self._table(DAILY_SALES, "t_dat", "sales_channel_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped = filter_above_price(stream_df).groupBy(*self.days.key)
        return grouped.agg(
            count("*").alias("purchases"), avg("price").alias("avg_price")
        )

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        self.days.merge(updates_df, version)

    def result(self) -> DataFrame:
        return self.days.read()


class CustomerActivity(StatefulJob):
    """Maintains purchase features for each customer.

    Distinct articles are counted by deduplicating (customer, article) pairs, so the state holds
    many fixed-size entries rather than an unbounded set per customer.
    """

    grows = True

    def __init__(self, spark: SparkSession, folder: str, star: StarSchema) -> None:
        super().__init__(spark, folder)
        self.star = star
        self.customers = self._table(CUSTOMER_ACTIVITY, "customer_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_df = self.star.sales_among(stream_df)
        new_pairs_df = _deduplicate_within_batches(
            sales_df.select("customer_id", "article_id")
        ).dropDuplicates()
        events_df = sales_df.unionByName(new_pairs_df, allowMissingColumns=True)
        activity_df = events_df.groupBy("customer_id").agg(
            count("price").alias("total_purchases"),
            count_if(isnull("price")).alias("unique_articles"),
            avg("price").alias("avg_price"),
            F.min("t_dat").alias("first_date"),
            F.max("t_dat").alias("last_date"),
            mode("sales_channel_id", deterministic=True).alias("preferred_channel"),
        )
        return activity_df.withColumn("purchase_frequency", weekly_frequency())

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        self.customers.merge(updates_df, version)

    def result(self) -> DataFrame:
        return self.customers.read()


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side combine, so all copies of a hot key would otherwise
    be shuffled to a single task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


class GenerationBestSellers(StreamingJob):
    """Ranks best sellers per generation over a trailing window ending on the latest date seen.

    The window only moves forward, so rows older than the window ending on a micro-batch's latest
    date can never count and are filtered out before any join or shuffle. A watermark would only
    take effect from the next micro-batch, and would hold years of backlog in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master: MasterData,
        window_days: int = WINDOW_DAYS,
        k: int = LIST_LENGTH,
    ) -> None:
        super().__init__(spark, folder)
        self.master = master
        self.window_days = window_days
        self.k = k
        self.counts = self._table(
            DAILY_COUNTS, "t_dat", "age_group", "article_id", counters=True
        )
        self.lists = self._table(BEST_SELLERS)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        star = StarSchema(self.master, batch_df)
        latest_date = star.last_day()
        if latest_date is None:
            return
        in_window = col("t_dat") >= days_before(latest_date, self.window_days)
        sales_df = with_generation(star.sales("age")).filter(in_window)
        counts_df = sales_df.groupBy(*self.counts.key).agg(
            count("*").alias("purchases")
        )
        self.counts.merge(counts_df, version, keep=in_window)
        self.lists.replace(self._best_sellers(self.counts.read()), version)

    def result(self) -> DataFrame:
        return self.lists.read()

    def _best_sellers(self, counts_df: DataFrame) -> DataFrame:
        """Return the top k articles per generation. Rows without one only advance the window."""
        recent_df = filter_trailing_window(
            counts_df, get_latest_date(counts_df), self.window_days
        ).dropna()
        totals_df = recent_df.groupBy("age_group", "article_id").agg(
            F.sum("purchases").alias("purchase_count")
        )
        return top_k(
            totals_df, ["age_group"], [desc("purchase_count"), "article_id"], self.k
        )
