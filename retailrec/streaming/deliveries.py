"""Streaming jobs over at-least-once sources: purchase deliveries and recommendation lookups.

Duplicates can arrive arbitrarily late, so no watermark could safely evict a key. These jobs are
stateless and deduplicate each micro-batch against a persisted ledger table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, count_if

from retailrec.functions.dates import utc_date, utc_hour
from retailrec.functions.numbers import percent
from retailrec.operators.cleaning import pad_article_ids, filter_above_price
from retailrec.operators.joins import join_dimension
from retailrec.operators.lists import MODEL_CUSTOMER_KEYS, to_arrays
from retailrec.operators.serving import lookup_recommendations, with_item_details
from retailrec.operators.star import MasterData, StarSchema
from retailrec.plans.incremental import (
    DELIVERIES,
    DELIVERY_KEY,
    deduplicate_against_ledger,
)
from retailrec.runtime import stage
from retailrec.sources.schemas import (
    LOOKUP_RESPONSES,
    DATE,
    INT,
    LONG,
    LOOKUP_REQUESTS,
    STRING,
    schema,
)
from retailrec.sources.warehouse import Table
from retailrec.streaming.job import StreamingJob

LIST_HITS = Table(
    "list_hits",
    schema(model_name=STRING, t_dat=DATE, served_purchases=LONG, hit_purchases=LONG),
)
HOURLY_LOOKUPS = Table(
    "hourly_lookups",
    schema(request_date=DATE, hour_no=INT, requests=LONG, answered=LONG),
)


class CleanDeliveries(StreamingJob):
    """Cleans delivered purchase records and appends each to a table exactly once."""

    def __init__(self, spark: SparkSession, folder: str, master: MasterData) -> None:
        super().__init__(spark, folder)
        self.master = master
        self.deliveries = self._ledger(DELIVERIES, *DELIVERY_KEY)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        deliveries_df = batch_df.select(DELIVERIES.schema.names)
        clean_df = StarSchema(self.master, deliveries_df).sales_among(deliveries_df)
        new_df = deduplicate_against_ledger(
            clean_df, self.deliveries, DELIVERY_KEY, version
        )
        self.deliveries.merge(new_df, version)

    def result(self) -> DataFrame:
        return self.deliveries.read()


class ListHits(StreamingJob):
    """Counts purchases that appear in the customer's recommendation list, per model and day."""

    def __init__(
        self, spark: SparkSession, folder: str, recommendations_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.lists = stage(to_arrays(recommendations_df, MODEL_CUSTOMER_KEYS))
        self.ledger = self._ledger(DELIVERIES, *DELIVERY_KEY)
        self.hits = self._table(LIST_HITS, "model_name", "t_dat", counters=True)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_above_price(stream_df).dropna(subset=["article_id"])
        return pad_article_ids(valid_df).select(DELIVERIES.schema.names)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.ledger.merge(
            deduplicate_against_ledger(batch_df, self.ledger, DELIVERY_KEY, version),
            version,
        )
        served_df = join_dimension(
            self.ledger.changes_since(version), self.lists, "customer_id"
        )
        daily_hits_df = served_df.groupBy(*self.hits.key).agg(
            count("*").alias("served_purchases"),
            count_if(array_contains("article_ids", col("article_id"))).alias(
                "hit_purchases"
            ),
        )
        self.hits.merge(daily_hits_df, version)

    def result(self) -> DataFrame:
        return self.hits.read().withColumn(
            "hit_pct", percent("hit_purchases", "served_purchases")
        )


class LookupResponses(StreamingJob):
    """Serves each request once from one model's recommendations and counts responses per UTC hour."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recommendations_df: DataFrame,
        articles: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self.items = stage(with_item_details(recommendations_df, articles))
        self.ledger = self._ledger(Table("requests", LOOKUP_REQUESTS), "request_id")
        self.answers = self._ledger(Table("answers", LOOKUP_RESPONSES), "request_id")
        self.hours = self._table(
            HOURLY_LOOKUPS, "request_date", "hour_no", counters=True
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.ledger.merge(
            deduplicate_against_ledger(batch_df, self.ledger, ["request_id"], version),
            version,
        )
        requests_df = self.ledger.changes_since(version)
        self.answers.merge(lookup_recommendations(requests_df, self.items), version)

        covered_customers_df = self.items.filter(col("rank") == 1).select(
            "customer_id", "rank"
        )
        outcomes_df = join_dimension(
            requests_df, covered_customers_df, "customer_id", "left"
        )
        hourly_counts_df = outcomes_df.groupBy(
            utc_date("requested_at").alias("request_date"),
            utc_hour("requested_at").alias("hour_no"),
        ).agg(count("*").alias("requests"), count("rank").alias("answered"))
        self.hours.merge(hourly_counts_df, version)

    def result(self) -> DataFrame:
        return self.hours.read().withColumn(
            "unanswered", col("requests") - col("answered")
        )
