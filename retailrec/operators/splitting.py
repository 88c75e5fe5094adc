"""Time-based train/test splits, relative to the dates in the data, never the current date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from retailrec.functions.dates import date_literal
from retailrec.operators.joins import union_all
from retailrec.settings import HOLDOUT_WEEKS, WINDOW_DAYS


def days_before(day: date | None, days: int) -> date | None:
    """Subtract ``days`` from a date, propagating ``None`` (an empty history)."""
    return None if day is None else day - timedelta(days=days)


def get_latest_date(purchases: DataFrame) -> date | None:
    """Return the latest purchase date."""
    return purchases.agg(F.max("t_dat")).first()[0]


def get_trading_days(purchases: DataFrame) -> list[date]:
    """Return the sorted distinct purchase dates. Collects at most one row per calendar day."""
    return sorted(
        row.t_dat for row in purchases.select("t_dat").dropna().distinct().collect()
    )


def filter_trailing_window(
    purchases: DataFrame, end_date: date | None, days: int = WINDOW_DAYS
) -> DataFrame:
    """Filter purchases to ``end_date`` and the ``days`` days before it."""
    start_date = days_before(end_date, days)
    return purchases.filter(
        col("t_dat").between(date_literal(start_date), date_literal(end_date))
    )


def filter_trailing_partitions(
    df: DataFrame, end_date: date | None, days: int = WINDOW_DAYS
) -> DataFrame:
    """Apply ``filter_trailing_window`` with partition pruning on ``year_month``."""
    if end_date is not None:
        df = df.filter(col("year_month") >= days_before(end_date, days).isoformat()[:7])
    return filter_trailing_window(df, end_date, days)


@dataclass(frozen=True)
class Holdout:
    """Date boundaries of a train/test split. As literals, they let scans skip files and row groups.

    Attributes:
        cutoff: Last day of the training period, inclusive.
        test_end: Last day of the test period, inclusive.
        train_end: Latest purchase date in the training period, from which recency is measured.
    """

    cutoff: date | None
    test_end: date | None
    train_end: date | None

    @classmethod
    def of(
        cls, days: Sequence[date], weeks: int = HOLDOUT_WEEKS, fold: int = 1
    ) -> Holdout:
        """Hold out the last ``weeks`` of trading days; each further fold shifts back ``weeks``."""
        if not days:
            return cls(None, None, None)
        cutoff = days[-1] - timedelta(weeks=weeks * fold)
        train_end = max((day for day in days if day <= cutoff), default=None)
        return cls(cutoff, cutoff + timedelta(weeks=weeks), train_end)

    def in_train(self) -> Column:
        """Return a predicate matching purchases in the training period."""
        return col("t_dat") <= date_literal(self.cutoff)

    def train(self, purchases: DataFrame) -> DataFrame:
        """Return the purchases in the training period."""
        return purchases.filter(self.in_train())

    def test(self, purchases: DataFrame) -> DataFrame:
        """Return the purchases in the test period."""
        purchase_date = col("t_dat")
        return purchases.filter(
            (purchase_date > date_literal(self.cutoff))
            & (purchase_date <= date_literal(self.test_end))
        )

    def recent(self, purchases: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
        """Return the trailing window of training purchases used to compute popularity."""
        return filter_trailing_window(purchases, self.train_end, days)


def get_target_customers(test: DataFrame) -> DataFrame:
    """Return the distinct customers in the test set, on whom models are evaluated."""
    return test.select("customer_id").distinct()


def summarise_split(
    train: DataFrame, test: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return one row each for train and test with its counts and date range, even if empty."""

    def summarise(split_name: str, purchases: DataFrame) -> DataFrame:
        return purchases.agg(
            lit(split_name).alias("side"),
            date_literal(cutoff).alias("cutoff"),
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("article_id").alias("articles"),
            F.min("t_dat").alias("first_date"),
            F.max("t_dat").alias("last_date"),
        )

    return union_all(summarise("train", train), summarise("test", test))
