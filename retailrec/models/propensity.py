"""Predict next-week purchase propensity from recency, frequency and spend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    log,
    log1p,
    when,
)

from retailrec.functions.dates import date_literal
from retailrec.models import logistic
from retailrec.operators.splitting import days_before

HORIZON_DAYS = 7
TRAINING_WEEKS = 4
VISIT_WINDOW_DAYS = (28, 91, 365)


def aggregate_visits(purchases: DataFrame) -> DataFrame:
    """Aggregate units and spend per customer and day, which is the model's only input."""
    return purchases.groupBy("customer_id", "t_dat").agg(
        count("*").alias("units"), F.sum("price").alias("spend")
    )


def build_snapshots(
    history: DataFrame, cutoff_dates: Sequence[date | None]
) -> DataFrame:
    """Build point-in-time features and a next-week ``returned`` label per buyer and cutoff date."""
    exploded = history.withColumn(
        "as_of", explode(array(*map(date_literal, cutoff_dates)))
    )
    exploded = exploded.withColumn("ago", datediff("as_of", "t_dat"))
    days_ago = col("ago")

    def mask_future(column: str) -> Column:
        return when(days_ago >= 0, col(column))

    within_horizon = exploded.filter(days_ago >= -HORIZON_DAYS)
    snapshots = within_horizon.groupBy("as_of", "customer_id").agg(
        F.min(mask_future("ago")).alias("recency"),
        F.max(mask_future("ago")).alias("tenure"),
        count(mask_future("ago")).alias("visits"),
        F.sum(mask_future("units")).alias("units"),
        F.sum(mask_future("spend")).alias("spend"),
        *(
            count_if(days_ago.between(0, days - 1)).alias(f"visits_{days}")
            for days in VISIT_WINDOW_DAYS
        ),
        bool_or(days_ago < 0).alias("returned"),
    )
    return snapshots.filter(col("visits") > 0)


def train(
    history: DataFrame, as_of: date | None, path: str, num_weeks: int = TRAINING_WEEKS
) -> None:
    """Train on the last ``num_weeks`` of ``aggregate_visits`` output up to ``as_of``.

    Each week's features are computed as of the day before it starts.
    """
    cutoff_dates = [
        days_before(as_of, HORIZON_DAYS * week) for week in range(1, num_weeks + 1)
    ]
    logistic.train(
        build_snapshots(history, cutoff_dates), _feature_columns(), "returned", path
    )


def score(history: DataFrame, as_of: date | None, path: str) -> DataFrame:
    """Predict each buyer's purchase ``probability`` for the week after ``as_of``."""
    probability = logistic.predict_probability(_feature_columns(), path)
    return build_snapshots(history, [as_of]).select(
        "customer_id", probability.alias("probability")
    )


def _feature_columns() -> list[Column]:
    count_columns = (
        "recency",
        "tenure",
        "visits",
        "units",
        *(f"visits_{days}" for days in VISIT_WINDOW_DAYS),
    )
    return [*map(log1p, count_columns), log(col("spend") / col("units"))]
