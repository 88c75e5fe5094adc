"""Exact statistics of numeric columns: moments, quartiles, histograms, densities, correlation.

Most are computed from counts of distinct values, so the table is scanned once and a very common
value takes only one row. Spark's exact ``percentile`` would hold all distinct values in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    covar_pop,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from retailrec.functions.numbers import nan_to_null
from retailrec.operators.ranking import with_running_total
from retailrec.runtime import materialize, create_local_dataframe, get_task_count

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-12
HISTOGRAM_BINS = 30
CURVE_POINTS = 200
MIN_DENSITY = 1e-12

# Beyond this many bandwidths, the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


@dataclass(frozen=True)
class ValueCounts:
    """Frequency table with the count (``weight``) of each ``value`` in a few named ``series``.

    The series are columns or labels that the caller lists, so a table with one row per series is
    always safe to broadcast. Nulls and NaN are excluded.
    """

    counts: DataFrame

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> ValueCounts:
        """Build value counts with one series per column."""
        numeric_df = df.select(*(col(name).cast("double") for name in columns))
        return cls._count(numeric_df.unpivot([], list(columns), "series", "value"))

    @classmethod
    def of_groups(
        cls, df: DataFrame, value_col: str, group_col: str, labels: Sequence[str]
    ) -> ValueCounts:
        """Build value counts of ``value_col`` with one series per given ``group_col`` label."""
        values = df.select(
            col(group_col).alias("series"), col(value_col).cast("double")
        )
        return cls._count(
            values.toDF("series", "value").filter(col("series").isin(*labels))
        )

    @classmethod
    def _count(cls, values: DataFrame) -> ValueCounts:
        counts = (
            values.dropna().groupBy("series", "value").agg(count("*").alias("weight"))
        )
        return cls(materialize(counts))

    def extents(self) -> DataFrame:
        """Return ``n``, ``mean``, ``min_value`` and ``max_value`` for each non-empty series."""
        return self.counts.groupBy("series").agg(
            F.sum("weight").alias("n"),
            (F.sum(col("weight") * col("value")) / F.sum("weight")).alias("mean"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )

    def moments(self) -> DataFrame:
        """Return ``extents`` plus the sample standard deviation ``std`` (null if ``n`` is 1)."""
        extents = self.extents()
        sum_of_squares = F.sum(col("weight") * F.pow(col("value") - col("mean"), 2))
        per_series = self.counts.join(broadcast(extents), "series").groupBy(
            extents.columns
        )
        return per_series.agg(
            sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("std")
        )

    def quantiles(self, levels: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return a column per quantile ``p``, interpolated at sorted index ``p * (n - 1)``."""
        sizes = self.extents().select("series", "n")
        cumulative = with_running_total(self.counts, ["series"], ["value"], "weight")
        end = col("running_total")

        def value_at(index: Column) -> Column:
            return F.max(
                when((end - col("weight") <= index) & (index < end), col("value"))
            )

        def quantile(level: float) -> Column:
            index = (col("n") - 1) * level
            lower = value_at(floor(index))
            upper = value_at(ceil(index))
            return lower + (upper - lower) * (index - floor(index))

        per_series = cumulative.join(broadcast(sizes), "series").groupBy("series", "n")
        return per_series.agg(
            *(quantile(level).alias(name) for name, level in levels.items())
        )

    def summary(self) -> DataFrame:
        """Return count, mean, standard deviation, range and quartiles per non-empty series."""
        stats = self.moments().join(broadcast(self.quantiles().drop("n")), "series")
        return stats.select(
            "series", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
        )

    def box_stats(self) -> DataFrame:
        """Return quartiles, whiskers (the extremes within the Tukey fences) and outlier counts."""
        quartiles = self.quantiles()
        fence_offset = (
            col("q3") - col("q1")
        ) * WHISKER_IQR_MULTIPLIER + FENCE_TOLERANCE
        value = col("value")
        within_fences = value.between(
            col("q1") - fence_offset, col("q3") + fence_offset
        )
        return (
            self.counts.join(broadcast(quartiles), "series")
            .groupBy(quartiles.columns)
            .agg(
                F.min(when(within_fences, value)).alias("whisker_low"),
                F.max(when(within_fences, value)).alias("whisker_high"),
                F.sum(when(within_fences, 0).otherwise(col("weight"))).alias(
                    "outliers"
                ),
            )
        )

    def density(self, margin: float = 0.0, num_points: int = CURVE_POINTS) -> DataFrame:
        """Compute a Gaussian kernel density estimate (Scott's rule) per non-constant series.

        The evenly spaced grid extends ``margin`` bandwidths beyond the minimum and maximum.
        """
        bandwidth = col("std") * F.pow("n", -0.2)
        value_range = col("max_value") - col("min_value")
        grids = self.moments().filter(value_range > 0)
        grids = grids.select(
            "series",
            "n",
            "min_value",
            bandwidth.alias("bandwidth"),
            (col("min_value") - margin * bandwidth).alias("start"),
            ((value_range + 2 * margin * bandwidth) / (num_points - 1)).alias("step"),
        )
        value, start, step, bw = (
            col(c) for c in ("value", "start", "step", "bandwidth")
        )
        # Explode the minimum over the whole grid so that points in a wide gap still get a row.
        radius = when(value == col("min_value"), num_points).otherwise(
            KERNEL_CUTOFF * bw / step
        )
        first_point = greatest(floor((value - start) / step - radius), lit(0))
        last_point = least(ceil((value - start) / step + radius), lit(num_points - 1))
        repartitioned = self.counts.repartition(
            get_task_count(self.counts.sparkSession), "value"
        )
        grid_values = repartitioned.join(broadcast(grids), "series")
        grid_values = grid_values.withColumn(
            "point", explode(sequence(first_point, last_point))
        )

        x = start + col("point") * step
        distance = (x - value) / bw
        kernel = exp(-0.5 * distance * distance) / (bw * math.sqrt(2 * math.pi))
        density = F.sum(kernel * col("weight") / col("n"))
        return grid_values.groupBy(
            "series", (col("point") + 1).cast("int").alias("point_no")
        ).agg(
            F.max(x).alias("x"),
            when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )


def fill_missing_series(stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return a row per named series; missing series get zero counts and null statistics."""
    schema = stats.select("series").schema
    series = create_local_dataframe(
        stats.sparkSession, [[name] for name in names], schema
    )
    count_cols = [name for name, dtype in stats.dtypes if dtype == "bigint"]
    return series.join(broadcast(stats), "series", "left").fillna(0, count_cols)


def compute_histogram(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count the values in equal-width bins over the column's range, including empty bins.

    The last bin includes the maximum. A column with no values produces no bins.
    """
    spark = df.sparkSession
    values = df.select(col(column).cast("double").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    num_bins = 0 if low is None else bins
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_index = least(floor((col("value") - low) * bins / (high - low)), lit(bins - 1))
    binned = values.select(bin_index.alias("id"), lit(1).alias("count"))
    binned = binned.unionByName(
        spark.range(num_bins, numPartitions=1).withColumn("count", lit(0))
    )
    counts = binned.groupBy("id").agg(F.sum("count").alias("count"))
    return counts.select(
        (col("id") + 1).cast("int").alias("bin_no"),
        (low + col("id") * (high - low) / bins).alias("bin_start"),
        (low + (col("id") + 1) * (high - low) / bins).alias("bin_end"),
        "count",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns in a single aggregation.

    Each pair uses the rows where both values are present. A constant column yields null.
    """
    numeric_df = df.select(
        *(nan_to_null(col(c).cast("double")).alias(c) for c in columns)
    )
    cells = []
    for a, b in combinations_with_replacement(columns, 2):
        correlation = _pearson(a, b).alias("correlation")
        for row, column in sorted({(a, b), (b, a)}):
            names = lit(row).alias("variable_a"), lit(column).alias("variable_b")
            cells.append(struct(*names, correlation))
    return numeric_df.agg(array(*cells).alias("cells")).select(inline("cells"))


def _pearson(a: str, b: str) -> Column:
    """Compute Pearson's r, avoiding the division by zero in ``F.corr`` on a constant column."""
    x = when(isnotnull(b), col(a))
    y = when(isnotnull(a), col(b))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    if a == b:
        return when(both_vary, 1.0)
    return when(both_vary, try_divide(covar_pop(a, b), stddev_pop(x) * stddev_pop(y)))
