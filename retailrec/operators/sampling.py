"""Exact-size sampling determined by the data and seed, independent of row order or partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    month,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from retailrec.functions.dates import year_month
from retailrec.operators.ranking import row_number_in_group, rank_all
from retailrec.runtime import stage
from retailrec.settings import COHORT_FRACTION, SEED

MONTHLY_CAP = 10_000
BALANCED_SIZE = 15_000
PLOT_SAMPLE_SIZE = 5_000
MAX_BROADCAST_SAMPLE_ROWS = 2_000_000


def sample_customers(
    customers: DataFrame, fraction: float = COHORT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of customers by lowest hash, rounding the count half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    if fraction == 1:
        return customers
    size = round(Fraction(str(fraction)) * customers.count())
    ranked = rank_all(
        customers, [], [xxhash64(lit(seed), "customer_id"), "customer_id"]
    )
    return ranked.filter(col("rank") <= size).drop("rank")


def sample_rows(
    df: DataFrame, size: int = PLOT_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows, or all if there are fewer, adding ``draw_no`` and ``population``."""
    staged = stage(df)
    return _sample_by_row_hash(
        staged, [], _build_sampling_limits(staged.count(), size), size, size, seed
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, cap: int = MONTHLY_CAP, seed: int = SEED
) -> DataFrame:
    """Sample up to ``cap`` rows from each of a small number of strata, such as months.

    Adds ``draw_no`` and the stratum's ``population``. Rows with a null stratum are dropped.
    """
    return _sample_strata(
        df, stratum_col, _count_rows_by_stratum(df, stratum_col), cap, seed
    )


def balanced_sample(
    df: DataFrame, stratum_col: str, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample equally from a small number of strata, adding ``draw_no`` and ``population``.

    The default size is capped at the smallest stratum's row count. An explicit ``size`` above that
    count raises ``ValueError``.
    """
    populations = _count_rows_by_stratum(df, stratum_col)
    if size is None:
        size = min([BALANCED_SIZE, *populations.values()])
    undersized = sorted(
        label for label, population in populations.items() if population < size
    )
    if undersized:
        raise ValueError(
            f"Cannot draw {size} rows: {stratum_col} {undersized} holds fewer"
        )
    return _sample_strata(df, stratum_col, populations, size, seed)


def per_calendar_month(
    purchases: DataFrame, cap: int = MONTHLY_CAP, seed: int = SEED
) -> DataFrame:
    """Sample up to ``cap`` purchases per ``year_month``, adding ``draw_no`` and ``month_rows``."""
    with_month = purchases.withColumn("year_month", year_month("t_dat"))
    return _format_monthly_sample(
        stratified_sample(with_month, "year_month", cap, seed), "year_month"
    )


def per_month_of_year(
    purchases: DataFrame, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample purchases equally from each ``month_no``, adding ``draw_no`` and ``month_rows``."""
    with_month = purchases.withColumn("month_no", month("t_dat"))
    return _format_monthly_sample(
        balanced_sample(with_month, "month_no", size, seed), "month_no"
    )


def _format_monthly_sample(sampled: DataFrame, month_col: str) -> DataFrame:
    other_cols = sampled.drop(month_col, "draw_no", "population").columns
    return sampled.select(
        month_col, "draw_no", col("population").alias("month_rows"), *other_cols
    )


def _count_rows_by_stratum(df: DataFrame, stratum_col: str) -> dict:
    return dict(df.dropna(subset=[stratum_col]).groupBy(stratum_col).count().collect())


def _sample_strata(
    df: DataFrame, stratum_col: str, populations: dict, size: int, seed: int
) -> DataFrame:
    cases = [
        when(col(stratum_col) == label, _build_sampling_limits(n, size))
        for label, n in populations.items()
    ]
    limits = coalesce(*cases, _build_sampling_limits(0, size))
    valid_df = df.dropna(subset=[stratum_col])
    return _sample_by_row_hash(
        valid_df, [stratum_col], limits, size, size * len(populations), seed
    )


def _build_sampling_limits(population: int, size: int) -> Column:
    cutoff = lit(_compute_arrival_cutoff(population, size)).alias("deadline")
    return struct(lit(population).cast("long").alias("population"), cutoff)


def _sample_by_row_hash(
    df: DataFrame,
    stratum_cols: list[str],
    limits: Column,
    size: int,
    total_size: int,
    seed: int,
) -> DataFrame:
    """Sample row hashes first so that only the selected rows are shuffled in full."""
    columns = df.columns
    row_hash = xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
    hashed = df.withColumn("identity", row_hash)
    hash_counts = hashed.groupBy(*stratum_cols, "identity").agg(
        count("*").alias("copies")
    )
    hash_counts = hash_counts.withColumn("limits", limits).select(
        *hash_counts.columns, "limits.*"
    )
    sampled = stage(_sample_by_arrival_time(hash_counts, stratum_cols, size))
    sampled_hashes = sampled.select("identity")
    if total_size <= MAX_BROADCAST_SAMPLE_ROWS:
        sampled_hashes = broadcast(sampled_hashes)
    matched_rows = hashed.join(sampled_hashes, "identity", "left_semi").dropDuplicates(
        ["identity"]
    )
    return sampled.join(matched_rows, "identity").select(
        "draw_no", "population", *columns
    )


def _sample_by_arrival_time(
    hash_counts: DataFrame, stratum_cols: list[str], size: int
) -> DataFrame:
    """Assign each row a random exponential arrival time and keep the ``size`` earliest per stratum.

    Duplicate rows are counted rather than numbered. Of ``c`` copies, the first arrives at rate
    ``c``, the next at rate ``c - 1`` and so on, so at most ``size`` copies need to be generated.
    Arrivals after the cutoff are filtered out, leaving little more than the sample to sort.
    """
    candidates = hash_counts.filter(_interarrival_time(lit(0)) <= col("deadline"))
    max_copy_index = least("copies", lit(max(size, 1))) - 1
    copy_window = Window.partitionBy(*stratum_cols, "identity").orderBy("copy")
    exploded = candidates.withColumn("copy", explode(sequence(lit(0), max_copy_index)))
    exploded = exploded.withColumn(
        "arrival", F.sum(_interarrival_time(col("copy"))).over(copy_window)
    )

    eligible = exploded.filter(col("arrival") <= col("deadline"))
    ranked = eligible.withColumn(
        "draw_no", row_number_in_group(stratum_cols, ["arrival", "identity", "copy"])
    )
    return ranked.filter(col("draw_no") <= size).select(
        "draw_no", "population", "identity"
    )


def _interarrival_time(copy_index: Column) -> Column:
    """Return the exponential interarrival time between a row's previous copy and this one."""
    random_bits = shiftrightunsigned(xxhash64("identity", copy_index.cast("long")), 12)
    return -log((random_bits + 0.5) / 2.0**52) / (col("copies") - copy_index)


def _compute_arrival_cutoff(population: int, size: int) -> float:
    """Return a time by which ``size`` rows have arrived, with failure probability below 1e-21."""
    fraction = (size + 10 * math.sqrt(size) + 100) / max(population, 1)
    return -math.log1p(-fraction) if fraction < 1 else math.inf
