"""Ranks and running totals that avoid processing an entire group in a single task.

Every ``order_by`` must end with a tie-breaker that is unique within the group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from retailrec.operators.joins import join_dimension
from retailrec.runtime import materialize, create_local_dataframe, stage

Order = Sequence[Column | str]


def row_number_in_group(group_by: Sequence[str], order_by: Order) -> Column:
    """Return the 1-based row number within each group; intended for groups known to be small."""
    return (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .cast("long")
    )


def top_k(df: DataFrame, group_by: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ungrouped, with their ``rank``.

    For ``k`` up to 1000, Spark limits each partition to ``k`` rows per group before the shuffle,
    so group size does not matter.
    """
    if not group_by:
        return (
            df.orderBy(*order_by)
            .limit(k)
            .withColumn("rank", row_number_in_group([], order_by))
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("rank", row_number).filter(col("rank") <= k)
    return top_rows.withColumn("rank", col("rank").cast("long"))


def top_k_distinct(
    df: DataFrame, group_by: Sequence[str], distinct_col: str, order_by: Order, k: int
) -> DataFrame:
    """Keep the first row per ``distinct_col`` value in each group, then return its top ``k`` rows.

    ``order_by`` must not reference a ``rank`` column, because deduplication overwrites it.
    """
    return top_k(
        top_k(df, [*group_by, distinct_col], order_by, 1), group_by, order_by, k
    )


def rank_all(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Add a ``rank`` to every row, either globally or within each of a few large groups.

    Rows are range-partitioned and numbered per partition. Rows with a null group key are dropped.
    """
    return _with_rank(
        _range_partition_and_sort(df, group_by, order_by), group_by
    ).select(*df.columns, "rank")


def rank_in_many_groups(df: DataFrame, group_col: str, order_by: Order) -> DataFrame:
    """Rank rows like ``rank_all``, but for any number of groups of any size."""
    ranked = rank_all(df, [], [group_col, *order_by])
    group_stats = ranked.groupBy(group_col).agg(
        F.min("rank").alias("_first"), count("*").alias("_size")
    )
    joined = join_dimension(ranked, stage(group_stats), group_col, counts="_size")
    return joined.select(*df.columns, (col("rank") - col("_first") + 1).alias("rank"))


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Order, weight_col: str
) -> DataFrame:
    """Add ``running_total``: the cumulative sum of an integer column within a few large groups."""
    with_totals = _with_running_total(
        _range_partition_and_sort(df, group_by, order_by), group_by, weight_col
    )
    return with_totals.select(*df.columns, "running_total")


def rank_with_running_total(
    df: DataFrame, order_by: Order, weight_col: str
) -> DataFrame:
    """Add a global ``rank`` and ``running_total`` using a single sort."""
    ranked = _with_rank(_range_partition_and_sort(df, [], order_by), [])
    return _with_running_total(ranked, [], weight_col).select(
        *df.columns, "rank", "running_total"
    )


def with_sequential_id(
    df: DataFrame, order_by: Order, id_col: str = "serial"
) -> DataFrame:
    """Add a 1-based sequential ID in sort order, for use as a compact surrogate key.

    The result is staged so that losing an executor cannot change the assigned IDs.
    """
    return stage(rank_all(df, [], order_by).withColumnRenamed("rank", id_col), "zstd")


def _range_partition_and_sort(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Sort into range partitions; ``serial`` is consecutive within each partition (``slice``)."""
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    return materialize(
        df.dropna(subset=list(group_by))
        .orderBy(*group_by, *order_by)
        .withColumns(id_cols)
    )


def _with_rank(sorted_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    partition_stats = sorted_df.groupBy("slice", *group_by).agg(
        count("*").alias("size"), F.min("serial").alias("offset")
    )
    with_offsets = sorted_df.join(
        _compute_partition_offsets(partition_stats), ["slice", *group_by]
    )
    return with_offsets.withColumn("rank", col("serial") + col("offset") + 1).drop(
        "offset"
    )


def _with_running_total(
    sorted_df: DataFrame, group_by: Sequence[str], weight_col: str
) -> DataFrame:
    partition_stats = sorted_df.groupBy("slice", *group_by).agg(
        F.sum(weight_col).alias("size"), lit(0).cast("long").alias("offset")
    )
    partition_window = Window.partitionBy("slice", *group_by).orderBy("serial")
    running_total = col("offset") + F.sum(weight_col).over(partition_window)
    with_offsets = sorted_df.join(
        _compute_partition_offsets(partition_stats), ["slice", *group_by]
    )
    return with_offsets.withColumn("running_total", running_total).drop("offset")


def _compute_partition_offsets(partition_stats: DataFrame) -> DataFrame:
    """Compute each offset as the group's total in preceding partitions minus the local start value.

    The collect is safe: range partitioning yields fewer rows than partitions plus groups.
    """
    group_totals: Counter = Counter()
    offsets = []
    for partition_id, *group_key, size, start in sorted(
        partition_stats.collect(), key=lambda row: row["slice"]
    ):
        offsets.append(
            (partition_id, *group_key, group_totals[tuple(group_key)] - start)
        )
        group_totals[tuple(group_key)] += size
    return broadcast(
        create_local_dataframe(
            partition_stats.sparkSession, offsets, partition_stats.drop("size").schema
        )
    )
