"""Skew-aware joins between a large fact table and dimension tables of any size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from retailrec.runtime import get_task_count
from retailrec.settings import SEED

SKEW_SAMPLE_FRACTION = 0.01

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8


class KeySkewEstimator:
    """Lazily estimate the number of salt buckets needed for each hot key.

    Sampling is sufficient because the estimate only affects partitioning, never results. If the
    table already has one row per key, pass its row count column as ``counts`` to skip sampling.
    """

    def __init__(self, df: DataFrame, counts: str | None = None) -> None:
        self._table, self._counts = df, counts
        self._salts: dict[str, Column] = {}
        self.slots = SALTS_PER_TASK * get_task_count(df.sparkSession)

    def salts(self, key: str) -> Column:
        """Return the salt count for each row's key: its row share times ``slots``, rounded up.

        Only keys with multiple salts are collected, and there are always fewer than ``slots``.
        """
        if key not in self._salts:
            key_hash = xxhash64(col(key).try_cast(dict(self._table.dtypes)[key]))
            counts = self._count(key).toDF(key, "_rows")
            share = col("_rows") / counts.agg(F.sum("_rows")).scalar()
            salt_counts = counts.select(
                key_hash, ceil(share * self.slots).alias("salts")
            )
            hot_key_hashes = defaultdict(list)
            for hash_value, num_salts in salt_counts.filter(col("salts") > 1).collect():
                hot_key_hashes[num_salts].append(hash_value)
            cases = (
                when(key_hash.isin(hashes), num_salts)
                for num_salts, hashes in hot_key_hashes.items()
            )
            self._salts[key] = coalesce(*cases, lit(1))
        return self._salts[key]

    def _count(self, key: str) -> DataFrame:
        if self._counts:
            return self._table.select(key, self._counts)
        return (
            self._table.select(key)
            .sample(SKEW_SAMPLE_FRACTION, SEED)
            .groupBy(key)
            .count()
        )


def fits_in_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Join facts to a single dimension; see ``join_dimensions``.

    ``counts`` can name a dimension column with the fact count per key to avoid sampling the facts.
    """
    skew_estimator = KeySkewEstimator(dimension, counts) if counts else None
    return join_dimensions(facts, {key: dimension}, how, skew_estimator)


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    census: KeySkewEstimator | None = None,
    *,
    broadcast: bool = True,
) -> DataFrame:
    """Join facts to each dimension on its join key (inner or left), mitigating key skew.

    Dimensions within the broadcast threshold are broadcast to avoid shuffling the facts. For
    larger ones, hot and null keys are salted in proportion to their row share, and only the
    dimension rows for those keys are replicated. Pass a skew estimator for the facts' source table
    as ``census`` to avoid resampling. It is required for streams, which cannot be sampled.
    With ``broadcast=False``, even small dimensions are not collected to the driver.
    """
    census = census or KeySkewEstimator(facts)
    if not broadcast:
        dimensions = {
            key: dimension.hint("merge") for key, dimension in dimensions.items()
        }
    salted_keys = {
        key
        for key, df in dimensions.items()
        if not (broadcast and fits_in_broadcast(df))
    }
    joined = _with_stable_row_id(facts) if salted_keys else facts
    for key, dimension in dimensions.items():
        if key in salted_keys:
            joined = _salted_join(joined, dimension, key, how, census)
        else:
            joined = joined.join(F.broadcast(dimension), key, how)
    return joined.drop("_origin")


def build_surrogate_key(df: DataFrame, key: str) -> Column:
    """Build a surrogate for a long key, guaranteed unique only among the values in ``df``.

    Use an 8-byte hash, falling back to the original key if any two rows share a hash.
    """
    key_hash = when(isnotnull(key), xxhash64(col(key).try_cast(dict(df.dtypes)[key])))
    hash_counts = df.select(key_hash.alias("hashed")).dropna().groupBy("hashed").count()
    return key_hash if hash_counts.filter(col("count") > 1).isEmpty() else col(key)


def join_by_surrogate_key(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``join_dimensions``, but shuffle a surrogate key instead of the long ``key``.

    The last join restores the original key, so every ``key`` value must exist in its dimension.
    """
    other_dims = {name: df for name, df in dimensions.items() if name != key}
    if all(map(fits_in_broadcast, other_dims.values())):
        return join_dimensions(facts, dimensions, how)
    surrogate_key = build_surrogate_key(dimensions[key], key)
    surrogate_dim = {"_short": dimensions[key].withColumn("_short", surrogate_key)}
    rekeyed_facts = facts.withColumn("_short", surrogate_key).drop(key)
    return join_dimensions(rekeyed_facts, other_dims | surrogate_dim, how).drop(
        "_short"
    )


def _with_stable_row_id(facts: DataFrame) -> DataFrame:
    """Add a row ID for salting that can separate duplicate rows and is stable across task retries.

    Prefer the Parquet row index because it preserves predicate pushdown. Otherwise, fall back to
    a hash of the partition ID and the row's values.
    """
    try:
        return facts.withColumn("_origin", facts.metadataColumn("_metadata").row_index)
    except AnalysisException:
        return facts.withColumn("_origin", F.hash(spark_partition_id(), "*"))


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, census: KeySkewEstimator
) -> DataFrame:
    num_salts = census.salts(key)
    fact_salt = pmod(
        F.hash("_origin"), when(isnull(key), census.slots).otherwise(num_salts)
    )
    dim_salts = explode(sequence(lit(0), num_salts - 1))
    salted_dim = dimension.withColumn("_salt", dim_salts)
    return (
        facts.withColumn("_salt", fact_salt)
        .join(salted_dim, [key, "_salt"], how)
        .drop("_salt")
    )


def aggregate_by_key(
    facts: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply aggregations whose grouping columns all include a long key, shuffling once by that key.

    Co-locating each key's rows improves compression in the shuffle and the output. Hot keys are
    aggregated separately without repartitioning, which distributes them across all tasks.
    """
    if fits_in_broadcast(facts):
        return aggregate(facts)
    is_hot_key = KeySkewEstimator(facts).salts(key) > 1
    non_skewed_agg = aggregate(facts.filter(~is_hot_key).repartition(key))
    return non_skewed_agg.union(
        aggregate(facts.filter(is_hot_key))
    ).sortWithinPartitions(key)


def explode_labels(
    frame: DataFrame, output_col: str, labels: Column | Sequence
) -> DataFrame:
    """Replicate each row once per label, given a small list or array column of labels."""
    labels = labels if isinstance(labels, Column) else lit(list(labels))
    return frame.select(explode(labels).alias(output_col), "*")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
