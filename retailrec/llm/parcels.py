"""Shuffle small fixed-width entries of longs as packed binary blocks to avoid per-row overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from retailrec.llm.arrays import mix64, build_binary_array
from retailrec.operators.search.tally import find_run_starts
from retailrec.runtime import get_task_count

_BATCHES_PER_GROUP = 24


def group_by_shard(
    df: DataFrame,
    serialise: Callable[..., Iterator[pa.RecordBatch]],
    shards_per_task: int = 4,
) -> GroupedData:
    """Pack rows into binary blocks with ``serialise`` and group the blocks by shard.

    ``serialise`` receives the record batches and the shard count as ``shards``.

    A task holds one shard at a time, so a higher ``shards_per_task`` uses less memory. However,
    each input chunk emits a block per shard, and very small blocks cost as much as plain rows.
    """
    serialise = partial(
        serialise, shards=shards_per_task * get_task_count(df.sparkSession)
    )
    return df.mapInArrow(serialise, "shard long, entries binary").groupBy("shard")


def by_document(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Serialise rows of longs into binary blocks, hash-partitioned by ``doc_id``."""
    for batch_group in batched(batches, _BATCHES_PER_GROUP):
        rows = pa.concat_batches(batch_group)
        entries = np.column_stack([column.to_numpy() for column in rows.columns])
        yield serialise_shards(
            entries, assign_shards(rows["doc_id"].to_numpy(), shards)
        )


def assign_shards(ids: np.ndarray, shards: int) -> np.ndarray:
    """Hash IDs to shards, so that patterns in the IDs do not cause skew."""
    return mix64(ids.view(np.uint64)).view(np.int64) % shards


def serialise_shards(entries: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with its entries packed into a binary block."""
    sorted_keys = np.sort(shards << 32 | np.arange(len(shards)))
    shards = sorted_keys >> 32
    entries = entries.take(sorted_keys & (2**32 - 1), axis=0)
    starts = find_run_starts(shards)
    blocks = build_binary_array(np.append(starts, len(shards)), entries)
    return pa.record_batch({"shard": shards[starts], "entries": blocks})


def deserialise_entries(blocks: pa.Table, width: int) -> np.ndarray:
    """Unpack binary blocks into an array with ``width`` longs per row."""
    return np.frombuffer(b"".join(blocks["entries"].to_numpy()), np.int64).reshape(
        -1, width
    )
