"""Join every compact window of a corpus to the first window with the same min-hash.

Most windows are unique and there are hundreds per document, so they are shuffled as serialised
arrays rather than as rows, and only the shared ones become rows. Of the windows that share a
min-hash within one input batch, only the first goes to that min-hash's shard, which prevents skew
however common a passage is. The remaining duplicates are sharded by document instead, and look up
their source through a salted join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from retailrec.llm.arrays import iter_text_chunks
from retailrec.llm.parcels import (
    group_by_shard,
    assign_shards,
    deserialise_entries,
    serialise_shards,
)
from retailrec.operators.joins import join_dimension
from retailrec.runtime import stage

# A task holds one shard in memory at a time.
SHARDS_PER_TASK = 16

_TEXT_BATCH_BYTES = 1 << 23

# Entry column indices and bit flags: has duplicates in its batch; some are in another document.
_MIN_HASH, _DOC_ID, _WINDOW, _FLAGS = range(4)
_FOLLOWED, _SHARED = 1, 2

WindowFinder = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def find_shared_windows(
    texts: DataFrame, find_windows: WindowFinder
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id``, ``window``, ``source`` and ``source_window`` for each shared ``min_hash``.

    ``find_windows`` maps a batch of texts to arrays of (min-hash, document ID, window) rows. The
    source is the lowest document ID with that min-hash, so a source's windows reference itself.
    The second DataFrame has the same windows without their sources, which avoids a join.
    """
    sharded = group_by_shard(
        texts,
        partial(_build_shard_payloads, find_windows=find_windows),
        SHARDS_PER_TASK,
    )
    schema = """min_hash long, doc_id long, window long, source long, source_window long,
        followed boolean"""
    windows = stage(sharded.applyInArrow(_find_sources, schema))
    key_columns = ["min_hash", "doc_id", "window"]
    first_windows = windows.filter(isnotnull("source")).drop("followed")
    sources = windows.filter("followed").select("min_hash", "source", "source_window")
    duplicates = join_dimension(
        windows.filter(isnull("source")).select(key_columns), sources, "min_hash"
    )
    return first_windows.unionByName(duplicates), windows.select(key_columns)


def _group_by_min_hash(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return entries sorted by min-hash, group starts, group sizes and a first-occurrence mask."""
    entries = entries.take(np.argsort(entries[:, _MIN_HASH]), axis=0)
    keys = entries[:, _MIN_HASH]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sizes = np.diff(starts, append=len(keys))
    is_first = np.ones(len(keys), bool)
    for column in (_DOC_ID, _WINDOW):
        values = np.where(is_first, entries[:, column], np.iinfo(np.int64).max)
        is_first &= values == np.repeat(np.minimum.reduceat(values, starts), sizes)
    return entries, starts, sizes, is_first


def _build_shard_payloads(
    batches: Iterable[pa.RecordBatch], find_windows: WindowFinder, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches, _TEXT_BATCH_BYTES):
        windows = [
            rows for chunk in iter_text_chunks([batch]) for rows in find_windows(chunk)
        ]
        entries, starts, sizes, is_first = _group_by_min_hash(
            np.pad(np.vstack(windows), [(0, 0), (0, 1)])
        )
        first_entries = entries.compress(is_first, axis=0)
        duplicates = entries.compress(~is_first, axis=0)
        is_shared = (
            np.maximum.reduceat(entries[:, _DOC_ID], starts) > first_entries[:, _DOC_ID]
        )
        first_entries[:, _FLAGS] = _FOLLOWED * (sizes > 1) + _SHARED * is_shared
        yield serialise_shards(first_entries, first_entries[:, _MIN_HASH] % shards)
        yield serialise_shards(
            duplicates, -1 - assign_shards(duplicates[:, _DOC_ID], shards)
        )


def _find_sources(parcels: pa.Table) -> pa.Table:
    """Return a shard's shared windows. ``followed`` marks sources that duplicates must look up."""
    entries = deserialise_entries(parcels, 4)
    if parcels["shard"][0].as_py() < 0:
        columns = [*entries.T[:_FLAGS], *[pa.nulls(len(entries), pa.int64())] * 2]
        is_lookup_source = np.zeros(len(entries), bool)
    else:
        entries, starts, sizes, is_first = _group_by_min_hash(entries)
        flags = np.bitwise_or.reduceat(entries[:, _FLAGS], starts) | _SHARED * (
            sizes > 1
        )
        flags = np.repeat(flags, sizes)
        source_idx = np.repeat(np.flatnonzero(is_first), sizes)
        shared_idx = np.flatnonzero(flags & _SHARED)
        window_cols = entries.take(shared_idx, axis=0).T
        source_cols = entries.take(source_idx[shared_idx], axis=0).T
        is_lookup_source = is_first[shared_idx] & (flags[shared_idx] & _FOLLOWED > 0)
        columns = [*window_cols[:_FLAGS], source_cols[_DOC_ID], source_cols[_WINDOW]]
    names = ["min_hash", "doc_id", "window", "source", "source_window", "followed"]
    return pa.table([*columns, is_lookup_source], names)
