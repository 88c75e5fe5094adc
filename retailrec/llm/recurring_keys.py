"""Find document positions whose hashed keys also occur in another document.

A document can have one key per word, and most keys are unique. Keys are therefore shuffled as
serialised arrays, and only recurring keys are expanded into rows. Within each input chunk, only
the earliest document with a key is sent to that key's shard, which prevents skew from hot keys.
The remaining entries are known duplicates and are partitioned by document ID.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailrec.llm.arrays import (
    chunk_slices,
    fields,
    concat_ranges,
    unpack_binary_array,
    unpack_list_array,
)
from retailrec.llm.parcels import (
    group_by_shard,
    assign_shards,
    deserialise_entries,
    serialise_shards,
)
from retailrec.operators.search.tally import find_run_starts

_KEY_CHUNK_BYTES = 1 << 22

# Leading columns of an entry. _MARK stores 2 * position, plus 1 if a later document has the key.
_DOC_ID, _MARK, _KEY = range(3)


def find_recurring_keys(keys_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``doc_id``, ``place``, ``key`` and ``seen`` for keys found in two or more documents.

    ``keys_df`` has ``doc_id``, ``places`` (position ranges from ``start`` to ``end``) and ``keys``
    (one packed long per position). Each key is followed by one long per name in ``extra_columns``,
    which is passed through to the output. ``seen`` is true if a lower document ID has the key.
    """
    columns = ["key", *extra_columns]
    grouped = group_by_shard(
        keys_df, partial(_build_shard_payloads, width=len(columns))
    )
    long_fields = ", ".join(f"{name} long" for name in ["doc_id", "place", *columns])
    return grouped.applyInArrow(
        lambda payloads: _find_recurring_in_shard(payloads, columns),
        f"{long_fields}, seen boolean",
    )


def _flag_duplicate_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose key occurs in an earlier document, and in a later one."""
    order = np.argsort(entries[:, _KEY])
    doc_ids = entries[:, _DOC_ID][order]
    starts = find_run_starts(entries[:, _KEY][order])
    sizes = np.diff(starts, append=len(order))
    has_earlier, has_later = np.empty((2, len(order)), bool)
    has_earlier[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, starts), sizes
    )
    has_later[order] = doc_ids < np.repeat(np.maximum.reduceat(doc_ids, starts), sizes)
    return has_earlier, has_later


def _build_shard_payloads(
    batches: Iterable[pa.RecordBatch], width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["keys"], _KEY_CHUNK_BYTES):
            entries = _build_entries(batch[row_slice], width)
            if not len(entries):
                continue
            has_earlier, has_later = _flag_duplicate_keys(entries)
            entries[:, _MARK] += has_later
            earliest = entries.compress(~has_earlier, axis=0)
            duplicates = entries.compress(has_earlier, axis=0)
            yield serialise_shards(earliest, earliest[:, _KEY] % shards)
            yield serialise_shards(
                duplicates, -1 - assign_shards(duplicates[:, _DOC_ID], shards)
            )


def _build_entries(chunk: pa.RecordBatch, width: int) -> np.ndarray:
    doc_offsets, ranges = unpack_list_array(chunk["places"])
    starts, ends = fields(ranges, "start", "end")
    doc_ids = np.repeat(
        np.repeat(chunk["doc_id"].to_numpy(), np.diff(doc_offsets)), ends - starts
    )
    keys = unpack_binary_array(chunk["keys"])[1].view(np.int64).reshape(-1, width)
    return np.column_stack([doc_ids, 2 * concat_ranges(starts, ends - starts), keys])


def _find_recurring_in_shard(payloads: pa.Table, columns: list[str]) -> pa.Table:
    entries = deserialise_entries(payloads, _KEY + len(columns))
    has_earlier = np.ones(len(entries), bool)
    if payloads["shard"][0].as_py() >= 0:
        has_earlier, has_later = _flag_duplicate_keys(entries)
        is_recurring = has_earlier | has_later | (entries[:, _MARK] & 1 == 1)
        entries = entries.compress(is_recurring, axis=0)
        has_earlier = has_earlier[is_recurring]
    doc_ids, packed_positions, *keys = np.ascontiguousarray(entries.T)
    return pa.table(
        [doc_ids, packed_positions >> 1, *keys, has_earlier],
        ["doc_id", "place", *columns, "seen"],
    )
