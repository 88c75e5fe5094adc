"""Distribute posting lists as binary payloads, with one copy per *block* of queries.

Item entries are joined with the blocks' requests in *shards* partitioned by key and page, and each
shard sends one payload to each requesting block. The task that processes a block stores each list
in a columnar, varint-encoded layout and decodes it for the requesting queries in bounded batches.

Like ``tally``, this module is pickled by value for the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from retailrec.operators.search.parcels import (
    build_payload_batch,
    coalesce_batches,
    serialise_by_task,
    build_list_array,
    sizes_to_offsets,
    encode_scales,
    decode_scales,
    deserialise_payload,
)
from retailrec.operators.search.tally import NO_KEY, MatchScorer, find_run_starts

# Sentinel page number for a query's own hot-key cell, which requests no posting list.
OWN_CELL = 2**31 - 1

_LIST_COLUMNS = ["key", "page", "items", "profiles"]
_CELL_COLUMNS = ["key", "page", "id", "value", "scale"]
_REQUEST_COLUMNS = ["key", "page", "block"]
_PROFILE_TYPE = pa.list_(pa.struct({"key": pa.int64(), "value": pa.int64()}))
_ROUND_BYTES = 2**21
_VARINT_LIMITS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


@dataclass(frozen=True)
class BlockMapper:
    """The ``mapInArrow`` functions around the two shuffles, for items with the given ``fields``."""

    rules: MatchScorer
    fields: tuple[str, ...]

    def deal_entries(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Serialise ``key``, ``page`` and the item fields into payloads by shard (``task``)."""
        return serialise_by_task(batches, "entries", "id")

    def deal_asks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate and serialise (``key``, ``page``, ``block``) requests by shard (``task``)."""
        for requests in coalesce_batches(batches):
            distinct = (
                pa.table(requests)
                .group_by(requests.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from serialise_by_task(distinct.to_batches(), "asks", "key")

    def deal_cells(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialise query cells into payloads by block (``task``)."""
        return serialise_by_task(batches, "cells", "id")

    def send_lists(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join a shard's unordered entries and requests into one payload per requesting block."""
        columns = {"entries": ["key", "page", *self.fields], "asks": _REQUEST_COLUMNS}
        by_kind = {kind: [] for kind in columns}
        for kind, payload in _iter_payloads(batches):
            by_kind[kind].append(
                deserialise_payload(payload, _build_row_type(*columns[kind]))
            )
        if not all(by_kind.values()):
            return
        postings = _listed(pa.concat_batches(by_kind.pop("entries")))
        requests = pa.concat_batches(by_kind.pop("asks"))
        rows = _find_list_rows(requests, postings)
        request_codes = np.unique(
            (requests["block"].to_numpy() * len(postings) + rows)[rows >= 0]
        )
        blocks, rows = np.divmod(request_codes, len(postings))
        for start, end in pairwise([*find_run_starts(blocks).tolist(), len(blocks)]):
            yield build_payload_batch(
                "lists", {int(blocks[start]): postings.take(rows[start:end])}
            )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a block's matches with their ``rank``. Payloads may arrive in any order."""
        for matches in self.rules(self._messages(batches)):
            query_ids = matches["query"].to_numpy()
            order = np.lexsort([-matches["billionths"].to_numpy(), query_ids])
            starts = find_run_starts(query_ids)
            group_starts = np.repeat(starts, np.diff(starts, append=len(query_ids)))
            ranks = pa.array(np.arange(len(query_ids)) - group_starts + 1)
            yield matches.take(order).append_column("rank", ranks)

    def _messages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, postings = self._sorted_out(batches)
        if cells is None:
            return
        rows = _find_list_rows(cells, postings)
        list_bytes = sum(
            np.diff(_get_binary_buffers(postings[name])[0])
            for name in ("items", "profiles")
        )
        byte_offsets = sizes_to_offsets(np.where(rows < 0, 0, list_bytes[rows]) + 8)
        starts = find_run_starts(cells["id"].to_numpy())
        bounds = [
            *starts[find_run_starts(byte_offsets[starts] // _ROUND_BYTES)].tolist(),
            len(cells),
        ]
        for start, end in pairwise(bounds):
            chunk = cells[start:end]
            list_rows, inverse = np.unique(rows[start:end], return_inverse=True)
            is_own_cell = chunk["page"].to_numpy() == OWN_CELL
            columns = {name: chunk[name] for name in ("id", "value", "scale")}
            columns["part"] = np.zeros(len(chunk), np.int8)
            columns["crowded_key"] = np.where(
                is_own_cell, chunk["key"].to_numpy(), NO_KEY
            )
            for name, column in self._decoded(
                postings.take(pa.array(list_rows, mask=list_rows < 0))
            ):
                columns[name] = column.take(inverse)
            yield pa.record_batch(columns)

    def _sorted_out(
        self, batches: Iterable[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, pa.RecordBatch] | tuple[None, None]:
        """Return cells sorted by query and posting lists, or ``(None, None)`` without any lists."""
        entries = pa.field("entries", pa.list_(_build_row_type(*self.fields)))
        cells = []
        postings = []
        list_type = pa.struct([*_build_row_type("key", "page"), entries])
        for kind, payload in _iter_payloads(batches):
            if kind == "cells":
                cells.append(
                    deserialise_payload(payload, _build_row_type(*_CELL_COLUMNS))
                )
            else:
                postings.append(self._encoded(deserialise_payload(payload, list_type)))
        if not postings:
            return None, None
        cells = pa.concat_batches(cells)
        postings = pa.concat_batches(postings)
        return cells.take(np.argsort(cells["id"].to_numpy())), postings

    def _encoded(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        entries = batch["entries"].flatten()
        sizes = batch["entries"].value_lengths().to_numpy()
        offsets = sizes_to_offsets(sizes)
        profiles = pa.repeat(pa.scalar(b"", pa.large_binary()), len(batch))
        values = np.empty(len(self.fields) * len(entries), np.int64)
        for name, indices in zip(self.fields, self._places(offsets), strict=True):
            column = entries.field(name)
            if name == "profile":
                encoded = column.value_lengths().to_numpy()
                pairs = np.column_stack(column.flatten().flatten())
                profiles = _encode_varints(
                    pairs.ravel(), 2 * sizes_to_offsets(encoded)[offsets]
                )
            elif name == "id":
                encoded = np.diff(column.to_numpy(), prepend=0)
                encoded[offsets[:-1]] = column.to_numpy()[offsets[:-1]]
            else:
                encoded = (
                    encode_scales(column.to_numpy())
                    if name == "scale"
                    else column.to_numpy()
                )
            values[indices] = encoded
        items = _encode_varints(values, len(self.fields) * offsets)
        return pa.record_batch(
            [batch["key"], batch["page"], items, profiles], _LIST_COLUMNS
        )

    def _decoded(self, postings: pa.RecordBatch) -> Iterator[tuple[str, pa.ListArray]]:
        values, value_offsets = _decode_varints(postings["items"])
        offsets = value_offsets // len(self.fields)
        for name, indices in zip(self.fields, self._places(offsets), strict=True):
            column = values[indices]
            if name == "profile":
                pairs, _ = _decode_varints(postings["profiles"])
                cells = pa.StructArray.from_arrays(
                    [pairs[::2], pairs[1::2]], ["key", "value"]
                )
                column = build_list_array(sizes_to_offsets(column), cells)
            elif name == "id":
                prefix_sums = sizes_to_offsets(column)
                column = prefix_sums[1:] - np.repeat(
                    prefix_sums[offsets[:-1]], np.diff(offsets)
                )
            elif name == "scale":
                column = decode_scales(column)
            yield f"{name}s", build_list_array(offsets, column)

    def _places(self, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Return each field's indices in the flat value array, given the posting list offsets."""
        sizes = np.diff(offsets)
        num_fields = len(self.fields)
        base_indices = np.arange(offsets[-1]) + np.repeat(
            (num_fields - 1) * offsets[:-1], sizes
        )
        strides = np.repeat(sizes, sizes)
        return (base_indices + field * strides for field in range(num_fields))


def _build_row_type(*names: str) -> pa.StructType:
    type_overrides = {"scale": pa.float64(), "profile": _PROFILE_TYPE}
    return pa.struct({name: type_overrides.get(name, pa.int64()) for name in names})


def _iter_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for kind, payload in zip(batch["kind"], batch["parcel"], strict=True):
            yield kind.as_py(), payload.as_py()


def _listed(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Group ``entries`` into one posting list per ``key`` and ``page``, sorted by ID."""
    entries = entries.take(
        np.lexsort([entries[name].to_numpy() for name in ("id", "page", "key")])
    )
    starts = find_run_starts(entries["key"].to_numpy(), entries["page"].to_numpy())
    items = entries.drop_columns(["key", "page"]).to_struct_array()
    list_keys = entries.select(["key", "page"]).take(starts)
    return list_keys.append_column(
        "entries", build_list_array(np.append(starts, len(entries)), items)
    )


def _find_list_rows(cells: pa.RecordBatch, postings: pa.RecordBatch) -> np.ndarray:
    """Return the row index of the posting list for each cell's key and page, or -1 if absent."""
    keys = postings["key"].to_numpy()
    pages = postings["page"].to_numpy()
    cell_keys = cells["key"].to_numpy()
    cell_pages = cells["page"].to_numpy()
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    list_codes = (key_indices << 32) + pages
    cell_codes = (np.searchsorted(unique_keys, cell_keys) << 32) + cell_pages
    order = np.argsort(list_codes)
    rows = order[np.searchsorted(list_codes[order[:-1]], cell_codes)]
    return np.where((keys[rows] == cell_keys) & (pages[rows] == cell_pages), rows, -1)


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice as one binary value. Each byte has 7 data bits and a continuation bit."""
    remaining = values.view(np.uint64)
    byte_offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_LIMITS, remaining, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _decode_varints(column: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``_encode_varints`` output into values and offsets. Nulls decode as empty slices."""
    byte_offsets, data = _get_binary_buffers(column)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    low_bytes = data[starts[:-1]]
    values = (low_bytes & 127).astype(np.int64)
    pending = np.flatnonzero(low_bytes > 127)
    byte_index = 1
    while len(pending):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, byte_offsets)


def _get_binary_buffers(column: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
