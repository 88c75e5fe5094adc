"""Helpers for ragged arrays (flat values plus offsets) and their conversion to and from Arrow."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk. Derived arrays are about ten times larger and still fit in CPU cache.
CHUNK_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list array, treating null lists as empty."""
    return (
        sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def fields(structs: pa.StructArray, *names: str) -> list[np.ndarray]:
    """Extract the named numeric fields of a struct array as NumPy arrays."""
    return [structs.field(name).to_numpy(zero_copy_only=False) for name in names]


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array. ``offsets`` count elements or rows of ``values``, not bytes."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    buffers = [None, pa.py_buffer(offsets * row_bytes), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` each, counting at least 128 bytes per text."""
    weights = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 128)
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(weights)[:-1] // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size, so memory scales with the longest text, not the batch."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
