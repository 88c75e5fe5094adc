"""Serialise many numeric rows into one binary *payload*, which Spark shuffles as a single row.

A shuffled row costs about twenty bytes, however small its values are. A payload splits each column
into byte planes and compresses them, which reduces this to about four bytes per row.

Like ``tally``, this module is pickled by value for the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from retailrec.operators.search.tally import find_run_starts

PAYLOAD_SCHEMA = "task int, kind string, parcel binary"

_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {"task": pa.int32(), "kind": pa.string(), "parcel": pa.binary()}
)
_CHUNK_BYTES = 2**24

# These fields are mostly increasing, so their deltas are smaller than their values.
_DELTA_ENCODED_FIELDS = ("id", "key")


def serialise_by_task(
    batches: Iterable[pa.RecordBatch], kind: str, sort_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows by ``task`` and serialise them to ``PAYLOAD_SCHEMA`` in bounded chunks."""
    for rows in coalesce_batches(batches):
        tasks = rows["task"].to_numpy()
        order = np.lexsort([rows[sort_col].to_numpy(), tasks])
        rows, tasks = rows.drop_columns("task").take(order), tasks[order]
        ranges = pairwise([*find_run_starts(tasks).tolist(), len(rows)])
        yield build_payload_batch(
            kind, {int(tasks[start]): rows[start:end] for start, end in ranges}
        )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they are large enough to be split across many tasks."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def build_payload_batch(kind: str, rows: dict[int, pa.RecordBatch]) -> pa.RecordBatch:
    """Serialise each task's rows into one row of ``PAYLOAD_SCHEMA``."""
    return pa.record_batch(
        [list(rows), [kind] * len(rows), [*map(wrap, rows.values())]],
        _PAYLOAD_ARROW_SCHEMA,
    )


def wrap(rows: pa.RecordBatch) -> bytes:
    """Serialise rows of integers, scales, and lists and structs of those. Nulls are unsupported."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(len(rows).to_bytes(8))
        for values in _encode_column(rows.to_struct_array()):
            zigzag = (values << 1 ^ values >> 63).astype("<u8")
            byte_width = (int(zigzag.max(initial=0)).bit_length() + 7) // 8
            stream.write(byte_width.to_bytes(1))
            for plane in zigzag.view(np.uint8).reshape(-1, 8).T[:byte_width]:
                stream.write(plane.tobytes())
                stream.flush()
    return sink.getvalue().to_pybytes()


def deserialise_payload(parcel: bytes, row_type: pa.StructType) -> pa.RecordBatch:
    """Deserialise a payload written by ``wrap``. All integers are returned as int64."""
    with pa.CompressedInputStream(pa.BufferReader(parcel), "zstd") as stream:
        return pa.RecordBatch.from_struct_array(
            _decode_column(stream, int.from_bytes(stream.read(8)), row_type)
        )


def encode_scales(scales: np.ndarray) -> np.ndarray:
    """Encode integer scales as small even codes, and other positive scales' bits as odd codes."""
    is_integer = (scales == np.floor(scales)) & (scales < 2.0**62)
    integers = np.where(is_integer, scales, 0).astype(np.int64)
    return np.where(is_integer, integers << 1, scales.view(np.int64) << 1 | 1)


def decode_scales(codes: np.ndarray) -> np.ndarray:
    """Decode the output of ``encode_scales``."""
    untagged = codes.view(np.uint64) >> np.uint64(1)
    return np.where(codes & 1, untagged.view(np.float64), untagged.view(np.int64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _encode_column(column: pa.Array, name: str = "") -> Iterator[np.ndarray]:
    if pa.types.is_struct(column.type):
        for field, child in zip(column.type, column.flatten(), strict=True):
            yield from _encode_column(child, field.name)
    elif pa.types.is_list(column.type):
        yield from _encode_column(column.value_lengths())
        yield from _encode_column(column.flatten())
    elif pa.types.is_floating(column.type):
        yield encode_scales(column.to_numpy())
    else:
        values = column.to_numpy().astype(np.int64, copy=False)
        yield np.diff(values, prepend=0) if name in _DELTA_ENCODED_FIELDS else values


def _decode_column(
    stream: pa.NativeFile, count: int, kind: pa.DataType, name: str = ""
) -> pa.Array:
    if pa.types.is_struct(kind):
        columns = [
            _decode_column(stream, count, field.type, field.name) for field in kind
        ]
        return pa.StructArray.from_arrays(columns, fields=list(kind))
    if pa.types.is_list(kind):
        offsets = sizes_to_offsets(_decode_column(stream, count, pa.int64()).to_numpy())
        return build_list_array(
            offsets, _decode_column(stream, int(offsets[-1]), kind.value_type)
        )
    data = np.zeros((count, 8), np.uint8)
    for plane in data.T[: stream.read(1)[0]]:
        plane[:] = np.frombuffer(stream.read(count), np.uint8)
    zigzag = data.view("<u8").ravel()
    values = (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)
    if pa.types.is_floating(kind):
        return pa.array(decode_scales(values))
    return pa.array(np.cumsum(values) if name in _DELTA_ENCODED_FIELDS else values)
