"""Executor-side search step: accumulate dot products and select the top matches per query.

Spark delivers *messages*, sorted by query. A message is one query vector element (``id``,
``value``, ``scale``) and the posting list of items with the same key (``ids``, ``values``,
``scales``). If there are hot keys, the items also carry their ``profiles``, and each hot-key query
element is sent again with its ``crowded_key`` and no items. Aggregating on arrays avoids
materializing the partial products, which far outnumber the results, as Spark rows.

This module is serialized to the executors by value, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

MATCH_COLUMNS = ("query", "item", "dot", "scale", "billionths", "width")
MATCH_SCHEMA = (
    "query long, item long, dot long, scale double, billionths long, width long"
)

# Sentinel ``crowded_key`` for messages that carry a posting list.
NO_KEY = -1

# Target number of partial products plus messages per chunk. At this size a chunk fits in the
# CPU cache, and its group IDs fit in 16 bits.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class MatchScorer:
    """A ``mapInArrow`` function that aggregates messages into scored matches.

    Attributes:
        k: Matches to keep per query; ``None`` keeps all.
        min_score: Minimum score of a match, in billionths.
        min_dot: Minimum dot product of a match.
        skip_self: Whether to exclude the item with the same ID as the query.
    """

    k: int | None
    min_score: int
    min_dot: int
    skip_self: bool

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for messages in _align_batches_to_groups(batches):
            yield pa.concat_batches(
                [self._matches(chunk) for chunk in _split_into_chunks(messages)]
            )

    def _matches(self, messages: pa.RecordBatch) -> pa.RecordBatch:
        """Score complete groups by sorting and summing partial products by group and item."""
        boundaries = _find_group_boundaries(messages)
        message_groups = np.repeat(
            np.arange(len(boundaries) - 1, dtype=np.uint16), np.diff(boundaries)
        )
        queries, weights, query_scales = (
            messages[n].to_numpy() for n in ("id", "value", "scale")
        )
        offsets, ids, values, scales = _unnest(
            *(messages[n] for n in ("ids", "values", "scales"))
        )
        groups = np.repeat(message_groups, np.diff(offsets))
        factors = np.repeat(weights, np.diff(offsets))
        order = _argsort_within_groups(groups, ids)
        run_starts = find_run_starts(groups, ids[order])
        dots = np.add.reduceat((factors * values)[order], run_starts)
        excluded = np.logical_or.reduceat((factors < 0)[order], run_starts)

        # All entries of an item have the same scale and profile, so use the first of each run.
        entries = order[run_starts]
        groups = groups[run_starts]
        if "profiles" in messages.schema.names:
            pairs, query_values, item_values = _find_shared_hot_keys(
                messages, message_groups, groups, entries
            )
            np.add.at(dots, pairs, query_values * item_values)
            excluded[pairs[query_values < 0]] = True
        queries = queries[boundaries[:-1]][groups]
        items = ids[entries]
        scale = query_scales[boundaries[:-1]][groups] * scales[entries]
        # At a scale of 1e18 the 1e9 factors cancel; use the integer dot to avoid precision loss.
        rounded = np.floor(dots * 1e9 / np.sqrt(scale) + 0.5).astype(np.int64)
        billionths = np.where(scale == 1e18, dots, rounded)

        eligible = ~excluded & (dots >= self.min_dot) & (billionths >= self.min_score)
        selected = np.flatnonzero(
            eligible & (items != queries) if self.skip_self else eligible
        )
        if self.k is not None and len(selected):
            selected = selected[
                _top_k_mask(groups[selected], billionths[selected], self.k)
            ]
        has_widths = "widths" in messages.schema.names
        widths = (
            _unnest(messages["widths"])[1][entries]
            if has_widths
            else np.zeros_like(items)
        )
        columns = (queries, items, dots, scale, billionths, widths)
        return pa.record_batch([column[selected] for column in columns], MATCH_COLUMNS)


def _top_k_mask(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` scores per group, breaking ties by earliest position."""
    starts = find_run_starts(groups)
    sizes = np.diff(starts, append=len(scores))
    cutoff = scores[
        _argsort_within_groups(groups, -scores)[starts + np.minimum(sizes, k) - 1]
    ]
    above = scores > np.repeat(cutoff, sizes)
    tied = scores == np.repeat(cutoff, sizes)
    earlier_ties = np.cumsum(tied) - tied
    tie_limits = (
        k - np.add.reduceat(above, starts, dtype=np.int64) + earlier_ties[starts]
    )
    return above | tied & (earlier_ties < np.repeat(tie_limits, sizes))


def _find_shared_hot_keys(
    messages: pa.RecordBatch,
    message_groups: np.ndarray,
    groups: np.ndarray,
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair index and both values for each hot key shared by a (group, entry) pair."""
    hot_rows = np.flatnonzero(messages["crowded_key"].to_numpy() != NO_KEY)
    if not len(hot_rows):
        return hot_rows, hot_rows, hot_rows
    keys, codes = np.unique(
        messages["crowded_key"].to_numpy()[hot_rows], return_inverse=True
    )
    query_cells = message_groups[hot_rows].astype(np.int64) * len(keys) + codes
    order = np.argsort(query_cells)
    query_cells = query_cells[order]
    query_values = messages["value"].to_numpy()[hot_rows[order]]

    profiles = messages["profiles"].flatten()
    offsets = profiles.offsets.to_numpy()
    lengths = np.diff(offsets)[entries]
    pairs = np.repeat(np.arange(len(entries)), lengths)
    indices = (
        np.arange(len(pairs))
        + (offsets[entries + 1] - offsets[0] - np.cumsum(lengths))[pairs]
    )
    item_keys, item_values = (
        field.to_numpy()[indices] for field in profiles.flatten().flatten()
    )
    codes = np.searchsorted(keys[:-1], item_keys)
    cells = groups[pairs].astype(np.int64) * len(keys) + codes
    positions = np.searchsorted(query_cells[:-1], cells)
    shared = (keys[codes] == item_keys) & (query_cells[positions] == cells)
    return pairs[shared], query_values[positions[shared]], item_values[shared]


def _argsort_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return indices that sort by group, then value. 16-bit group IDs sort in linear time."""
    order = np.argsort(values)
    return order[np.argsort(groups[order], kind="stable")]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def _unnest(*columns: pa.ListArray) -> list[np.ndarray]:
    """Return the row offsets, then the flattened values, of equally shaped list columns."""
    offsets = columns[0].offsets.to_numpy()
    return [offsets - offsets[0], *(column.flatten().to_numpy() for column in columns)]


def _find_group_boundaries(messages: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each (query, part) group, followed by the row count."""
    starts = find_run_starts(messages["id"].to_numpy(), messages["part"].to_numpy())
    return np.append(starts, messages.num_rows)


def _split_into_chunks(messages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split at group boundaries, roughly every ``_CHUNK_SIZE`` partial products and messages."""
    starts = _find_group_boundaries(messages)[:-1]
    cumulative_size = messages["ids"].offsets.to_numpy()[starts] + starts
    boundaries = [
        *starts[find_run_starts(cumulative_size // _CHUNK_SIZE)].tolist(),
        messages.num_rows,
    ]
    return (messages[start:end] for start, end in pairwise(boundaries))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the messages so that no group spans two batches."""
    pending = None
    for batch in batches:
        messages = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = int(_find_group_boundaries(messages)[-2])
        if last_start:
            yield messages.slice(0, last_start)
        pending = messages.slice(last_start)
    if pending is not None and pending.num_rows:
        yield pending
