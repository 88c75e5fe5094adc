"""Compact windows: a space-efficient encoding of the min-hashes of all subsequences of a text.

A *frame* is a run of ``span`` consecutive tokens, identified by its start position. In the
Cartesian tree over a text's token hashes, a node's token is the min-hash of every subsequence that
contains it and lies within the node's range. The nodes whose range contains a frame therefore
partition all frames into about ``2 / span`` windows per token (Peng, Wang and Deng, 2023).
"""

from __future__ import annotations

import numpy as np

from retailrec.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_true_runs,
)

MAX_SPAN = 256

# Eight-byte window record: under hash ``function``, the token at ``centre`` is the min-hash of the
# frames that start from ``far`` to ``near`` tokens before it.
WINDOW = np.dtype(
    [("centre", "<i4"), ("far", "u1"), ("near", "u1"), ("function", "<u2")]
)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and compact windows for several texts under one hash function.

    All trees are built together, level by level, until ranges are shorter than a frame. Hash ties
    are broken by hashed position, which keeps the tree shallow for repetitive text.
    """
    sizes = np.diff(offsets)
    keys = np.append(hashes, np.uint64(0))
    keys &= ~_LOW_32_BITS_MASK
    keys[:-1] |= concat_ranges(0, sizes).astype(np.uint32) * np.uint32(_HASH_MULTIPLIER)
    # Each node is a (text index, start, end) row, with one child on either side of its centre.
    level = np.column_stack([np.arange(len(sizes)), offsets[:-1], offsets[1:]])
    nodes, centres = [level[:0]], [offsets[:0]]
    while len(level := level.compress(level[:, 2] - level[:, 1] >= span, axis=0)):
        min_keys = np.minimum.reduceat(keys[: level[-1, 2] + 1], level[:, 1:].ravel())[
            ::2
        ]
        centre = offsets[level[:, 0]] + (
            min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK
        ).view(np.int64)
        nodes.append(level)
        centres.append(centre)
        level = level.repeat(2, axis=0)
        level[::2, 2], level[1::2, 1] = centre, centre + 1
    (text_index, start, end), centre = np.concatenate(nodes).T, np.concatenate(centres)
    windows = np.zeros(len(text_index), WINDOW)
    windows["centre"] = centre - offsets[text_index]
    windows["far"] = np.minimum(centre - start, span - 1)
    windows["near"] = np.maximum(centre + span - end, 0)
    return text_index, windows


def compare_frames(
    ours: np.ndarray, theirs: np.ndarray, sizes: np.ndarray, span: int, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare aligned token segments of the given sizes, frame by frame, using a single sort.

    Returns:
        Three masks indexed by position: whether the frames starting there are equal, whether their
        token sets reach the Jaccard similarity threshold ``percent``, and whether the token in
        ``ours`` occurs anywhere in the corresponding segment of ``theirs``.
    """
    length = len(ours)
    segment_ids = parent_indices(sizes)
    is_full_frame = np.repeat(sizes, sizes) - concat_ranges(0, sizes) >= span
    mismatch_cumsum = sizes_to_offsets(np.append(ours != theirs, np.ones(span, bool)))
    is_equal = is_full_frame & (mismatch_cumsum[span:-1] == mismatch_cumsum[:length])

    tokens = np.column_stack([ours, theirs]).ravel()
    order = np.argsort(tokens, kind="stable")
    tokens, positions, is_theirs = tokens[order], order >> 1, order & 1 == 1
    union_sizes = _count_distinct_per_frame_sorted(tokens, positions, span, length)
    set_sizes = (
        _count_distinct_per_frame_sorted(tokens[side], positions[side], span, length)
        for side in (is_theirs, ~is_theirs)
    )
    is_similar = is_full_frame & (
        100 * (sum(set_sizes) - union_sizes) >= percent * union_sizes
    )

    group_ids = sizes_to_offsets(
        (tokens[1:] != tokens[:-1]) | (np.diff(segment_ids[positions]) != 0)
    )[: len(tokens)]
    in_theirs = np.zeros(len(tokens), bool)
    is_shared = np.zeros(length, bool)
    in_theirs[group_ids[is_theirs]] = True
    is_shared[positions[~is_theirs]] = in_theirs[group_ids[~is_theirs]]
    return is_equal, is_similar, is_shared


def find_matching_shingle_spans(
    is_similar: np.ndarray, shared: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the first and last shared shingle per run of similar frames, if they span a frame."""
    (starts, stops), shared = find_true_runs(is_similar), np.flatnonzero(shared)
    first = shared[np.searchsorted(shared, starts)]
    last = shared[np.searchsorted(shared, stops + span - 1) - 1]
    spans_frame = last - first + 1 >= span
    return first[spans_frame], last[spans_frame]


def count_distinct_per_frame(
    tokens: np.ndarray, positions: np.ndarray, span: int, n_frames: int
) -> np.ndarray:
    """Count the distinct tokens in each of ``n_frames`` frames. ``positions`` must be ascending."""
    order = np.argsort(tokens, kind="stable")
    return _count_distinct_per_frame_sorted(
        tokens[order], positions[order], span, n_frames
    )


def _count_distinct_per_frame_sorted(
    tokens: np.ndarray, positions: np.ndarray, span: int, n_frames: int
) -> np.ndarray:
    """Count distinct tokens per frame by counting first occurrences. ``tokens`` must be sorted."""
    first_frame = np.maximum(positions - span + 1, 0)
    repeats = np.flatnonzero(tokens[1:] == tokens[:-1])
    first_frame[repeats + 1] = np.maximum(
        first_frame[repeats + 1], positions[repeats] + 1
    )
    start_counts, end_counts = (
        np.bincount(bounds, minlength=n_frames + 1)
        for bounds in (first_frame, positions + 1)
    )
    return np.cumsum(start_counts - end_counts)[:n_frames]
