"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Two token sequences are covered with common substrings, called *tiles*, longest first and without
overlap in either sequence. Tiles can match in any order, so reordered text is still detected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from retailrec.llm.arrays import sizes_to_offsets
from retailrec.llm.words import KarpRabin


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = KarpRabin(tokens)

    def free_stretches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked substrings of the given length."""
        marked_cumsum = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hashes.of(starts, length)


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Return tiles of at least ``min_length`` tokens, longest first, with ties to the earliest.

    Each pass uses binary search to find the greatest length at which unmarked substrings share a
    hash, which stays fast on repetitive text, then verifies and marks the matches of that length.
    """
    sequences = (_MarkedSequence(pattern), _MarkedSequence(text))
    tiles = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_length and _has_common_hash(*sequences, min_length):
        length = min_length
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if _has_common_hash(*sequences, mid):
                length = mid
            else:
                max_length = mid - 1
        tiles += _mark(*sequences, length)
        max_length = length - 1
    return tiles


def _has_common_hash(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> bool:
    pattern_hashes, text_hashes = (
        seq.free_stretches(length)[1].tolist() for seq in (pattern, text)
    )
    return not set(pattern_hashes).isdisjoint(text_hashes)


def _mark(pattern: _MarkedSequence, text: _MarkedSequence, length: int) -> list[Tile]:
    tiles = []
    text_starts, text_hashes = text.free_stretches(length)
    for pattern_start, pattern_hash in zip(
        *pattern.free_stretches(length), strict=True
    ):
        pattern_span = slice(pattern_start, pattern_start + length)
        if pattern.marked[pattern_span].any():
            continue
        for text_start in text_starts[text_hashes == pattern_hash]:
            text_span = slice(text_start, text_start + length)
            if (
                not text.marked[text_span].any()
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(int(pattern_start), int(text_start), length))
                break
    return tiles
