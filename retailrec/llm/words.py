"""Tokenise a text column into 64-bit hashes of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retailrec.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    unpack_binary_array,
)

SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Two independent odd bases for polynomial hashes.
BASE = 0xD6E8FEB86659FD93
SECOND_BASE = 0xA0761D6478BD642B

# Byte translation tables that lower-case A-Z and map word delimiters to a space.
_BYTES = [bytes([value]) for value in range(256)]
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


class KarpRabin:
    """Compute the polynomial hash, modulo 2^64, of any token span in constant time."""

    def __init__(self, tokens: np.ndarray, base: int = BASE) -> None:
        def compute_powers(multiplier: int) -> np.ndarray:
            return np.cumprod(np.full(len(tokens), multiplier, np.uint64))

        self._inverse_powers = compute_powers(pow(base, -1, 2**64))
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens.view(np.uint64) * compute_powers(base), out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return position-independent hashes of the given spans."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays in text order.

    Attributes:
        hashes: Hash of each word.
        offsets: Index of each text's first word.
        starts: Start byte offset of each word in the concatenated texts.
        ends: Exclusive end byte offset of each word.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Tokenise on ASCII whitespace, lower-casing only A-Z."""
        return cls._split(texts, WHITESPACE_SPLIT_TABLE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Tokenise into lower-cased runs of Unicode letters and digits."""
        normalised = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        return cls._split(pc.utf8_lower(normalised), PUNCTUATION_SPLIT_TABLE)

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        text_offsets, data = unpack_binary_array(texts)
        normalised = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = normalised[: len(data) + 1] != SPACE
        continues_word = in_word & np.roll(in_word, 1)
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        return cls(
            _hash_bytes(normalised, starts, ends),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(
        self, width: int, *, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the hashes of all ``width``-word shingles, in order.

        A shorter text yields no shingles, or one shingle of all its words with ``short_as_one``.
        """
        widths = np.clip(self.counts, 1 if short_as_one else width, width)
        sizes = np.maximum(self.counts - widths + 1, 0)
        starts = concat_ranges(self.offsets[:-1], sizes)
        return sizes_to_offsets(sizes), mix64(
            KarpRabin(self.hashes).of(starts, np.repeat(widths, sizes))
        )


def find_word_starts(
    text_offsets: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Words.between_blanks`` offsets and starts from ``unpack_binary_array`` output."""
    is_whitespace = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
    after_boundary = np.append(True, is_whitespace)
    after_boundary[text_offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] & ~is_whitespace)
    return np.searchsorted(starts, text_offsets), starts


def _hash_bytes(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in eight-byte blocks; ``padded`` must end with eight bytes of padding."""
    blocks = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        valid_bytes = blocks[positions] << (64 - 8 * np.minimum(remaining, 8))
        return mix64(valid_bytes + remaining * GOLDEN_RATIO)

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    multi_block_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[multi_block_idx] - 1) // 8
    positions = np.repeat(starts[multi_block_idx], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(ends[multi_block_idx], tail_counts) - positions
    )
    hashes[multi_block_idx] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes
