"""A byte-level BPE tokenizer loaded from a rank file, with fast, exact counting and encoding."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from retailrec.llm.arrays import sizes_to_offsets, unpack_binary_array

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_LENGTH = 64


def read_rank_file(path: str | None = None) -> bytes:
    """Read a rank file, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    ).read_bytes()


class Tokenizer:
    """Encodes all input as ordinary text, without recognising special tokens.

    Attributes:
        end_of_text: The first token ID after the vocabulary.
        id_type: The smallest dtype that holds every token ID.
    """

    def __init__(self, rank_file: bytes) -> None:
        entries = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._remembered: dict[str, bytes] = {}
        self.end_of_text = max(ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.end_of_text).newbyteorder("<")

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def decode(self, token_ids: list[int]) -> str:
        return self._encoding.decode(token_ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, or 0 for null."""
        return (
            np.diff(unpack_binary_array(self.encode_all(texts))[0])
            // self.id_type.itemsize
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ``id_type`` token IDs; nulls produce empty bytes.

        No token spans a visible ASCII character and the whitespace after it, so texts are split
        at those boundaries and each distinct piece is encoded only once.
        """
        text_offsets, data = unpack_binary_array(texts)
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (prev_bytes > ord(" "))
            & (prev_bytes <= ord("~"))
            & np.isin(next_bytes, list(b" \n"))
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        cache = self._remembered
        token_ids = [
            cache.get(piece) or self._encode_new(piece) for piece in unique_pieces
        ]
        encoded_offsets, data = unpack_binary_array(
            pa.array(token_ids, pa.large_binary()).take(pieces.indices)
        )
        buffers = [
            None,
            pa.py_buffer(encoded_offsets[np.searchsorted(piece_offsets, text_offsets)]),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    def _encode_new(self, piece: str) -> bytes:
        token_ids = np.array(self.encode(piece), self.id_type).tobytes()
        if (
            len(piece) <= _MAX_CACHED_LENGTH
            and len(self._remembered) < MAX_CACHE_ENTRIES
        ):
            self._remembered[piece] = token_ids
        return token_ids
