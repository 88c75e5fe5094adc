"""Spherical-cap filters whose directions form a random product code.

After a random rotation, each direction concatenates one low-dimensional unit vector (codeword) per
block. Directions are never materialised: a dot product is a sum over blocks, so all directions
within a cap around a vector can be found from the per-block scores by pruning partial sums that
cannot reach the cap (list decoding; Becker, Ducas, Gama and Laarhoven, 2016).

Within one code, the filters a vector passes share most of their codewords, so nearby vectors tend
to share many filters or none. Several codes with few filters each therefore give higher recall than
one code with many. All codes share the same codebooks but permute the rotated coordinates
differently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from retailrec.llm.arrays import sizes_to_offsets, concat_ranges

BLOCKS = 3

# Embed low-dimensional vectors in this many dimensions per block to avoid very small caps.
MIN_BLOCK_WIDTH = 22


class ProductCodes:
    """A set of ``codes`` random product codes, each with ``words ** BLOCKS`` filters.

    On average, a vector passes ``mean_filters`` filters per code.
    """

    def __init__(
        self, dimensions: int, codes: int, words: int, mean_filters: int, seed: int
    ) -> None:
        rng = np.random.default_rng([seed, dimensions])
        block_width = max(-(-dimensions // BLOCKS), MIN_BLOCK_WIDTH)
        self._rotation = np.linalg.qr(
            rng.normal(size=(BLOCKS * block_width, dimensions))
        )[0].T
        self._deals = [rng.permutation(BLOCKS * block_width) for _ in range(codes)]
        codebooks = rng.normal(size=(BLOCKS, block_width, words))
        self._books = (
            codebooks
            / np.linalg.norm(codebooks, axis=1, keepdims=True)
            / np.sqrt(BLOCKS)
        )
        self.words = words
        self.height = _cap_height(BLOCKS * block_width, mean_filters / words**BLOCKS)

    def block_scores(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each code's partial dot products, indexed by (block, vector, codeword)."""
        rotated = unit_vectors @ self._rotation
        for permutation in self._deals:
            yield np.stack(np.hsplit(rotated[:, permutation], BLOCKS)) @ self._books

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of filters each unit vector passes, and the filter IDs.

        A vector passes a filter if their dot product is at least ``height``, and always passes the
        nearest filter of each code. The nearest filter of the first code is listed first.
        """
        matches = [
            self._within_cap(*code_and_scores)
            for code_and_scores in enumerate(self.block_scores(unit_vectors))
        ]
        vector_idx, filter_ids = np.hstack(matches)
        return (
            np.bincount(vector_idx),
            filter_ids[np.argsort(vector_idx, kind="stable")],
        )

    def _within_cap(self, code_idx: int, scores: np.ndarray) -> np.ndarray:
        """Return one code's matches as two rows (vector indices, filter IDs), nearest first."""
        max_scores = scores.max(axis=2, keepdims=True)
        max_loss = np.maximum(max_scores.sum(axis=0) - self.height, 0)
        vector_idx, slack = np.arange(len(max_loss)), max_loss[:, 0]
        filter_ids = np.full(len(vector_idx), code_idx)
        for losses in max_scores - scores:
            rows, words = np.nonzero(losses <= max_loss)
            candidate_counts = np.bincount(rows)
            repeats = candidate_counts[vector_idx]
            words = words[
                concat_ranges(sizes_to_offsets(candidate_counts)[vector_idx], repeats)
            ]
            vector_idx, filter_ids, slack = (
                np.repeat(column, repeats) for column in (vector_idx, filter_ids, slack)
            )
            filter_ids, slack = (
                filter_ids * self.words + words,
                slack - losses[vector_idx, words],
            )
            vector_idx, filter_ids, slack = (
                column[slack >= 0] for column in (vector_idx, filter_ids, slack)
            )
        return np.stack([vector_idx, filter_ids])[:, np.argsort(-slack, kind="stable")]


def _cap_height(dimensions: int, fraction: float) -> float:
    """Return the dot-product threshold of a cap covering ``fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(area, min(fraction, 1) * area[-1])])
