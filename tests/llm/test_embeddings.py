"""Test spherical-cap filters and vector similarity search against an all-pairs comparison."""

import math

import numpy as np
import pytest

from retailrec.llm.arrays import sizes_to_offsets
from retailrec.llm.embeddings import CapFilterConfig, find_similar_vectors
from retailrec.llm.product_code import ProductCodes
from tests.llm.corpus import reference_connected_components
from tests.support import make_dataframe, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_filter_sets(code, vectors):
    counts, filters = code.decode(vectors)
    return [
        set(filter_ids)
        for filter_ids in np.split(filters, sizes_to_offsets(counts)[1:-1])
    ]


def test_decode_returns_exactly_the_filters_within_the_cap():
    code = ProductCodes(20, codes=1, words=12, mean_filters=30, seed=1)
    vectors = units(np.random.default_rng(0).normal(size=(200, 20)))
    a, b, c = next(code.block_scores(vectors))
    scores = (a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]).reshape(
        200, -1
    )
    expected = [{*np.flatnonzero(row >= code.height), row.argmax()} for row in scores]
    assert compute_filter_sets(code, vectors) == expected
    assert 20 < np.mean([len(filter_ids) for filter_ids in expected]) < 40


@pytest.mark.parametrize(
    ("dimensions", "words"), [(3, 256), (64, 256), (64, 4_096), (384, 256)]
)
def test_filters_have_high_recall_at_similarity_threshold(dimensions, words):
    config = CapFilterConfig()
    rng = np.random.default_rng(1)
    vectors = units(rng.normal(size=(1_000, dimensions)))
    orthogonal = rng.normal(size=(1_000, dimensions))
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    neighbors = (
        config.min_cosine * vectors + math.sqrt(1 - config.min_cosine**2) * orthogonal
    )
    code = ProductCodes(
        dimensions, config.codes, words, config.mean_filters, config.seed
    )
    pairs = zip(
        compute_filter_sets(code, vectors),
        compute_filter_sets(code, neighbors),
        strict=True,
    )
    assert np.mean([bool(a & b) for a, b in pairs]) >= 0.99


def test_similar_vectors_match_brute_force_when_buckets_are_split_into_blocks(
    cluster_like,
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 32))
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(0, 60, 300)])
    vectors = (centroids[cluster_ids] + 0.22 * rng.normal(size=(500, 32))).astype(
        np.float32
    )
    vectors[400:] = vectors[rng.integers(0, 400, 100)]
    labels = rng.integers(0, 2, 500)
    normalized = units(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    roots = reference_connected_components(range(500), np.argwhere(adjacency).tolist())
    rows = zip(range(500), vectors.tolist(), labels.tolist(), strict=True)
    result_df = find_similar_vectors(
        make_dataframe(cluster_like, VECTORS_SCHEMA, rows), block_vectors=6
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, "a") for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], "a")]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 2.0], "a"), (30, [1.0, 2.0], "a"), (31, [1e30, 2e30], "a")]
    rows += [(32, [1.0, 2.0], "a"), (33, [1.0, 2.0], "b"), (None, [1.0, 2.0], "a")]
    vectors_df = make_dataframe(
        spark, "vec_id long, embedding array<float>, label string", rows
    )
    expected_clusters = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (33, 0, 33, True),
    ]
    assert (
        collect_sorted_rows(
            find_similar_vectors(vectors_df.withColumn("digest", vectors_df.vec_id))
        )
        == expected_singletons + expected_clusters
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_dataframe(spark, VECTORS_SCHEMA, [])).isEmpty()
