"""Test MinHash near-duplicate clustering against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from retailrec.llm import minhash
from retailrec.llm.minhash import (
    LARGE_BUCKET_THRESHOLD,
    MinHashConfig,
    find_near_duplicates,
    filter_candidate_pairs,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    meets_jaccard_threshold,
    reference_connected_components,
    make_documents,
    replace_random_words,
    generate_words,
    build_shingles,
    tokenize,
)
from tests.support import make_dataframe, collect_sorted_rows


def brute_force_clusters(texts):
    shingles = [build_shingles(tokenize(text)) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    roots = reference_connected_components(range(len(shingles)), edges)
    return [(n, len(shingles[n]), root, n == root) for n, root in roots.items()]


@pytest.mark.parametrize("crowd", [LARGE_BUCKET_THRESHOLD, 5])
def test_clusters_match_brute_force_when_buckets_are_split_into_many_tiles(
    cluster_like, crowd
):
    base_doc = generate_words(1, 120)
    long_doc = generate_words(2, 400)
    variants = [
        replace_random_words(base_doc, seed, 1 + seed % 5) for seed in range(150)
    ]
    sliding_windows = [long_doc[start : start + 100] for start in range(0, 300, 10)]
    boilerplate = [
        base_doc[:60] + generate_words(seed, 12 + seed % 9) for seed in range(10, 70)
    ]
    at_threshold = [
        generate_words(3, 34),
        generate_words(3, 44),
        generate_words(4, 33),
        generate_words(4, 44),
    ]
    texts = [
        " ".join(words)
        for words in boilerplate
        + variants
        + sliding_windows
        + at_threshold
        + variants[:9]
    ]
    expected = brute_force_clusters(texts)
    assert 30 < sum(is_kept for *_, is_kept in expected) < len(texts) - 100
    result_df = find_near_duplicates(
        make_documents(cluster_like, texts), block_weight=12_000, crowd=crowd
    )
    assert collect_sorted_rows(result_df) == expected


def test_documents_that_only_share_a_template_are_not_paired(spark, monkeypatch):
    tile_counts = []
    original_verified_links = minhash._verified_links

    def spy_verified_links(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_verified_links(tiles_df, *args)

    monkeypatch.setattr(minhash, "_verified_links", spy_verified_links)
    templated_docs = [
        generate_words(1, 80) + generate_words(seed, 20) for seed in range(10, 210)
    ]
    texts = [
        " ".join(words)
        for words in templated_docs + [words[:-1] for words in templated_docs[:20]]
    ]
    result_df = find_near_duplicates(make_documents(spark, texts[:200]), crowd=20)
    assert (
        collect_sorted_rows(result_df) == brute_force_clusters(texts[:200])
        and tile_counts[-1] == 0
    )
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, texts), crowd=20)
    ) == brute_force_clusters(texts)


def test_handles_edge_case_rows(spark):
    long_doc = generate_words(5, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É a",
        "é a",
        "a " * 50,
        "a " * 7,
    ]
    texts += [" ".join(long_doc), " ".join(replace_random_words(long_doc, 1, 500))]
    rows = [(n, text, "clash", False) for n, text in enumerate(texts)]
    rows += [rows[4], (5, None, None, None), (None, "one two", "x", True)]
    docs_df = make_dataframe(
        spark, f"{DOCS_SCHEMA}, component_id string, kept boolean", rows
    )
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == brute_force_clusters(
        texts
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicates(make_dataframe(spark, DOCS_SCHEMA, []))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert result_df.isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    tail = density[grid >= 0.75].sum() / density.sum()
    assert MinHashConfig().posterior(20, 32) == pytest.approx(tail, 1e-3)


@pytest.mark.parametrize(("similarity", "surviving"), [(0.75, 2_000), (0.4, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, surviving
):
    mismatches = np.random.default_rng(0).random((2_000, 256)) >= similarity
    signatures = np.vstack([np.zeros((1, 256), bool), mismatches])
    pairs = np.zeros(2_000, int), np.arange(1, 2_001)
    assert (
        len(
            filter_candidate_pairs(
                signatures, *pairs, MinHashConfig().fewest_matches()
            )[0]
        )
        == surviving
    )
