"""Test greedy string tiling and contamination detection against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailrec.llm.decontamination import (
    MAX_FILTER_WORDS,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from retailrec.llm.string_tiling import greedy_tiles
from tests.llm.corpus import DOCS_SCHEMA, make_documents, generate_words
from tests.support import make_dataframe, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_greedy_tiling(pattern, text, min_length):
    """Repeatedly tile the longest unmarked common substring, breaking ties by earliest position."""
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        best = (0, 0, 0)
        for i, j in (
            (i, j) for i, a in enumerate(pattern) for j, b in enumerate(text) if a == b
        ):
            pairs = [*zip(pattern[i:], text[j:]), (0, 1)]
            best = min(
                best, (-next(n for n, (a, b) in enumerate(pairs) if a != b), i, j)
            )
        length, i, j = -best[0], *best[1:]
        if length < min_length:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = [-1] * length, [-2] * length


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_greedy_tiles_match_reference(pattern, text, min_length):
    actual = greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_length
    )
    assert actual == reference_greedy_tiling(pattern, text, min_length)


@pytest.mark.parametrize("filter_words", [MAX_FILTER_WORDS, 1])
def test_overlaps_match_brute_force_even_with_saturated_filter(
    cluster_like, filter_words
):
    rng = random.Random(3)
    template = generate_words(0, 7)
    items = [
        template * (n % 2) + generate_words(n, rng.randint(4, 36)) for n in range(1, 25)
    ]
    texts = []
    for n in range(100, 170):
        item, size = rng.choice(items), rng.randint(3, 9)
        chunks = [
            item[pos : pos + size]
            for pos in range(0, len(item), size)
            if rng.random() < 0.8
        ]
        rng.shuffle(chunks)
        texts.append(
            [
                word
                for chunk in [*chunks, template]
                for word in generate_words(n, n % 3) + chunk
            ]
        )
    tilings = {
        (d, i): sorted(reference_greedy_tiling(item, text, 4))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    coverages = {
        (d, i): sum(tile[2] for tile in tiles) / len(items[i])
        for (d, i), tiles in tilings.items()
    }
    expected = [
        (*pair, coverage, tilings[pair])
        for pair, coverage in coverages.items()
        if coverage >= 0.5
    ]
    docs_df = make_documents(cluster_like, map(" ".join, texts))
    benchmark_df = make_dataframe(
        cluster_like, ITEMS_SCHEMA, enumerate(map(" ".join, items))
    )
    assert len(expected) > 30
    assert (
        collect_sorted_rows(
            find_benchmark_overlaps(
                docs_df, benchmark_df, max_filter_words=filter_words
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    # The question is synthetic test data.
    question = "Which river runs past the old mill, and who built the bridge over it?"
    reordered = "WHO built the bridge over it... and which river runs past the old mill"
    items = [(7, question), (7, question), (8, question)]
    items += [(9, None), (10, "the old"), (None, "a b c d")]
    texts = [None, "", "the old a b c d", f"{'la ' * 300_000}{reordered}"]
    rows = [(n, text, "clash") for n, text in enumerate(texts)]
    docs_df = make_dataframe(
        spark,
        f"{DOCS_SCHEMA}, item_id string",
        [*rows, rows[3], (None, question, None)],
    )
    benchmark_df = make_dataframe(spark, ITEMS_SCHEMA, items)
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == [
        *((n, False, 0, None, None, None) for n in range(3)),
        (3, True, 2, 7, 13 / 14, [(0, 300_007, 7), (8, 300_000, 6)]),
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df)) == rows[:3]


def test_empty_inputs_report_no_contamination(spark):
    rows = [(1, "one two three four five")]
    result_df = flag_contaminated(
        make_dataframe(spark, DOCS_SCHEMA, rows),
        make_dataframe(spark, ITEMS_SCHEMA, []),
    )
    assert [row.contaminated for row in result_df.collect()] == [False]
    assert flag_contaminated(
        make_dataframe(spark, DOCS_SCHEMA, []),
        make_dataframe(spark, ITEMS_SCHEMA, rows),
    ).isEmpty()
