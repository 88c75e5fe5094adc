"""Test line deduplication and banded edit distance against a reference Levenshtein algorithm."""

import random
import re
from os.path import commonprefix

import pytest
from pyspark.sql.functions import bit_count, col

from retailrec.llm.edit_distance import bigram_parity, within_edit_distance
from retailrec.llm.lines import find_original_lines, remove_repeated_lines
from tests.llm.corpus import DOCS_SCHEMA, make_documents, levenshtein, generate_words
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


def add_typos(line, rng, num_edits):
    """Apply up to ``num_edits`` random character edits to the line."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        replacement = rng.choice(["", "a", "b", "😀"])
        line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abé", k=rng.randint(0, 14))) for _ in range(1_500)]
    pairs = [(line, add_typos(line, rng, rng.randint(0, 8))) for line in lines]
    a, b = col("a"), col("b")
    hamming_distance = bit_count(bigram_parity(a).bitwiseXOR(bigram_parity(b)))
    pairs_df = make_dataframe(spark, "a string, b string", pairs)
    result_df = pairs_df.select(
        a, b, within_edit_distance(a, b, max_edits), hamming_distance
    )
    for left, right, is_match, differing_bits in result_df.collect():
        assert is_match == (levenshtein(left, right) <= max_edits)
        assert differing_bits <= 4 * levenshtein(left, right)


def brute_force_deduplicate(lines, max_edits):
    """Return the (document ID, line index) of each non-blank line with no earlier match.

    Assumes six lines per document and a minimum length of 8 for fuzzy matching.
    """

    def is_duplicate(a, b):
        comparable = min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) <= max_edits
        return (
            a == b
            or comparable
            and levenshtein(*strip_common_affixes(a, b)) <= max_edits
        )

    return [
        divmod(n, 6)
        for n, line in enumerate(lines)
        if line.strip()
        and not any(is_duplicate(line, earlier) for earlier in lines[:n])
    ]


def strip_common_affixes(a, b):
    for _ in ("front", "back"):
        prefix_length = len(commonprefix([a, b]))
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b


def make_six_line_documents(spark, lines):
    return make_documents(
        spark, ["\n".join(lines[n : n + 6]) for n in range(0, len(lines), 6)]
    )


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(2, 8), (3, 8), (2, 1)])
def test_original_lines_match_brute_force_when_keys_are_split_into_tiles(
    cluster_like, max_edits, tile_lines
):
    rng = random.Random(7)
    base_lines = [
        " ".join(generate_words(seed, 1 + seed % 4)) for seed in range(25)
    ] + ["ab" * 9] * 8
    lines = [
        add_typos(rng.choice(base_lines), rng, rng.randint(0, 5)) for _ in range(420)
    ]
    expected = brute_force_deduplicate(lines, max_edits)
    assert 40 < len(expected) < 320
    result_df = find_original_lines(
        make_six_line_documents(cluster_like, lines), max_edits, 8, tile_lines
    )
    assert collect_sorted_rows(result_df) == expected


def test_templated_lines_match_brute_force(spark):
    rng = random.Random(8)
    text = " ".join(generate_words(1, 60))
    # The longer templates straddle the line lengths at which the segment width increases.
    templates = [
        (text[:pos], text[pos:end])
        for pos, end in [(0, 30), (45, 45), (80, 154), (9, 186)]
    ]
    codes = ["".join(rng.choices("0123456789", k=6)) for _ in range(15)]
    lines = [
        prefix + add_typos(rng.choice(codes), rng, rng.randint(0, 4)) + suffix
        for prefix, suffix in rng.choices(templates, k=480)
    ]
    expected = brute_force_deduplicate(lines, 2)
    assert 60 < len(expected) < 300
    assert (
        collect_sorted_rows(
            find_original_lines(
                make_six_line_documents(spark, lines), min_length=8, tile_lines=1
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    notice = "All rights are reserved 2024"
    long_line = " ".join(generate_words(1, 30_000))
    rows = [
        (1, f"{notice}\n\nyes\n\n{notice}", "a", 9),
        (2, f"yet\n{notice[:-1]}5\n \nyes", None, 9),
        (3, notice, "c", 9),
        (3, notice, "c", 9),
        (4, None, "d", 9),
        (5, "", "e", 9),
        (6, f"{long_line}\n!{long_line}", "f", 9),
        (None, notice, "g", 9),
    ]
    result_df = remove_repeated_lines(
        make_dataframe(spark, f"{DOCS_SCHEMA}, removed string, n_lines int", rows)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "removed",
        "n_lines",
        "removed_lines",
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert collect_sorted_rows(result_df) == [
        (1, f"{notice}\n\nyes\n", "a", 5, 1),
        (2, "yet\n ", None, 4, 2),
        (3, "", "c", 1, 1),
        (4, None, "d", 0, 0),
        (5, "", "e", 1, 0),
        (6, long_line, "f", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_dataframe(spark, DOCS_SCHEMA, [])).isEmpty()
