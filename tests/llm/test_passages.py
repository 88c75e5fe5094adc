"""Test passage deduplication against a brute-force search over all sliding frames."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retailrec import runtime
from retailrec.llm import queries, variants
from retailrec.llm.arrays import mix64, sizes_to_offsets, find_true_runs
from retailrec.llm.compact_windows import compact_windows, compare_frames
from retailrec.llm.passages import PassageDedupConfig, remove_repeated_passages
from retailrec.llm.tables import read_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    meets_jaccard_threshold,
    make_documents,
    replace_random_words,
    generate_words,
    build_shingles,
    tokenize,
)
from tests.support import make_dataframe, collect_sorted_rows


def cut_words(row):
    return {
        n
        for passage in row.passages
        for n in range(passage.start_word, passage.end_word)
    }


@pytest.mark.parametrize("vocabulary", [1, 3, 10**9])
def test_compact_windows_cover_each_frame_once_with_its_min_hash(vocabulary):
    offsets = sizes_to_offsets([0, 300, 9, 10, 2_000, 3])
    span = 10
    hashes = mix64(
        np.random.default_rng(1).integers(1, vocabulary + 1, offsets[-1], np.uint64)
    )
    frame_starts = []
    for text_index, window in zip(*compact_windows(hashes, offsets, span), strict=True):
        centre = offsets[text_index] + window["centre"]
        for start in range(centre - window["far"], centre - window["near"] + 1):
            assert hashes[centre] == hashes[start : start + span].min()
            frame_starts.append(start)
    assert sorted(frame_starts) == [
        n for a, b in pairwise(offsets) for n in range(a, b - span + 1)
    ]


def test_frames_are_compared_as_sets_within_segment_boundaries():
    rng = np.random.default_rng(0)
    sizes = np.array([4, 30, 5, 200])
    left = rng.integers(0, 9, sizes.sum())
    right = np.where(rng.random(len(left)) < 0.8, left, rng.integers(0, 12, len(left)))
    expected = []
    for start, end in pairwise(sizes_to_offsets(sizes)):
        for pos in range(start, end):
            a = list(left[pos : pos + 4])
            b = list(right[pos : pos + 4])
            is_full = pos + 4 <= end
            is_similar = is_full and meets_jaccard_threshold(set(a), set(b))
            expected.append(
                (is_full and a == b, is_similar, left[pos] in right[start:end])
            )
    assert (
        list(zip(*compare_frames(left, right, sizes, 4, 75), strict=True)) == expected
    )


def test_removes_all_exact_duplicates_and_otherwise_only_near_duplicates(
    spark, retail_dir
):
    docs = read_table(spark, retail_dir, "documents").select("doc_id", "text")
    words_by_doc = {
        doc_id: tokenize(text) for doc_id, text in collect_sorted_rows(docs)
    }
    result = queries.documents_without_repeated_passages(spark, retail_dir)
    result = result.orderBy("doc_id").collect()
    seen_frames = set()
    shingle_index = {}
    exact_word_count = 0
    for row in result:
        words = words_by_doc[row.doc_id]
        frames = [tuple(words[n : n + 50]) for n in range(len(words) - 49)]
        duplicate_starts = [
            start for start, frame in enumerate(frames) if frame in seen_frames
        ]
        exact_positions = {start + k for start in duplicate_starts for k in range(50)}

        def is_near_duplicate(start):
            candidates = {
                (other_id, pos - k)
                for k in range(46)
                for other_id, pos in shingle_index.get(frames[start][k : k + 5], ())
            }
            shingles = build_shingles(frames[start])
            return any(
                meets_jaccard_threshold(
                    shingles, build_shingles(words_by_doc[d][pos : pos + 50])
                )
                for d, pos in candidates
            )

        assert exact_positions <= cut_words(row)
        unmatched = cut_words(row) - exact_positions
        for start in range(len(frames)):
            if not unmatched.isdisjoint(range(start, start + 50)) and is_near_duplicate(
                start
            ):
                unmatched -= set(range(start, start + 50))
        assert not unmatched
        removed = cut_words(row)
        assert tokenize(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert (row.n_words, row.removed_words) == (len(words), len(removed))
        exact_word_count += len(exact_positions)
        seen_frames.update(frames)
        for pos in range(len(words) - 4):
            shingle_index.setdefault(tuple(words[pos : pos + 5]), []).append(
                (row.doc_id, pos)
            )
    assert len(result) == len(words_by_doc) and exact_word_count > 10_000


def test_injected_duplicates_are_removed_at_exact_word_offsets(cluster_like):
    passage = generate_words(1, 120)
    short_passage = generate_words(2, 50)
    fragments = [
        short_passage[n : n + 5] + generate_words(100 + n, 3) for n in range(46)
    ]
    texts = [
        generate_words(10, 30) + passage + generate_words(11, 30),
        generate_words(12, 7) + passage[20:70] + generate_words(13, 90),
        generate_words(14, 60) + passage[20:69] + generate_words(15, 60),
        generate_words(16, 20)
        + passage[:60]
        + ["inserted"]
        + passage[60:]
        + generate_words(17, 20),
        generate_words(18, 60) * 3,
        *(fragment * 9 for fragment in fragments),
        generate_words(19, 10) + short_passage,
        short_passage + generate_words(20, 10),
    ]
    result = remove_repeated_passages(
        make_documents(cluster_like, map(" ".join, texts))
    )
    cuts = {
        row.doc_id: list(map(tuple, row.passages))
        for row in result.collect()
        if row.passages
    }
    assert cuts == {1: [(7, 57, 0)], 3: [(20, 141, 0)], 52: [(0, 50, 51)]}


def brute_force_near_duplicates(texts):
    """Yield each text's word positions to remove, checking all alignments with earlier texts."""
    shingles = [list(zip(*(words[offset:] for offset in range(5)))) for words in texts]
    frames = [
        [set(doc_shingles[n : n + 46]) for n in range(len(doc_shingles) - 45)]
        for doc_shingles in shingles
    ]
    shingle_index = {}
    for doc_id, doc_shingles in enumerate(shingles):
        removed = set()
        alignments = {
            (d, pos - n)
            for n, shingle in enumerate(doc_shingles)
            for d, pos in shingle_index.get(shingle, ())
        }
        for other_id, shift in alignments:
            aligned_frames = dict(enumerate(frames[other_id], -shift))
            is_similar = [
                meets_jaccard_threshold(f, aligned_frames.get(n, set()))
                for n, f in enumerate(frames[doc_id])
            ]
            for start, stop in zip(
                *find_true_runs(np.array(is_similar, bool)), strict=True
            ):
                shared = [
                    n
                    for n in range(start, stop + 45)
                    if doc_shingles[n] in shingles[other_id]
                ]
                if shared[-1] - shared[0] >= 45:
                    removed.update(range(shared[0], shared[-1] + 5))
        for n, shingle in enumerate(doc_shingles):
            shingle_index.setdefault(shingle, []).append((doc_id, n))
        yield removed


@pytest.mark.parametrize("block_size", [variants.BLOCK_SIZE, 16])
def test_removes_near_duplicates_of_any_earlier_document(
    cluster_like, monkeypatch, block_size
):
    monkeypatch.setattr(variants, "BLOCK_SIZE", block_size)
    # Synthetic form letters, successive revisions and partial quotes.
    template = generate_words(1, 60)
    quoted = generate_words(2, 70)
    revisions = [generate_words(3, 150)]
    letters = [
        [*template[:20], f"town{n % 9}", *template[21:38], f"no{n}", *template[39:]]
        for n in range(70)
    ]
    for n in range(40):
        revisions.append(replace_random_words(revisions[-1], n, 3))
    quotes = [quoted[n : n + 20] + generate_words(100 + n, 50) for n in range(0, 51, 5)]
    texts = [
        *letters,
        *revisions,
        *quotes,
        quoted,
        quoted,
        [*quoted[:35], "also", *quoted[35:]],
    ]
    result = remove_repeated_passages(
        make_documents(cluster_like, map(" ".join, texts))
    )
    expected = list(brute_force_near_duplicates(texts))
    assert sum(map(bool, expected[:70])) == 61 and len(expected[-1]) == 71
    assert [cut_words(row) for row in result.orderBy("doc_id").collect()] == expected


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(1, 100_000))
    repetitive_text = "la " * 5_000
    texts = [
        None,
        "",
        long_text,
        f" Start\n{long_text.title()}\nend ".replace("É", "é"),
        repetitive_text,
        repetitive_text,
    ]
    rows = [(n, text, "clash") for n, text in enumerate(texts)]
    docs = make_dataframe(
        spark,
        f"{DOCS_SCHEMA}, passages string",
        [*rows, rows[2], (None, long_text, None)],
    )
    assert collect_sorted_rows(remove_repeated_passages(docs).drop("passages")) == [
        (0, None, 0, 0, False),
        (1, "", 0, 0, False),
        (2, long_text, 100_000, 0, True),
        (3, " Start\nend ", 100_002, 100_000, True),
        (4, repetitive_text, 5_000, 0, True),
        (5, "", 5_000, 5_000, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_dataframe(spark, DOCS_SCHEMA, [])).isEmpty()


def test_intermediate_shingle_tables_are_deleted_after_use(spark, tmp_path):
    (tmp_path / "other.txt").write_text("stays")
    # Synthetic form letters.
    template = generate_words(1, 60)
    letters = [
        [*template[:20], f"town{n % 9}", *template[21:38], f"no{n}", *template[39:]]
        for n in range(30)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
        result = remove_repeated_passages(make_documents(spark, map(" ".join, letters)))
    assert list(map(cut_words, result.orderBy("doc_id").collect())) == list(
        brute_force_near_duplicates(letters)
    )
    remaining_columns = {
        name
        for file in tmp_path.glob("*/*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "cuts" in remaining_columns and remaining_columns.isdisjoint(
        {"uncopied", "shingles"}
    )
    assert (tmp_path / "other.txt").exists()


def test_candidates_sharing_only_one_line_are_pruned_before_frame_comparison(
    monkeypatch,
):
    # Synthetic shingles: all segments share 20, and each tile's last segment duplicates its first.
    shingles = np.random.default_rng(0).integers(1, 2**62, (3, 300, 100))
    shingles[:, :, 40:60] = np.arange(1, 21)
    shingles[:, -1] = shingles[:, 0]
    base_row = {"block": 0, "part": 0, "start": 0, "offset": 0}
    rows = [
        {
            **base_row,
            "site": site,
            "doc_id": doc_id,
            "shingles": segment.tobytes(),
            "words": words,
        }
        for site, tile in enumerate(shingles)
        for doc_id, segment in enumerate(tile)
        for words in (None, [50])
    ]
    pair_counts, original = [], variants._widest_cuts
    monkeypatch.setattr(
        variants,
        "_widest_cuts",
        lambda *args: pair_counts.append(len(args[0])) or original(*args),
    )
    batches = variants._compare_tiles(
        pa.Table.from_pylist(rows).to_batches(97), PassageDedupConfig()
    )
    cuts = [tuple(cut.values()) for batch in batches for cut in batch.to_pylist()]
    assert cuts == [(299, 0, 104, 0)] * 3
    assert sum(pair_counts) == 3


def test_removes_all_duplicates_in_tile_with_thousands_of_similar_pairs():
    # Synthetic shingles, identical in every document.
    base_row = {"site": 0, "block": 0, "part": 0, "start": 0, "offset": 0}
    base_row["shingles"] = np.arange(1, 101).tobytes()
    rows = [
        {**base_row, "doc_id": doc_id, "words": words}
        for doc_id in range(120)
        for words in (None, [50])
    ]
    (batch,) = variants._compare_tiles(
        pa.Table.from_pylist(rows).to_batches(), PassageDedupConfig()
    )
    cuts = [tuple(cut.values()) for cut in batch.to_pylist()]
    assert cuts == [(doc_id, 0, 104, 0) for doc_id in range(1, 120)]


def test_line_repeated_within_frame_counts_once_in_candidate_filter(monkeypatch):
    # Synthetic data: a 20-shingle line alternates with 5 others. The last document is a duplicate.
    shingles = np.random.default_rng(0).integers(1, 2**62, (50, 5, 25))
    shingles[:, :, :20] = np.arange(1, 21)
    shingles[-1] = shingles[30]
    base_row = {"site": 0, "block": 0, "part": 0, "start": 0, "offset": 0}
    rows = [
        {**base_row, "doc_id": doc_id, "shingles": segment.tobytes(), "words": words}
        for doc_id, segment in enumerate(shingles)
        for words in (None, [50])
    ]
    compared_sizes = []
    original = variants.compare_frames
    monkeypatch.setattr(
        variants,
        "compare_frames",
        lambda *args: compared_sizes.extend(args[2]) or original(*args),
    )
    (batch,) = variants._compare_tiles(
        pa.Table.from_pylist(rows).to_batches(), PassageDedupConfig()
    )
    assert [tuple(cut.values()) for cut in batch.to_pylist()] == [(49, 0, 129, 30)]
    assert len(compared_sizes) == 1


def test_candidates_with_overlap_shorter_than_frame_are_pruned_early(monkeypatch):
    # Synthetic data: all segments repeat an 8-shingle line over 45 positions, so their frames are
    # similar, but only the last segment extends it to the 46 positions of a full frame.
    shingles = np.random.default_rng(0).integers(9, 2**62, (60, 100))
    shingles[:, 30:75] = 1 + np.arange(45) % 8
    shingles[-1, 75] = 6
    base_row = {"site": 0, "block": 0, "part": 0, "start": 0, "offset": 0}
    rows = [
        {**base_row, "doc_id": doc_id, "shingles": segment.tobytes(), "words": words}
        for doc_id, segment in enumerate(shingles)
        for words in (None, [50])
    ]
    pair_counts, original = [], variants._widest_cuts
    monkeypatch.setattr(
        variants,
        "_widest_cuts",
        lambda *args: pair_counts.append(len(args[0])) or original(*args),
    )
    (batch,) = variants._compare_tiles(
        pa.Table.from_pylist(rows).to_batches(), PassageDedupConfig()
    )
    assert [tuple(cut.values()) for cut in batch.to_pylist()] == [(59, 30, 80, 0)]
    assert sum(pair_counts) == 59
