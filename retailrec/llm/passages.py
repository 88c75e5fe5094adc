"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Documents are tokenised into word shingles. A *frame* is a sliding window of shingles with the
minimum passage length.

1. For each hash function, group a document's frames into compact windows.
2. Join each window to the earliest window with the same min-hash, its *source*. A passage shared
   by millions of documents therefore costs one row per window rather than one per pair.
3. Within each document, join the window intervals across hash functions. A frame is a candidate
   match for a source if enough of its min-hashes first occur in that source or earlier.
4. Verify each candidate by comparing its full shingle set with the aligned source frame.
5. A frame's min-hashes may each first occur in a different document, none of which contains the
   whole frame. Frames that share all their min-hashes but equal no source are therefore also
   matched by fingerprint, which guarantees that no exact duplicate is missed.
6. A near duplicate consists mostly of shingles seen in earlier documents, and starts and ends with
   one. Check the remaining words in such spans against all earlier documents that share their
   min-hashes; see ``variants``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from retailrec.llm.arrays import (
    coverage_mask,
    fields,
    mix64,
    sizes_to_offsets,
    parent_indices,
    build_list_array,
    build_binary_array,
    concat_ranges,
    unpack_binary_array,
    find_true_runs,
    iter_text_chunks,
    unpack_list_array,
)
from retailrec.llm.compact_windows import (
    MAX_SPAN,
    WINDOW,
    compact_windows,
    compare_frames,
    count_distinct_per_frame,
    find_matching_shingle_spans,
)
from retailrec.llm.parcels import by_document, group_by_shard, deserialise_entries
from retailrec.llm.recurring_keys import find_recurring_keys
from retailrec.llm.tables import select_id_and_text, join_by_id, deduplicate_by_id
from retailrec.llm.variants import find_variant_cuts
from retailrec.llm.window_sources import find_shared_windows
from retailrec.llm.words import BASE, SECOND_BASE, KarpRabin, Words, find_word_starts
from retailrec.operators.joins import join_dimension
from retailrec.operators.search.tally import find_run_starts
from retailrec.runtime import eager_shuffle_cleanup, stage, temporary
from retailrec.settings import SEED

_NO_SOURCE = np.iinfo(np.int64).max
_CANDIDATE_FIELDS = ("source", "start", "source_start", "length")
_PASSAGE_FIELDS = ("start_word", "end_word", "source_id")
_RANGE_FIELDS = ("start", "end")
_SHINGLE_FIELDS = ("place", "shingle")
_CHUNK_WORDS = 1 << 17
_CHUNK_FRAMES = 1 << 15


@dataclass(frozen=True)
class PassageDedupConfig:
    """Match thresholds and MinHash settings for passage deduplication.

    Attributes:
        min_words: Number of words per frame, and the minimum length of a removed passage.
        percent: Minimum Jaccard similarity, in percent, for two frames' shingle sets to match.
        shingle_words: Number of words per shingle.
        hashes: Number of hash functions.
        min_collisions: Minimum number of min-hashes a candidate must share. With the defaults,
            recall is 99.6% for a single frame exactly at the similarity threshold.
        seed: Random seed for the hash functions.
    """

    min_words: int = 50
    percent: int = 75
    shingle_words: int = 5
    hashes: int = 8
    min_collisions: int = 3
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.span <= MAX_SPAN:
            raise ValueError(
                f"A frame must have 1 to {MAX_SPAN} shingles, not {self.span}"
            )
        if not 1 <= self.min_collisions <= self.hashes or not 0 < self.percent <= 100:
            raise ValueError(
                "min_collisions must lie from 1 to hashes, and percent in (0, 100]"
            )

    @property
    def span(self) -> int:
        """Number of shingles per frame."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a lower ID.

    Words are split on ASCII whitespace, with A-Z lower-cased. Duplicates within a single document
    are kept. Null texts and texts shorter than a frame are unchanged. Null and duplicate IDs are
    handled by ``deduplicate_by_id``, and other columns are ignored.

    Returns:
        One row per document with ``doc_id``, the remaining ``text``, ``n_words`` (before removal),
        ``removed_words`` and the removed ``passages``. Each passage is a half-open range of word
        indices with the lowest ``source_id`` found for it. ``repeated`` is true if the document
        had a passage removed or is the source of one.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = deduplicate_by_id(select_id_and_text(docs))
        shared_windows, windows = find_shared_windows(
            texts, partial(_compute_windows, rules=rules)
        )
        with temporary(
            _verify_candidates(_find_candidates(shared_windows, rules), texts, rules)
        ) as verified:
            cuts = verified.select("doc_id", inline("cuts"))
            cuts = _listed(cuts.union(_find_exact_match_cuts(verified, rules)))
            unresolved = _find_unresolved_words(verified, cuts, rules)
        if not unresolved.isEmpty():
            variant_cuts = find_variant_cuts(
                unresolved, shared_windows, windows, texts, rules
            )
            cuts = _listed(cuts.select("doc_id", inline("cuts")).union(variant_cuts))
    sources = cuts.select(explode("cuts.source_id").alias("doc_id")).distinct()
    flagged_docs = cuts.join(sources, "doc_id", "full").withColumn(
        "repeated", lit(True)
    )
    schema = f"""doc_id long, text string, n_words long, removed_words long,
        passages {_struct_array_ddl(_PASSAGE_FIELDS)}, repeated boolean"""
    return join_by_id(texts, flagged_docs, "left").mapInArrow(_apply_cuts, schema)


def _find_candidates(shared_windows: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return each document's ``candidates`` to verify and two lists of frame ranges.

    ``shared`` frames share all their min-hashes with other documents; ``colliding`` frames share
    at least ``min_collisions``.
    """
    shards = group_by_shard(
        shared_windows.select("doc_id", "window", "source", "source_window"),
        by_document,
    )
    schema = f"""doc_id long, candidates {_struct_array_ddl(_CANDIDATE_FIELDS)}, shared {_struct_array_ddl(_RANGE_FIELDS)},
        colliding {_struct_array_ddl(_RANGE_FIELDS)}"""
    candidate_docs = shards.applyInArrow(
        lambda shard: _join_intervals(shard, rules), schema
    )
    return stage(candidate_docs.filter(size("colliding") > 0))


def _verify_candidates(
    candidate_docs: DataFrame, texts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return each document's verified ``cuts`` and the fingerprints of its unresolved ``frames``.

    Only the source slice that a candidate needs is shuffled to the candidate's document.
    ``copied`` covers the shingles of frames that match a source exactly, ``uncopied`` lists the
    other shingles of ``colliding`` frames, and ``echoes`` lists the uncopied shingles that can
    occur twice within a frame.
    """
    candidates = candidate_docs.select("doc_id", inline("candidates"))
    sources = join_by_id(
        texts, candidates.select(col("source").alias("doc_id")).distinct()
    )
    schema = "source long, shingles array<long>"
    sources = sources.mapInArrow(partial(_compute_shingles, rules=rules), schema)
    slice_col = F.slice("shingles", col("source_start") + 1, col("length")).alias(
        "shingles"
    )
    slices = join_dimension(candidates, sources, "source").select(
        "doc_id", struct("source", "start", slice_col).alias("stretch")
    )
    slices = slices.groupBy("doc_id").agg(collect_list("stretch").alias("stretches"))
    joined = join_by_id(
        join_by_id(texts, candidate_docs.drop("candidates")), slices, "left"
    )
    keyed_positions_ddl = (
        f"struct<places {_struct_array_ddl(_RANGE_FIELDS)}, keys binary>"
    )
    schema = f"""doc_id long, cuts {_struct_array_ddl(_PASSAGE_FIELDS)}, frames {keyed_positions_ddl}, n_shingles long,
        colliding {_struct_array_ddl(_RANGE_FIELDS)}, copied {_struct_array_ddl(_RANGE_FIELDS)}, uncopied {keyed_positions_ddl},
        echoes {_struct_array_ddl(_SHINGLE_FIELDS)}"""
    return joined.mapInArrow(partial(_verify_batches, rules=rules), schema)


def _filter_seen_earlier(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in an earlier document, adding the lowest such ID as ``first``."""
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        count("*").alias("count"),
    )
    duplicate_keys = stage(key_stats.filter(col("first") < col("last")))
    return join_dimension(df, duplicate_keys, key, counts="count").filter(
        col("doc_id") > col("first")
    )


def _find_exact_match_cuts(verified: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return a cut for each unresolved frame with an exact match in an earlier document."""
    recurring_keys = find_recurring_keys(verified.select("doc_id", "frames.*"), "rest")
    frames = recurring_keys.select(
        "doc_id", "place", struct("key", "rest").alias("print")
    )
    duplicates = _filter_seen_earlier(stage(frames, "zstd"), "print")
    return duplicates.select("doc_id", "place", col("place") + rules.min_words, "first")


def _find_unresolved_words(
    verified: DataFrame, cuts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return each document's uncut ``words`` in possible near duplicates, and their ``frames``."""
    seen = find_recurring_keys(verified.select("doc_id", "uncopied.*")).filter("seen")
    seen = seen.select("doc_id", "place").repartition("doc_id")
    seen = seen.groupBy("doc_id").agg(collect_list("place").alias("seen"))
    joined = join_by_id(verified.drop("cuts", "frames", "uncopied"), seen, "left")
    joined = join_by_id(
        joined.filter(isnotnull("seen") | (size("copied") > 0)), cuts, "left"
    )
    schema = (
        f"doc_id long, words array<long>, frames {_struct_array_ddl(_RANGE_FIELDS)}"
    )
    unresolved = joined.mapInArrow(partial(_find_removable_words, rules=rules), schema)
    return stage(unresolved.filter(size("words") > 0))


def _listed(cuts: DataFrame) -> DataFrame:
    """Aggregate to one row per document with a sorted ``cuts`` array."""
    sorted_cuts = sort_array(collect_list(struct(*_PASSAGE_FIELDS))).alias("cuts")
    return stage(cuts.groupBy("doc_id").agg(sorted_cuts))


def _struct_array_ddl(field_names: tuple[str, ...]) -> str:
    """Return the Spark DDL type for an array of structs whose fields are all longs."""
    return f"array<struct<{', '.join(f'{name} long' for name in field_names)}>>"


def _build_struct_lists(
    rows: list[list[tuple]], field_names: tuple[str, ...]
) -> pa.Array:
    """Build an Arrow list array of structs whose fields are all int64."""
    return pa.array(rows, pa.list_(pa.struct(dict.fromkeys(field_names, pa.int64()))))


def _compute_windows(
    chunk: pa.RecordBatch, rules: PassageDedupConfig
) -> Iterator[np.ndarray]:
    """Yield the chunk's (min-hash, document ID, window) rows for each hash function."""
    salts = np.random.default_rng(rules.seed).integers(
        0, 2**64, rules.hashes, np.uint64
    )
    offsets, shingles = Words.between_blanks(chunk["text"]).shingles(
        rules.shingle_words
    )
    for hash_idx, salt in enumerate(salts):
        hashes = shingles * (salt | 1)
        doc_idx, windows = compact_windows(hashes, offsets, rules.span)
        windows["function"] = hash_idx
        min_hashes = mix64(hashes[offsets[doc_idx] + windows["centre"]]).view(np.int64)
        yield np.column_stack(
            [min_hashes, chunk["doc_id"].to_numpy()[doc_idx], windows.view(np.int64)]
        )


def _join_intervals(shard: pa.Table, rules: PassageDedupConfig) -> pa.Table:
    """Build ``_find_candidates`` rows from a shard of (ID, window, source, source window) rows."""
    entries = deserialise_entries(shard, 4)
    order = np.argsort(entries[:, 0])
    sizes = np.diff(find_run_starts(entries[:, 0][order]), append=len(order))
    meets_threshold = sizes >= rules.min_collisions
    if not meets_threshold.any():
        return pa.table({})
    collisions = entries.take(order[np.repeat(meets_threshold, sizes)], axis=0).T.copy()
    doc_offsets = sizes_to_offsets(sizes[meets_threshold])
    extents = (
        np.maximum.reduceat(collisions[1].view(WINDOW)["centre"], doc_offsets[:-1]) + 1
    )
    chunk_starts = find_run_starts(sizes_to_offsets(extents)[:-1] // _CHUNK_FRAMES)
    return pa.Table.from_batches(
        _build_candidate_batch(
            collisions[:, doc_offsets[low] : doc_offsets[high]],
            sizes_to_offsets(extents[low:high]),
            rules,
        )
        for low, high in pairwise([*chunk_starts.tolist(), len(extents)])
    )


def _build_candidate_batch(
    collisions: np.ndarray, offsets: np.ndarray, rules: PassageDedupConfig
) -> pa.RecordBatch:
    """Build a batch of ``_find_candidates`` rows, given the documents' frame ``offsets``."""
    doc_ids, windows, source_ids, source_windows = collisions
    windows, source_windows, doc_starts = (
        windows.view(WINDOW),
        source_windows.view(WINDOW),
        find_run_starts(doc_ids),
    )
    doc_idx = parent_indices(np.diff(doc_starts, append=len(doc_ids)))
    has_candidate, counts = _count_collisions(
        doc_idx, windows, source_ids, offsets, rules
    )
    selected = np.flatnonzero(has_candidate & (source_ids != doc_ids))
    aligned_doc_idx, *aligned = _align_windows(
        *(
            column[selected]
            for column in (doc_idx, windows, source_ids, source_windows)
        ),
        rules.span,
    )
    bounds = np.searchsorted(aligned_doc_idx, np.arange(len(offsets)))
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_starts],
            "candidates": build_list_array(
                bounds, pa.StructArray.from_arrays(aligned, _CANDIDATE_FIELDS)
            ),
            "shared": _mask_to_ranges(counts == rules.hashes, offsets),
            "colliding": _mask_to_ranges(counts >= rules.min_collisions, offsets),
        }
    )


def _count_collisions(
    doc_idx: np.ndarray,
    windows: np.ndarray,
    source_ids: np.ndarray,
    offsets: np.ndarray,
    rules: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of shared windows containing a candidate, and each frame's collision count.

    A source can only collide with a frame in windows whose own source ID is the same or lower.
    """
    sizes = windows["far"].astype(np.int64) - windows["near"] + 1
    frames = concat_ranges(offsets[doc_idx] + windows["centre"] - windows["far"], sizes)
    frame_sources = np.full((offsets[-1], rules.hashes), _NO_SOURCE)
    frame_sources[frames, np.repeat(windows["function"], sizes)] = np.repeat(
        source_ids, sizes
    )
    frame_sources.sort(axis=1)
    min_source_per_frame = frame_sources[frames, rules.min_collisions - 1]
    min_source_per_window = np.minimum.reduceat(
        min_source_per_frame, sizes_to_offsets(sizes)[:-1]
    )
    return min_source_per_window <= source_ids, (frame_sources != _NO_SOURCE).sum(
        axis=1
    )


def _align_windows(
    doc_idx: np.ndarray,
    windows: np.ndarray,
    source_ids: np.ndarray,
    source_windows: np.ndarray,
    span: int,
) -> list[np.ndarray]:
    """Align colliding windows by centre, intersect them and merge contiguous ranges."""
    first = (
        windows["centre"] - np.minimum(windows["far"], source_windows["far"])
    ).astype(np.int64)
    last = windows["centre"] - np.maximum(windows["near"], source_windows["near"])
    shift = source_windows["centre"] - windows["centre"]
    rows = np.column_stack([doc_idx, source_ids, shift, first, last + span])[
        first <= last
    ]
    if not len(rows):
        return list(rows.T)
    doc, source, shift, start, end = rows[np.lexsort(rows.T[::-1])].T
    # Offset each (doc, source, shift) group past the previous one so that a single running
    # maximum works for all groups.
    group_offsets = sizes_to_offsets(np.diff([doc, source, shift]).any(axis=0)) << 32
    max_end = np.maximum.accumulate(end + group_offsets)
    run_starts = np.flatnonzero(
        np.append(True, (start + group_offsets)[1:] > max_end[:-1])
    )
    lengths = np.maximum.reduceat(end, run_starts) - start[run_starts]
    return [
        doc[run_starts],
        source[run_starts],
        start[run_starts],
        (start + shift)[run_starts],
        lengths,
    ]


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        offsets, shingles = Words.between_blanks(chunk["text"]).shingles(
            rules.shingle_words
        )
        shingle_lists = build_list_array(offsets, shingles.view(np.int64))
        yield pa.record_batch({"source": chunk["doc_id"], "shingles": shingle_lists})


def _verify_batches(
    batches: Iterable[pa.RecordBatch], rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        offsets, shingles = Words.between_blanks(chunk["text"]).shingles(
            rules.shingle_words
        )
        doc_offsets, slices = unpack_list_array(chunk["stretches"])
        bounds, source_shingles = unpack_list_array(slices.field("shingles"))
        (source_ids, starts), sizes = fields(slices, "source", "start"), np.diff(bounds)
        doc_starts = offsets[parent_indices(np.diff(doc_offsets))]
        positions = concat_ranges(doc_starts + starts, sizes)
        candidate_shingles = shingles[positions].view(np.int64)
        exact_matches, *near_matches = compare_frames(
            candidate_shingles,
            source_shingles.to_numpy(),
            sizes,
            rules.span,
            rules.percent,
        )

        first, last = find_matching_shingle_spans(*near_matches, rules.span)
        slice_idx = np.searchsorted(bounds, first, "right") - 1
        start = positions[first] - doc_starts[slice_idx]
        end = start + last - first + rules.shingle_words
        passages = pa.StructArray.from_arrays(
            [start, end, source_ids[slice_idx]], _PASSAGE_FIELDS
        )
        cuts = build_list_array(np.searchsorted(slice_idx, doc_offsets), passages)

        is_exact_match = np.zeros(len(shingles), bool)
        is_exact_match[positions[exact_matches]] = True
        is_unresolved = _ranges_to_mask(chunk["shared"], offsets) & ~is_exact_match
        is_copied = _frame_coverage_mask(is_exact_match, rules.span)
        is_colliding = _frame_coverage_mask(
            _ranges_to_mask(chunk["colliding"], offsets), rules.span
        )
        is_uncopied = is_colliding & ~is_copied
        uncopied_positions = np.flatnonzero(is_uncopied)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "cuts": cuts,
                "frames": _pack_keyed_positions(
                    is_unresolved,
                    _fingerprint_frames(shingles, is_unresolved, rules.span),
                    offsets,
                ),
                "n_shingles": np.diff(offsets),
                "colliding": chunk["colliding"],
                "copied": _mask_to_ranges(is_copied, offsets),
                "uncopied": _pack_keyed_positions(
                    is_uncopied, shingles[uncopied_positions], offsets
                ),
                "echoes": _shingles_at(
                    _find_local_repeats(uncopied_positions, shingles, rules.span),
                    shingles,
                    offsets,
                ),
            }
        )


def _pack_keyed_positions(
    mask: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> pa.StructArray:
    """Pack each text's selected positions (``places``) and ``keys`` for ``find_recurring_keys``."""
    bounds = np.searchsorted(np.flatnonzero(mask), offsets)
    columns = [_mask_to_ranges(mask, offsets), build_binary_array(bounds, keys)]
    return pa.StructArray.from_arrays(columns, ["places", "keys"])


def _shingles_at(
    positions: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the (``place``, ``shingle``) structs at the sorted positions, grouped by text."""
    bounds, local_positions = _split_positions_by_text(positions, offsets)
    columns = [local_positions, shingles[positions].view(np.int64)]
    return build_list_array(
        bounds, pa.StructArray.from_arrays(columns, _SHINGLE_FIELDS)
    )


def _find_local_repeats(
    positions: np.ndarray, shingles: np.ndarray, span: int
) -> np.ndarray:
    """Filter sorted positions to those sharing a shingle with another less than a frame away."""
    positions = positions[np.argsort(shingles[positions], kind="stable")]
    repeat_idx = np.flatnonzero(
        (np.diff(shingles[positions]) == 0) & (np.diff(positions) < span)
    )
    return np.union1d(positions[repeat_idx], positions[repeat_idx + 1])


def _ranges_to_mask(
    range_lists: pa.ListArray,
    offsets: np.ndarray,
    field_names: tuple[str, ...] = _RANGE_FIELDS,
) -> np.ndarray:
    """Convert per-text lists of ranges to a boolean mask over the concatenated texts."""
    doc_offsets, ranges = unpack_list_array(range_lists)
    bounds = offsets[parent_indices(np.diff(doc_offsets))] + np.stack(
        fields(ranges, *field_names)
    )
    return coverage_mask(*bounds, offsets[-1])


def _mask_to_ranges(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a boolean mask to per-text lists of ranges; the inverse of ``_ranges_to_mask``."""
    starts, ends = find_true_runs(np.insert(mask, offsets[1:], False))
    offsets = offsets + np.arange(len(offsets))
    bounds = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(bounds))
    return build_list_array(
        bounds,
        pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], _RANGE_FIELDS
        ),
    )


def _split_positions_by_text(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted global positions by text, returning list offsets and text-relative positions."""
    bounds = np.searchsorted(positions, offsets)
    return bounds, positions - np.repeat(offsets[:-1], np.diff(bounds))


def _frame_coverage_mask(is_start: np.ndarray, span: int) -> np.ndarray:
    """Return a mask of the positions covered by the frames flagged in ``is_start``."""
    starts, stops = find_true_runs(is_start)
    return coverage_mask(starts, stops + span - 1, len(is_start))


def _count_ahead(mask: np.ndarray, width: int) -> np.ndarray:
    """Count true values in the sliding window of size ``width`` starting at each position."""
    prefix_sums = sizes_to_offsets(np.append(mask, np.zeros(width, bool)))
    return prefix_sums[width:-1] - prefix_sums[: len(mask)]


def _find_removable_words(
    batches: Iterable[pa.RecordBatch], rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the extra words that would be cut if one source had all previously seen shingles."""
    for batch in batches:
        extents = batch["n_shingles"].to_numpy() + rules.shingle_words
        chunk_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(extents)[:-1] // _CHUNK_WORDS, prepend=-1)
        )
        for low, high in pairwise([*chunk_starts.tolist(), len(batch)]):
            chunk = batch[low:high]
            offsets = sizes_to_offsets(extents[low:high])
            is_seen = _ranges_to_mask(chunk["copied"], offsets)
            doc_offsets, seen = unpack_list_array(chunk["seen"])
            is_seen[offsets[parent_indices(np.diff(doc_offsets))] + seen.to_numpy()] = (
                True
            )
            doc_offsets, local_repeats = unpack_list_array(chunk["echoes"])
            positions, shingles = fields(local_repeats, "place", "shingle")
            positions = offsets[parent_indices(np.diff(doc_offsets))] + positions
            is_new = ~is_seen[positions]
            is_unique_new = ~is_seen
            is_unique_new[positions] = False
            new_counts = count_distinct_per_frame(
                shingles[is_new], positions[is_new], rules.span, offsets[-1]
            )
            new_counts += _count_ahead(is_unique_new, rules.span)
            seen_counts = _count_ahead(is_seen, rules.span)
            is_candidate = _ranges_to_mask(chunk["colliding"], offsets)
            is_candidate &= 100 * seen_counts >= rules.percent * (
                seen_counts + new_counts
            )

            first, last = find_matching_shingle_spans(is_candidate, is_seen, rules.span)
            is_unresolved = coverage_mask(
                first, last + rules.shingle_words, offsets[-1]
            )
            is_unresolved &= ~_ranges_to_mask(
                chunk["cuts"], offsets, _PASSAGE_FIELDS[:2]
            )
            frames = _mask_to_ranges(
                is_candidate & (_count_ahead(is_unresolved, rules.min_words) > 0),
                offsets,
            )
            words = build_list_array(
                *_split_positions_by_text(np.flatnonzero(is_unresolved), offsets)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "words": words, "frames": frames}
            )


def _fingerprint_frames(
    shingles: np.ndarray, is_start: np.ndarray, span: int
) -> np.ndarray:
    """Return the 128-bit fingerprint of each flagged frame as two 64-bit halves."""
    is_covered = _frame_coverage_mask(is_start, span)
    covered_shingles = shingles[is_covered]
    frame_starts = np.flatnonzero(is_start[is_covered])
    return np.column_stack(
        [
            KarpRabin(covered_shingles, base).of(frame_starts, span)
            for base in (BASE, SECOND_BASE)
        ]
    )


def _apply_cuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each duplicate passage and its trailing whitespace from the text."""
    for chunk in iter_text_chunks(batches):
        byte_offsets, data = unpack_binary_array(chunk["text"])
        word_offsets, word_starts = find_word_starts(byte_offsets, data)
        doc_offsets, cut_structs = unpack_list_array(chunk["cuts"])
        cuts = np.column_stack(fields(cut_structs, *_PASSAGE_FIELDS)).tolist()
        passages = [
            _merge_overlapping_cuts(cuts[low:high])
            for low, high in pairwise(doc_offsets.tolist())
        ]
        keep_mask = np.ones(len(data), bool)
        removed_bytes = np.zeros(len(chunk), np.int64)
        for row, doc_passages in enumerate(passages):
            starts = word_starts[word_offsets[row] : word_offsets[row + 1]]
            for first, end, _ in doc_passages:
                stop = starts[end] if end < len(starts) else byte_offsets[row + 1]
                keep_mask[starts[first] : stop] = False
                removed_bytes[row] += stop - starts[first]
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (byte_offsets - sizes_to_offsets(removed_bytes), data[keep_mask]),
            ),
        ]
        texts = pa.Array.from_buffers(pa.large_string(), len(chunk), buffers)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.if_else(
                    chunk["text"].is_valid(), texts.cast(chunk["text"].type), None
                ),
                "n_words": np.diff(word_offsets),
                "removed_words": [
                    sum(end - first for first, end, _ in doc_passages)
                    for doc_passages in passages
                ],
                "passages": _build_struct_lists(passages, _PASSAGE_FIELDS),
                "repeated": chunk["repeated"].is_valid(),
            }
        )


def _merge_overlapping_cuts(cuts: list[list[int]]) -> list[tuple[int, int, int]]:
    """Merge overlapping cuts in a sorted list, keeping the lowest source ID."""
    passages: list[tuple[int, int, int]] = []
    for start, end, source in cuts:
        if passages and start < passages[-1][1]:
            start, prev_end, prev_source = passages.pop()
            end = max(end, prev_end)
            source = min(source, prev_source)
        passages.append((start, end, source))
    return passages
