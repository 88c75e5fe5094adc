"""Find near-duplicates of passages that occur with variations in many documents.

The first document with a min-hash may contain only a distant variant or a partial quote. Windows
around *unresolved* words (neither cut nor ruled out) are therefore compared with all earlier
documents that share their min-hashes. Min-hashes that first occur close together form a *site*.
Documents are aligned on the site, so one segment of a document covers many of its windows.
Segments with unresolved words are *queries*, and those they are compared with are *sources*.

For a skewed site, identical sources are deduplicated and the comparisons are split into bounded
tiles. One block of sources is processed first, and the other blocks only receive the words that
remain unresolved. Within a tile, most pairs are pruned before any frames are compared: they share
too few shingles, or their shared shingles do not span a frame. Before a pair is verified, its
frames are recounted using distinct shingles, since repeats inflate the similarity of repetitive text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from retailrec.llm.arrays import (
    fields,
    sizes_to_offsets,
    parent_indices,
    build_list_array,
    concat_ranges,
    unpack_binary_array,
    iter_text_chunks,
    unpack_list_array,
)
from retailrec.llm.compact_windows import (
    compare_frames,
    count_distinct_per_frame,
    find_matching_shingle_spans,
)
from retailrec.llm.tables import join_by_id
from retailrec.llm.words import Words
from retailrec.operators.joins import join_dimension
from retailrec.operators.search.tally import find_run_starts
from retailrec.operators.sieve import KeyBloomFilter
from retailrec.runtime import stage, get_task_count, temporary

if TYPE_CHECKING:
    from retailrec.llm.passages import PassageDedupConfig

# Approximate number of source segments per tile, and approximate limit on its query segments.
BLOCK_SIZE = 512

_SITE_SHINGLES = 128
_SEGMENTS_PER_BATCH = 4_096
_TILE_ROWS_PER_BATCH = 512
_PAIRS_PER_BATCH = 1_024
_TILE_KEY_COLUMNS = ("site", "block", "part")
_SEGMENT_FIELDS = ("site", "shift", "start", "end", "first", "last")
_CUTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start_word", "end_word", "source_id"], pa.int64())
)


def find_variant_cuts(
    unresolved: DataFrame,
    shared: DataFrame,
    windows: DataFrame,
    texts: DataFrame,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Find near-duplicate spans that contain unresolved words.

    Returns ``doc_id``, ``start_word``, ``end_word`` and ``source_id``. ``unresolved`` has each
    document's sorted unresolved ``words`` and the ranges of ``frames`` that could cut them.
    ``shared`` and ``windows`` are the two outputs of ``find_shared_windows``.
    """
    with temporary(
        _build_site_members(unresolved, shared, windows, texts, rules)
    ) as segments:
        return _find_site_cuts(segments, rules)


def _find_site_cuts(segments: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Find and stage cuts from the first block of every site, then from the remaining blocks."""
    is_query = size("words") > 0
    layout = segments.groupBy("site").agg(
        count_distinct(xxhash64("offset", "shingles")).alias("count"),
        ceil(count_if(is_query) / BLOCK_SIZE).alias("parts"),
        (F.count("*") > BLOCK_SIZE).alias("crowded"),
    )
    layout = layout.withColumn("blocks", ceil(col("count") / BLOCK_SIZE))
    layout = stage(layout.filter("crowded").drop("crowded"))
    bloom_filter = KeyBloomFilter(layout, "site")
    skewed = _deduplicate_source_segments(bloom_filter.caught(segments))
    unskewed = (
        bloom_filter.mark(segments, "crowded")
        .filter(~col("crowded"))
        .select(skewed.columns)
    )
    queries = segments.filter(is_query)
    cuts = _find_cuts_in_blocks(
        queries, skewed.union(unskewed), layout, lit(0), lit(0), rules
    )

    layout = layout.filter(col("blocks") > 1)
    if layout.isEmpty():
        return cuts
    cut_words = cuts.select(
        "doc_id", explode(sequence("start_word", col("end_word") - 1))
    )
    cut_words = cut_words.groupBy("doc_id").agg(collect_set("col").alias("cut"))
    remaining = coalesce(array_except("words", "cut"), "words")
    queries = (
        join_by_id(queries, cut_words, "left")
        .withColumn("words", remaining)
        .filter(is_query)
        .drop("cut")
    )
    return cuts.union(
        _find_cuts_in_blocks(queries, skewed, layout, lit(1), col("blocks") - 1, rules)
    )


def _deduplicate_source_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct segment within a site."""
    earliest = F.min(struct("doc_id", "start")).alias("first")
    sources = segments.groupBy("site", "offset", "shingles").agg(earliest)
    return sources.select("*", "first.*").drop("first")


def _context_radius(rules: PassageDedupConfig) -> int:
    """Return the shingle count compared on each side of a centre: a frame plus allowed mismatch."""
    return rules.span + rules.span * (100 - rules.percent) // 100


def _window_centre(window_col: str) -> Column:
    return col(window_col).bitwiseAND(2**32 - 1)


def _build_site_members(
    unresolved: DataFrame,
    shared: DataFrame,
    windows: DataFrame,
    texts: DataFrame,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Extract segments around unresolved windows and earlier occurrences of their min-hashes.

    A segment's ``shingles`` begin at ``start`` in its document and at ``offset`` in its ``site``.
    """
    centre = _window_centre("window")
    source_centre = _window_centre("source_window")
    first, last = (
        centre - shiftright("window", bits).bitwiseAND(255) for bits in (32, 40)
    )
    is_unresolved = exists(
        "frames", lambda frames: (frames.start <= last) & (first < frames.end)
    )
    site = xxhash64("source", floor(source_centre / _SITE_SHINGLES))
    later_windows = KeyBloomFilter(unresolved, "doc_id").caught(
        shared.filter(col("source") < col("doc_id"))
    )
    query_hashes = join_by_id(later_windows, unresolved).filter(is_unresolved)
    query_hashes = query_hashes.groupBy(
        "min_hash", site.alias("site"), source_centre.alias("origin")
    )
    query_hashes = stage(query_hashes.agg(F.max("doc_id").alias("latest")))

    segments = join_dimension(windows, query_hashes, "min_hash").filter(
        col("doc_id") <= col("latest")
    )
    segments = segments.groupBy(
        "doc_id", "site", (col("origin") - centre).alias("shift")
    ).agg(
        greatest(F.min(centre) - _context_radius(rules), lit(0)).alias("start"),
        (F.max(centre) + _context_radius(rules) + 1).alias("end"),
        F.min(first).alias("first"),
        F.max(last).alias("last"),
    )
    segment_list = collect_list(struct(*_SEGMENT_FIELDS)).alias("stretches")
    segments = stage(segments.groupBy("doc_id").agg(segment_list))
    docs = join_by_id(join_by_id(texts, segments), unresolved.drop("frames"), "left")
    schema = "site long, offset long, doc_id long, start long, shingles binary, words array<long>"
    return docs.mapInArrow(partial(_extract_segments, rules=rules), schema)


def _extract_segments(
    batches: Iterable[pa.RecordBatch], rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokenized = Words.between_blanks(chunk["text"])
        shingle_offsets, shingles = tokenized.shingles(rules.shingle_words)
        doc_offsets, words = unpack_list_array(chunk["words"])
        unresolved_positions = (
            tokenized.offsets[parent_indices(np.diff(doc_offsets))] + words.to_numpy()
        )
        doc_offsets, segments = unpack_list_array(chunk["stretches"])
        segment_fields = np.stack(
            [parent_indices(np.diff(doc_offsets)), *fields(segments, *_SEGMENT_FIELDS)]
        )
        doc_shingles = np.split(shingles, shingle_offsets[1:-1])
        for i in range(0, len(segments), _SEGMENTS_PER_BATCH):
            doc_idx, site, shift, start, end, first, last = segment_fields[
                :, i : i + _SEGMENTS_PER_BATCH
            ]
            word_bounds = tokenized.offsets[doc_idx] + np.stack(
                [first, last + rules.min_words]
            )
            low, high = np.searchsorted(unresolved_positions, word_bounds)
            segment_shingles = [
                doc_shingles[n][a:b].tobytes()
                for n, a, b in zip(doc_idx, start, end, strict=True)
            ]
            yield pa.record_batch(
                {
                    "site": site,
                    "offset": start + shift,
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": start,
                    "shingles": segment_shingles,
                    "words": build_list_array(
                        sizes_to_offsets(high - low),
                        words.take(concat_ranges(low, high - low)),
                    ),
                }
            )


def _find_cuts_in_blocks(
    queries: DataFrame,
    sources: DataFrame,
    layout: DataFrame,
    first_block: Column,
    last_block: Column,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Find cuts by comparing each partition of a site's queries with a range of source blocks.

    A site missing from ``layout`` is treated as a single tile.
    """
    salt = xxhash64("doc_id", "start")
    queries, sources = (
        join_dimension(df, layout, "site", "left", counts="count").fillna(
            1, ["blocks", "parts"]
        )
        for df in (queries, sources)
    )
    queries = queries.filter(first_block <= last_block).withColumn(
        "part", pmod(salt, "parts")
    )
    queries = queries.withColumn("block", explode(sequence(first_block, last_block)))
    sources = sources.withColumn("block", pmod(salt, "blocks"))
    sources = sources.filter(col("block").between(first_block, last_block))
    sources = sources.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    rows = queries.unionByName(sources, allowMissingColumns=True).drop(
        "count", "blocks", "parts"
    )
    tiles = rows.repartition(get_task_count(rows.sparkSession), *_TILE_KEY_COLUMNS)
    tiles = tiles.sortWithinPartitions(*_TILE_KEY_COLUMNS, "doc_id", "start", "offset")
    schema = ", ".join(f"{name} long" for name in _CUTS_SCHEMA.names)
    return stage(
        tiles.mapInArrow(partial(_compare_tiles, rules=rules), schema).distinct()
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], rules: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the cuts found in each tile. Input rows must be sorted by tile and document."""
    for rows, tile_ids in _rebatch_by_tile(batches):
        shingles, left_padding = _align_segments(rows, tile_ids)
        ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy() - left_padding
        row_offsets, words = unpack_list_array(rows["words"])
        query_rows = parent_indices(np.diff(row_offsets))
        is_unresolved = np.zeros(
            (len(rows), shingles.shape[1] + rules.shingle_words), bool
        )
        is_unresolved[query_rows, words.to_numpy() - starts[query_rows]] = True
        cuts = [
            (ids[row], starts[row] + start, starts[row] + end, ids[source])
            for row, candidates in _find_candidate_cuts(
                shingles, tile_ids, ids, is_unresolved, rules
            )
            for source, start, end in _verify_candidate_cuts(
                shingles, row, candidates, is_unresolved[row], rules
            )
        ]
        if cuts:
            yield pa.record_batch(list(np.array(cuts, np.int64).T), _CUTS_SCHEMA)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input on tile boundaries, yielding rows and their zero-based tile indices."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tile_starts = find_run_starts(
            *(rows[name].to_numpy() for name in _TILE_KEY_COLUMNS)
        )
        tile_ids = parent_indices(np.diff(tile_starts, append=len(rows)))
        splits = tile_starts[
            find_run_starts(tile_starts // _TILE_ROWS_PER_BATCH)
        ].tolist()
        for start, end in pairwise(splits):
            yield rows[start:end], tile_ids[start:end] - tile_ids[start]
        pending = rows[splits[-1] :]
        pending_tile_ids = tile_ids[splits[-1] :] - tile_ids[splits[-1]]
    if pending is not None:
        yield pending, pending_tile_ids


def _align_segments(
    rows: pa.RecordBatch, tile_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded shingle matrix with one row per segment, and each row's start column."""
    byte_offsets, data = unpack_binary_array(rows["shingles"])
    sizes = np.diff(byte_offsets) // 8
    offsets = rows["offset"].to_numpy()
    left_padding = (
        offsets - np.minimum.reduceat(offsets, find_run_starts(tile_ids))[tile_ids]
    )
    width = (left_padding + sizes).max()
    shingles = np.zeros(len(rows) * width, np.int64)
    shingles[concat_ranges(np.arange(len(rows)) * width + left_padding, sizes)] = (
        data.view(np.int64)
    )
    return shingles.reshape(-1, width), left_padding


def _find_candidate_cuts(
    shingles: np.ndarray,
    tile_ids: np.ndarray,
    ids: np.ndarray,
    is_unresolved: np.ndarray,
    rules: PassageDedupConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield query rows in order, with earlier sources' candidate cuts covering unresolved words."""
    is_query = is_unresolved.any(axis=1)
    query_rows = np.flatnonzero(is_query)
    source_rows = np.flatnonzero(~is_query)
    source_cumsum = sizes_to_offsets(~is_query)
    source_starts = source_cumsum[find_run_starts(tile_ids)][tile_ids]
    doc_starts = find_run_starts(tile_ids, ids)
    earlier_counts = (
        np.repeat(source_cumsum[doc_starts], np.diff(doc_starts, append=len(ids)))
        - source_starts
    )
    source_slots = np.arange(len(source_rows)) - source_starts[source_rows]
    codes, shingle_index = _build_shingle_index(
        shingles, tile_ids, query_rows, source_rows, source_slots
    )
    sizes = _count_distinct_shingles(shingles, rules.span)

    min_sizes = sizes.min(axis=1, where=sizes > 0, initial=rules.span).astype(np.int32)
    min_source_sizes = min_sizes[source_rows]
    unresolved_cumsum = np.pad(
        np.cumsum(is_unresolved[query_rows], axis=1, dtype=np.uint16), [(0, 0), (1, 0)]
    )
    candidate_slots = []
    for row, (row_codes, *extents), row_cumsum in zip(
        query_rows, _code_extents(codes), unresolved_cumsum, strict=True
    ):
        first = source_starts[row]
        count = earlier_counts[row]
        min_size_sums = min_sizes[row] + min_source_sizes[first : first + count]
        candidate_slots.append(
            _filter_candidate_sources(
                shingle_index[row_codes, :count],
                *extents,
                row_cumsum,
                min_size_sums,
                rules,
            )
        )
    if not candidate_slots:
        return
    pair_queries = parent_indices(np.array(list(map(len, candidate_slots))))
    pair_sources = source_starts[query_rows[pair_queries]] + np.concatenate(
        candidate_slots
    )

    for i in range(0, len(pair_queries), _PAIRS_PER_BATCH):
        query_idx, source_idx = (
            side[i : i + _PAIRS_PER_BATCH] for side in (pair_queries, pair_sources)
        )
        query_ranges = pairwise([*find_run_starts(query_idx).tolist(), len(query_idx)])
        common = np.vstack(
            [
                shingle_index[codes[query_idx[a]]].T[source_slots[source_idx[a:b]]]
                for a, b in query_ranges
            ]
        )
        query_sizes = sizes[query_rows[query_idx]]
        source_sizes = sizes[source_rows[source_idx]]
        size_sums = (query_sizes + source_sizes) * (
            (query_sizes > 0) & (source_sizes > 0)
        )
        pair, start, end = _widest_cuts(common, size_sums, rules)
        viable_pairs = np.unique(
            pair[
                unresolved_cumsum[query_idx[pair], end]
                > unresolved_cumsum[query_idx[pair], start]
            ]
        )
        shared_counts = _count_shared_shingles(
            shingles[query_rows[query_idx[viable_pairs]]],
            common[viable_pairs],
            rules.span,
        )
        pair, start, end = _upper_bound_cuts(
            shared_counts, common[viable_pairs], size_sums[viable_pairs], rules
        )
        pair = viable_pairs[pair]
        covers_unresolved = (
            unresolved_cumsum[query_idx[pair], end]
            > unresolved_cumsum[query_idx[pair], start]
        )
        candidates = np.stack([source_rows[source_idx[pair]], start, end])[
            :, covers_unresolved
        ]
        rows = query_rows[query_idx[pair[covers_unresolved]]]
        for first, last in pairwise([*find_run_starts(rows), len(rows)]):
            yield rows[first], candidates[:, first:last]


def _code_extents(
    codes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row's distinct non-zero codes with their first and last positions."""
    width = codes.shape[1]
    num_codes = codes.max(initial=0) + 1
    rows, positions = np.nonzero(codes)
    keys, positions = np.divmod(
        np.sort((rows * num_codes + codes[rows, positions]) * width + positions), width
    )
    run_offsets = np.append(find_run_starts(keys), len(keys))
    positions = positions.astype(np.int16)
    rows, distinct_codes = np.divmod(keys[run_offsets[:-1]], num_codes)
    first_positions = positions[run_offsets[:-1]]
    last_positions = positions[run_offsets[1:] - 1]
    for low, high in pairwise(
        np.searchsorted(rows, np.arange(len(codes) + 1)).tolist()
    ):
        yield distinct_codes[low:high], first_positions[low:high], last_positions[
            low:high
        ]


def _filter_candidate_sources(
    common: np.ndarray,
    first_positions: np.ndarray,
    last_positions: np.ndarray,
    unresolved_cumsum: np.ndarray,
    min_size_sums: np.ndarray,
    rules: PassageDedupConfig,
) -> np.ndarray:
    """Return sources that share enough shingles, spanning a frame with an unresolved word.

    ``common`` is indexed by distinct shingle and source. ``first_positions`` and ``last_positions``
    locate those shingles in the query. ``min_size_sums`` is the sum of the smallest frame sizes of
    the query and each source.
    """
    shared_counts = common.sum(axis=0, dtype=np.uint16).astype(np.int32)
    (source_slots,) = (
        (100 + rules.percent) * shared_counts >= rules.percent * min_size_sums
    ).nonzero()
    if not len(source_slots):
        return source_slots
    common = common.take(source_slots, axis=1)
    width = len(unresolved_cumsum)
    start = width - (common * (width - first_positions)[:, None]).max(axis=0)
    end = (common * last_positions[:, None]).max(axis=0) + rules.shingle_words
    return source_slots[
        (end - start >= rules.min_words)
        & (unresolved_cumsum[end] > unresolved_cumsum[start])
    ]


def _build_shingle_index(
    shingles: np.ndarray,
    tile_ids: np.ndarray,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
    source_slots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode query shingles and build an inverted index from code to source slots.

    A slot is a source's index within its tile. Shingles found in no source get code 0.
    """
    tile_shingles = shingles + tile_ids[:, None]
    is_shingle = shingles[source_rows] != 0
    encoded = pa.array(tile_shingles[query_rows].ravel()).dictionary_encode()
    matches = (
        pc.index_in(tile_shingles[source_rows][is_shingle], encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    match_slots = np.repeat(source_slots, is_shingle.sum(axis=1))[matches >= 0]
    matches = matches[matches >= 0]
    has_source = np.bincount(matches, minlength=len(encoded.dictionary)) > 0
    codes = np.cumsum(has_source) * has_source
    shingle_index = np.zeros(
        (has_source.sum() + 1, source_slots.max(initial=0) + 1), bool
    )
    shingle_index[codes[matches], match_slots] = True
    return (
        codes[encoded.indices.to_numpy()].reshape(-1, shingles.shape[1]),
        shingle_index,
    )


def _count_distinct_shingles(shingles: np.ndarray, span: int) -> np.ndarray:
    """Count distinct shingles per frame (0 if incomplete). Only rows with repeats need counting."""
    sorted_shingles = np.sort(shingles, axis=1)
    sizes = np.zeros(shingles.shape, np.uint16)
    num_frames = shingles.shape[1] - span + 1
    sizes[:, :num_frames][
        (shingles[:, :num_frames] != 0) & (shingles[:, span - 1 :] != 0)
    ] = span
    has_repeats = (
        (sorted_shingles[:, 1:] == sorted_shingles[:, :-1])
        & (sorted_shingles[:, 1:] != 0)
    ).any(axis=1)
    repetitive = shingles[has_repeats]
    counts = count_distinct_per_frame(
        repetitive.ravel(), np.arange(repetitive.size), span, repetitive.size
    ).reshape(repetitive.shape)
    sizes[has_repeats] = np.minimum(sizes[has_repeats], counts)
    return sizes


def _widest_cuts(
    common: np.ndarray, sizes: np.ndarray, rules: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair index, start and end of word ranges that contain every true cut.

    Both arrays are indexed by query-source pair and position. ``common`` is true if the source has
    the query's shingle. ``sizes`` is the sum of both frame sizes, or 0 if either is incomplete.
    """
    num_frames = common.shape[1] - rules.span + 1
    sums = np.cumsum(common, axis=1, dtype=np.uint16)
    sums[:, :num_frames] = (
        sums[:, rules.span - 1 :] - sums[:, :num_frames] + common[:, :num_frames]
    )
    return _upper_bound_cuts(sums, common, sizes, rules)


def _count_shared_shingles(
    query_shingles: np.ndarray, common: np.ndarray, span: int
) -> np.ndarray:
    """Count each query frame's distinct shingles found in the source, by pair and position."""
    positions = np.flatnonzero(common)
    return count_distinct_per_frame(
        query_shingles.ravel()[positions], positions, span, query_shingles.size
    ).reshape(query_shingles.shape)


def _upper_bound_cuts(
    max_shared: np.ndarray,
    common: np.ndarray,
    sizes: np.ndarray,
    rules: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cut's pair index, start and end, assuming frames overlap by ``max_shared``."""
    width = common.shape[1]
    may_match = ((100 + rules.percent) * max_shared >= rules.percent * sizes) & (
        sizes > 0
    )
    rows = np.flatnonzero(may_match.any(axis=1))
    first, last = find_matching_shingle_spans(
        may_match[rows].ravel(), common[rows].ravel(), rules.span
    )
    return rows[first // width], first % width, last % width + rules.shingle_words


def _verify_candidate_cuts(
    shingles: np.ndarray,
    query_row: int,
    candidates: np.ndarray,
    is_unresolved: np.ndarray,
    rules: PassageDedupConfig,
) -> Iterator[tuple[int, int, int]]:
    """Verify ``candidates`` in growing batches until none remain that cover an unresolved word."""
    batch_size = 1
    while True:
        unresolved_cumsum = sizes_to_offsets(is_unresolved)
        candidates = candidates[
            :, unresolved_cumsum[candidates[2]] > unresolved_cumsum[candidates[1]]
        ]
        if not candidates.size:
            return
        source_rows = np.unique(candidates[0, :batch_size])
        candidates = candidates[:, candidates[0] > source_rows[-1]]
        batch_size = 4 * batch_size
        in_overlap = (shingles[source_rows] != 0) & (shingles[query_row] != 0)
        source_idx, positions = np.nonzero(in_overlap)
        query_shingles = shingles[query_row, positions]
        source_shingles = shingles[source_rows][in_overlap]
        _, *match_masks = compare_frames(
            query_shingles,
            source_shingles,
            in_overlap.sum(axis=1),
            rules.span,
            rules.percent,
        )
        for first, last in zip(
            *find_matching_shingle_spans(*match_masks, rules.span), strict=True
        ):
            start = positions[first]
            end = positions[last] + rules.shingle_words
            if is_unresolved[start:end].any():
                is_unresolved[start:end] = False
                yield source_rows[source_idx[first]], start, end
