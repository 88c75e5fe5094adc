"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Implements Pass-Join (Li, Deng, Wang and Feng, 2011) using only column expressions. Each line is
split into ``max_edits + 1`` segments, so any near duplicate contains one of them unchanged, at one
of a few offsets determined by the two lengths. Lines probe the segment index with those
substrings, and candidates are verified with a banded bit-parallel edit distance.

Exact duplicates are removed first. The index and its probes hold hashes, and text is only fetched
for lines that have a candidate. One earlier match is enough to mark a line as a duplicate, so pairs
are never materialized. Each line is first compared with the earliest line for each of its keys.
Unmatched lines are then compared with all earlier candidates in a semi join, with hot keys salted
into tiles. Segments of templated text have low selectivity, so lines that share one are rekeyed by
shorter substrings (*pieces*).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from retailrec.llm.edit_distance import bigram_parity, within_edit_distance
from retailrec.llm.tables import (
    select_id_and_text,
    join_by_id,
    let,
    deduplicate_by_id,
    row_as_struct,
)
from retailrec.operators.joins import join_dimension, union_all
from retailrec.runtime import eager_shuffle_cleanup, stage, get_task_count

MAX_EDITS = 2
MIN_LENGTH = 20
LINES_PER_TILE = 1_024

# Width of a length bucket in characters. Lines in a bucket share a segment layout and an index.
LENGTH_STEP = 8

# Above this many tiles per key, counting piece frequencies is cheaper than comparing the lines.
TEMPLATE_TILES = 8

# Default piece width in characters. Long lines use wider pieces to stay near PIECES per line.
PIECE_WIDTH = 4
PIECES = 32

LINE_KEY_COLUMNS = ["doc_id", "line_no"]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping ``find_original_lines`` and blank lines.

    Adds or replaces ``n_lines`` (the count before removal) and ``removed_lines``; other columns are
    preserved. A null text stays null and has zero lines, and a text with all lines removed becomes
    empty. Null and duplicate IDs are handled by ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    originals = find_original_lines(docs, max_edits, min_length).groupBy("doc_id")
    df = docs.select("doc_id", row_as_struct(docs, "n_lines", "removed_lines"))
    df = join_by_id(
        df, originals.agg(collect_list("line_no").alias("originals")), "left"
    )
    df = df.select("row", "originals", split("row.text", "\n").alias("lines"))
    blank_line_nos = array_compact(
        transform("lines", lambda line, i: when(_is_blank(line), i))
    )
    retained_line_nos = sort_array(
        concat(coalesce("originals", array()), blank_line_nos)
    )
    text = array_join(transform("staying", lambda line_no: col("lines")[line_no]), "\n")
    df = df.withColumn("staying", retained_line_nos).withColumn(
        "row", df.row.withField("text", text)
    )
    n_before, n_after = (
        coalesce(array_size(name), lit(0)) for name in ("lines", "staying")
    )
    return df.select(
        "row.*", n_before.alias("n_lines"), (n_before - n_after).alias("removed_lines")
    )


def find_original_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    tile_lines: int = LINES_PER_TILE,
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each line with no earlier match.

    Lines are split on line feeds and ordered by ``doc_id``, then ``line_no``. The earlier line may
    be in the same document, and may itself be a duplicate. Lines match if they are equal, or if
    both have at least ``min_length`` characters and their Levenshtein distance is at most
    ``max_edits``. Blank lines are excluded.
    """
    if not 0 <= max_edits <= min(LENGTH_STEP, min_length - 1):
        raise ValueError(
            f"max_edits must lie from 0 to {LENGTH_STEP}, and below min_length"
        )
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = deduplicate_by_id(select_id_and_text(docs))
        lines = texts.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        distinct_lines = _distinct_lines(
            lines.filter(~_is_blank(col("line"))), max_edits, min_length
        )
        candidates = _with_text(_find_shared_keys(distinct_lines, max_edits), texts)
        near_duplicates = stage(
            _find_near_duplicate_lines(candidates, max_edits, min_length, tile_lines)
        )
    return distinct_lines.select(*LINE_KEY_COLUMNS).join(
        near_duplicates, LINE_KEY_COLUMNS, "left_anti"
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) == ""


def _distinct_lines(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Deduplicate lines by a 128-bit digest, returning each first occurrence's ID and ``keys``."""
    keys = _build_probe_keys(col("line"), col("length"), max_edits, min_length)
    record = struct(
        *LINE_KEY_COLUMNS, when(col("length") >= min_length, keys).alias("keys")
    )
    digest = [xxhash64(lit(half), "line").alias(half) for half in ("high", "low")]
    hashed = lines.withColumn("length", F.length("line")).select(
        *digest, record.alias("first")
    )
    return stage(
        hashed.groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _build_probe_keys(
    line: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Build keys for a line's own segments, then for substrings that may match other segments.

    Each key hashes the length bucket, the segment index and the segment text. Segments evenly
    divide the bucket's minimum length, and the last one is aligned to the end of the line. Probes
    only target lines of equal or shorter length, and only the matching segment with at most
    ``segment_idx`` edits before it and the rest after it (multi-match-aware substring selection).
    """
    num_segments = max_edits + 1
    probes = [(segment_idx, 0) for segment_idx in range(num_segments)]
    for segment_idx in range(1, max_edits):
        shifts = range(-min(segment_idx, max_edits - segment_idx), segment_idx + 1)
        probes += [(segment_idx, shift) for shift in shifts if shift]

    def iter_keys(bucket_length: Column) -> Iterator[Column]:
        for segment_idx, shift in probes:
            start, end = (
                (bucket_length * n / num_segments).cast("int")
                for n in (segment_idx, segment_idx + 1)
            )
            offset = start + (
                length - bucket_length if segment_idx == max_edits else shift
            )
            yield xxhash64(
                bucket_length, lit(segment_idx), line.substr(offset + 1, end - start)
            )

    own_bucket = length - (length - min_length) % LENGTH_STEP
    needs_lower_bucket = (length - max_edits < own_bucket) & (own_bucket > min_length)
    lower_keys = when(
        needs_lower_bucket, array(*iter_keys(own_bucket - LENGTH_STEP))
    ).otherwise(array())
    return concat(array(*iter_keys(own_bucket)), lower_keys)


def _find_shared_keys(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``key`` and line ID for both sides of each probe matching another line's segment."""
    probes = distinct_lines.select(
        *LINE_KEY_COLUMNS, posexplode("keys").alias("slot", "key")
    )
    is_segment = col("slot") <= max_edits
    index = (
        probes.filter(is_segment)
        .groupBy("key")
        .agg(
            count("*").alias("owners"),
            *(F.min(name).alias(f"sole_{name}") for name in LINE_KEY_COLUMNS),
        )
    )
    hits = join_dimension(probes, index, "key").filter(
        (col("owners") > 1) | ~is_segment
    )
    # Lines that share a segment are emitted by their own probes. If a segment belongs to only one
    # line, that line is emitted by the probes that match it.
    sole_owner = struct(*(col(f"sole_{name}").alias(name) for name in LINE_KEY_COLUMNS))
    line_ids = array_compact(
        array(struct(*LINE_KEY_COLUMNS), when(col("owners") == 1, sole_owner))
    )
    return stage(hits.select("key", inline(line_ids)))


def _with_text(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``key`` and ``candidate`` rows with each line's ID, length, bigram parity and text."""
    lines = entries.groupBy(*LINE_KEY_COLUMNS).agg(collect_set("key").alias("keys"))
    line_list = collect_list(struct("line_no", "keys")).alias("wanted")
    lines_by_doc = lines.groupBy("doc_id").agg(line_list)

    def attach_text(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", all_lines[entry["line_no"]])
        )

    lines_with_text = let(split("text", "\n"), attach_text)
    lines = join_by_id(texts, lines_by_doc).select("doc_id", inline(lines_with_text))
    prefilter_cols = F.length("line").alias("length"), bigram_parity(col("line")).alias(
        "parity"
    )
    staged = stage(
        lines.select(
            "keys",
            struct(*LINE_KEY_COLUMNS, *prefilter_cols, "line").alias("candidate"),
        )
    )
    return staged.select(explode("keys").alias("key"), "candidate")


def _find_near_duplicate_lines(
    entries: DataFrame, max_edits: int, min_length: int, tile_lines: int
) -> DataFrame:
    """Return the IDs of candidates within ``max_edits`` of an earlier line that shares a key."""
    line_id_cols = [col("candidate")[name].alias(name) for name in LINE_KEY_COLUMNS]
    is_match = _is_later_near_duplicate(col("candidate"), col("earlier"), max_edits)
    earliest = F.min("candidate").alias("earlier")
    groups = stage(entries.groupBy("key").agg(earliest, count("*").alias("size")))
    first_pass = join_dimension(entries, groups, "key", counts="size")
    first_pass = stage(
        first_pass.select(
            "key", "size", "candidate", *line_id_cols, is_match.alias("settled")
        )
    )
    matched = first_pass.filter("settled").select(*LINE_KEY_COLUMNS)

    is_template = col("size") > TEMPLATE_TILES * tile_lines
    targets = first_pass.filter((col("size") > 2) & ~is_template).withColumn(
        "askers", col("size")
    )
    join_inputs = [(targets.join(matched, LINE_KEY_COLUMNS, "left_anti"), targets)]
    if not groups.filter(is_template).isEmpty():
        join_inputs.append(
            _rekey_by_rarest_pieces(
                first_pass.filter(is_template), matched, max_edits, min_length
            )
        )
    second_pass = (
        _find_matching_probes(*sides, is_match, tile_lines) for sides in join_inputs
    )
    return union_all(matched, *second_pass).distinct()


def _find_matching_probes(
    probes: DataFrame, targets: DataFrame, is_match: Column, tile_lines: int
) -> DataFrame:
    """Return the IDs of probe lines that match a target with the same ``key``.

    Uses a salted semi join. Both inputs must include the per-key probe count (``askers``) and
    target count (``size``).
    """
    grid_rows, grid_cols = (ceil(col(name) / tile_lines) for name in ("askers", "size"))
    salt = xxhash64(*LINE_KEY_COLUMNS)
    probes = probes.select(
        *LINE_KEY_COLUMNS,
        "key",
        "candidate",
        pmod(salt, grid_rows).alias("row"),
        explode(sequence(lit(0), grid_cols - 1)).alias("column"),
    )
    targets = targets.select(
        col("key").alias("offered_key"),
        col("candidate").alias("earlier"),
        explode(sequence(lit(0), grid_rows - 1)).alias("offered_row"),
        pmod(salt, grid_cols).alias("offered_column"),
    )
    same_tile = [
        col(name) == col(f"offered_{name}") for name in ("key", "row", "column")
    ]
    return probes.join(targets, [*same_tile, is_match], "left_semi").select(
        *LINE_KEY_COLUMNS
    )


def _rekey_by_rarest_pieces(
    entries: DataFrame, matched: DataFrame, max_edits: int, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Rekey templated lines, returning the probes and targets for ``_find_matching_probes``.

    Any ``max_edits + 1`` disjoint pieces can serve as a line's segments. Each unmatched line uses
    its least frequent pieces, which are where it differs from the template.
    """

    def explode_pieces(lines: DataFrame, max_shift: int) -> DataFrame:
        min_width = min(PIECE_WIDTH, min_length // (max_edits + 1))
        keys = _piece_keys(
            col("candidate.line"), col("candidate.length"), min_width, max_shift
        )
        return lines.select(*LINE_KEY_COLUMNS, explode(keys).alias("key"))

    lines = entries.select(*LINE_KEY_COLUMNS, "candidate")
    lines = stage(
        lines.repartition(
            get_task_count(lines.sparkSession), *LINE_KEY_COLUMNS
        ).dropDuplicates(LINE_KEY_COLUMNS)
    )
    target_keys = explode_pieces(lines, max_edits)
    key_counts = stage(target_keys.groupBy("key").agg(count("*").alias("size")))
    unmatched_pieces = join_dimension(
        explode_pieces(lines.join(matched, LINE_KEY_COLUMNS, "left_anti"), 0),
        key_counts,
        "key",
        counts="size",
    )
    rarest = F.slice(sort_array(collect_list(struct("size", "key"))), 1, max_edits + 1)
    probe_keys = (
        unmatched_pieces.groupBy(*LINE_KEY_COLUMNS)
        .agg(rarest.alias("rarest"))
        .select(*LINE_KEY_COLUMNS, inline("rarest"))
    )
    probe_keys = stage(probe_keys.filter(col("size") > 1))
    key_stats = stage(probe_keys.groupBy("key", "size").agg(count("*").alias("askers")))
    probes, targets = (
        join_dimension(side, key_stats, "key")
        for side in (probe_keys.drop("size"), target_keys)
    )
    return probes.join(lines, LINE_KEY_COLUMNS), targets.join(lines, LINE_KEY_COLUMNS)


def _piece_keys(line: Column, length: Column, min_width: int, max_shift: int) -> Column:
    """Hash the substrings that could be pieces of a line within ``max_shift`` edits of this one."""

    def hash_pieces(width: Column) -> Column:
        def hash_shifted_substrings(start: Column) -> Column:
            substrings = (
                line.substr(start + shift, width)
                for shift in range(-max_shift, max_shift + 1)
            )
            return array(
                *(xxhash64(width, start, substring) for substring in substrings)
            )

        return flatten(
            transform(
                sequence(lit(1), length + max_shift, width), hash_shifted_substrings
            )
        )

    width_bounds = (
        ((length + delta) / PIECES).cast("int") for delta in (-max_shift, max_shift)
    )
    widths = sequence(*(greatest(width, lit(min_width)) for width in width_bounds))
    return array_distinct(flatten(transform(widths, hash_pieces)))


def _is_later_near_duplicate(line: Column, earlier: Column, max_edits: int) -> Column:
    """Check whether ``line`` comes after ``earlier`` and is within ``max_edits`` of it.

    Cheap length and bigram parity checks run before the edit distance is computed.
    """
    is_later = (earlier["doc_id"] < line["doc_id"]) | (
        (earlier["doc_id"] == line["doc_id"]) & (earlier["line_no"] < line["line_no"])
    )
    passes_prefilter = (F.abs(line["length"] - earlier["length"]) <= max_edits) & (
        bit_count(line["parity"].bitwiseXOR(earlier["parity"])) <= 4 * max_edits
    )
    is_within_distance = within_edit_distance(line["line"], earlier["line"], max_edits)
    return when(is_later & passes_prefilter, is_within_distance).otherwise(False)
