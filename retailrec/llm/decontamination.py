"""Find documents that contain benchmark items, even when fragmented or reordered.

A *seed* is a word n-gram of the minimum tile length. Documents and items are joined on seeds, and
greedy string tiling runs on each pair that could reach the threshold. The fraction of the item's
words covered by tiles determines whether the document is contaminated.

The corpus is scanned once and never shuffled. A size-bounded Bloom filter selects the seeds that
may occur in the benchmark, and only those are passed downstream. A benchmark too large for the
filter causes more false positives but does not change the result. Since tiles consist of shared
seeds, tiling needs only their positions, so the cost stays linear in document length even if a
document contains the entire benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    min_by,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from retailrec.llm.arrays import (
    fields,
    build_list_array,
    iter_text_chunks,
    unpack_list_array,
)
from retailrec.llm.string_tiling import greedy_tiles
from retailrec.llm.tables import select_id_and_text, deduplicate_by_id
from retailrec.llm.words import Words
from retailrec.operators.joins import KeySkewEstimator, join_dimension, join_dimensions
from retailrec.runtime import eager_shuffle_cleanup, stage

# The Bloom filter is an array of 64-bit words, about one per seed, capped at 32 MB.
MAX_FILTER_WORDS = 2**22

# A seed's low bits select the filter word; the six bits at each of these offsets select a bit in it.
_FILTER_SHIFTS = (40, 46, 52, 58)

_TILE_TYPE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_OVERLAP_SCHEMA = """doc_id long, item_id long, coverage double,
    tiles array<struct<item_start long, doc_start long, length long>>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for detecting benchmark contamination.

    A document is contaminated if tiles of at least ``min_tile`` words cover ``min_coverage`` of an
    item. Words are runs of letters and digits; case and punctuation are ignored.
    """

    min_tile: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_tile must be positive, and min_coverage lie in (0, 1]"
            )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, item ``coverage`` and ``tiles`` for each contaminated pair.

    Tiles are measured in words. Null texts and texts shorter than a tile never match. In both
    tables, ``deduplicate_by_id`` handles null and duplicate IDs, and other columns are ignored.
    """
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark):
        items = benchmark.select(
            col("item_id").cast("long"), col("text").cast("string")
        )
        items = deduplicate_by_id(items.toDF("item_id", "text"), "item_id")
        schema = "item_id long, words array<long>, seeds array<long>"
        items = stage(
            items.mapInArrow(partial(_tokenize_items, width=rules.min_tile), schema)
        )
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(items, max_filter_words)
        )
        probe = partial(_probe_bloom_filter, bloom=bloom, width=rules.min_tile)
        schema = "doc_id long, seed long, places array<long>"
        hits = stage(
            deduplicate_by_id(select_id_and_text(docs)).mapInArrow(probe, schema)
        )
        pairs = _with_shared_seeds(
            stage(_find_candidate_pairs(hits, items, rules)), hits, items
        )
        overlaps = pairs.mapInArrow(
            partial(_compute_tilings, rules=rules), _OVERLAP_SCHEMA
        )
        return stage(overlaps.filter(col("coverage") >= rules.min_coverage))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and matched item count ``n_items``.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by lowest ID. They are null for clean documents.
    """
    overlap = struct("item_id", "coverage", "tiles")
    doc_overlaps = (
        find_benchmark_overlaps(docs, benchmark, rules)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            min_by(overlap, struct(-col("coverage"), "item_id")).alias("worst"),
        )
    )
    doc_ids = select_id_and_text(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(doc_overlaps, "doc_id", "left").select(
        "doc_id",
        isnotnull("worst").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents contaminated by any benchmark item, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = stage(
        find_benchmark_overlaps(docs, benchmark, rules).select("doc_id").distinct()
    )
    return docs.join(contaminated_ids, "doc_id", "left_anti")


def _build_bloom_filter(items: DataFrame, max_words: int) -> np.ndarray:
    """Build a Bloom filter of all seeds, aggregating in Spark so only filter words are collected."""
    seeds = items.select(explode("seeds").alias("seed"))
    n_words = min(1 << seeds.count().bit_length(), max_words)
    one = lit(1).cast("long")
    word_index = col("seed").bitwiseAND(n_words - 1).alias("word")
    bit_indices = (
        shiftright("seed", shift).bitwiseAND(63).cast("int") for shift in _FILTER_SHIFTS
    )
    bit_masks = array(
        *(call_function("shiftleft", one, index) for index in bit_indices)
    )
    word_bits = seeds.select(word_index, explode(bit_masks).alias("bit"))
    indices, values = word_bits.groupBy("word").agg(bit_or("bit")).toArrow().columns
    words = np.zeros(n_words, np.int64)
    words[indices.to_numpy()] = values.to_numpy()
    return words


def _may_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    words = bloom[seeds & (len(bloom) - 1)]
    bits = [words >> ((seeds >> shift) & 63) for shift in _FILTER_SHIFTS]
    return np.bitwise_and.reduce(bits) & 1 == 1


def _find_candidate_pairs(
    hits: DataFrame, items: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose shared seeds could reach the threshold."""
    shared_seeds = join_dimension(
        hits.drop("places"), _build_seed_index(items, rules), "seed"
    )
    pairs = shared_seeds.groupBy("doc_id", "item_id", "length", "conceded").count()
    max_coverage = (col("conceded") + col("count") * rules.min_tile) / col("length")
    return pairs.filter(max_coverage >= rules.min_coverage).select("doc_id", "item_id")


def _with_shared_seeds(
    pairs: DataFrame, hits: DataFrame, items: DataFrame
) -> DataFrame:
    """Join each pair to its item and add the ``shared`` seeds with their document positions."""
    skew_estimator = KeySkewEstimator(pairs)
    pair_seeds = join_dimensions(
        pairs, {"item_id": items.drop("words")}, census=skew_estimator
    )
    pair_seeds = pair_seeds.select(
        *pairs.columns, explode(array_distinct("seeds")).alias("seed")
    )
    shared_seeds = collect_list(struct("seed", "places")).alias("shared")
    matches = (
        pair_seeds.join(hits, ["doc_id", "seed"])
        .groupBy(*pairs.columns)
        .agg(shared_seeds)
    )
    return join_dimensions(matches, {"item_id": items}, census=skew_estimator)


def _build_seed_index(items: DataFrame, rules: ContaminationConfig) -> DataFrame:
    """Build an inverted index from seed to item, with its ``length`` and ``conceded`` word count.

    A template shared by many items would join them all to every document that quotes it. To avoid
    this fan-out, an item's most frequent seeds are left out of the index and assumed to match, as
    long as the words they cover (``conceded``) are under half of those required for contamination.
    A contaminated document must then share at least one indexed seed.
    """
    seeds = items.select("item_id", posexplode("seeds").alias("place", "seed"))
    seed_counts = stage(seeds.groupBy("seed").agg(F.count("*").alias("uses")))
    entries = sort_array(collect_list(struct("place", "seed", "uses"))).alias("entries")
    item_seeds = (
        join_dimension(seeds, seed_counts, "seed", counts="uses")
        .groupBy("item_id")
        .agg(entries)
    )

    def max_seed_count(position: Column) -> Column:
        counts = (
            get("entries", position - offset)["uses"]
            for offset in range(rules.min_tile)
        )
        return greatest(lit(0), *counts)

    length = size("entries") + rules.min_tile - 1
    max_counts = sort_array(
        transform(sequence(lit(0), length - 1), max_seed_count), asc=False
    )
    item_seeds = item_seeds.withColumn("per_word", max_counts)
    count_cutoff = col("per_word")[floor(length * rules.min_coverage / 2)]
    indexed_items = item_seeds.select(
        "item_id",
        length.alias("length"),
        size(F.filter("per_word", lambda count: count > count_cutoff)).alias(
            "conceded"
        ),
        F.filter("entries", lambda entry: entry["uses"] <= count_cutoff)["seed"].alias(
            "seeds"
        ),
    )
    return stage(indexed_items.withColumn("seed", explode("seeds")).drop("seeds"))


def _tokenize_items(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.alphanumeric(chunk["text"])
        offsets, seeds = words.shingles(width)
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "words": build_list_array(words.offsets, words.hashes.view(np.int64)),
                "seeds": build_list_array(offsets, seeds.view(np.int64)),
            }
        )


def _probe_bloom_filter(
    batches: Iterable[pa.RecordBatch], bloom: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds that pass the filter, with their word positions."""
    for chunk in iter_text_chunks(batches):
        offsets, seeds = Words.alphanumeric(chunk["text"]).shingles(width)
        hits = np.flatnonzero(_may_contain(bloom.value, seeds.view(np.int64)))
        rows = np.searchsorted(offsets, hits, "right") - 1
        columns = [
            chunk["doc_id"].take(rows),
            seeds[hits].view(np.int64),
            hits - offsets[rows],
        ]
        names = ["doc_id", "seed", "places"]
        groups = pa.table(columns, names).group_by(names[:2], use_threads=False)
        yield from groups.aggregate([("places", "list")]).rename_columns(
            names
        ).to_batches()


def _build_excerpt(
    item_words: np.ndarray, seeds: np.ndarray, shared_seeds: pa.StructArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document words covered by seeds shared with an item, and their positions.

    Gaps are marked with a sentinel token that appears in no item, so tiles cannot span them.
    """
    order, (offsets, doc_starts) = np.argsort(seeds), unpack_list_array(
        shared_seeds.field("places")
    )
    item_starts = order[
        np.searchsorted(seeds, *fields(shared_seeds, "seed"), sorter=order)
    ]
    item_positions = np.add.outer(
        np.repeat(item_starts, np.diff(offsets)), np.arange(width)
    )
    doc_positions, first_indices = np.unique(
        np.add.outer(doc_starts.to_numpy(), np.arange(width)), return_index=True
    )
    gaps = np.flatnonzero(np.diff(doc_positions) > 1) + 1
    return np.insert(
        item_words[item_positions.ravel()[first_indices]], gaps, 0
    ), np.insert(doc_positions, gaps, -1)


def _compute_tilings(
    batches: Iterable[pa.RecordBatch], rules: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for row in range(len(batch)):
            item_words, seeds = (
                batch[name][row].values.to_numpy() for name in ("words", "seeds")
            )
            excerpt, doc_positions = _build_excerpt(
                item_words, seeds, batch["shared"][row].values, rules.min_tile
            )
            tiles = greedy_tiles(item_words, excerpt, rules.min_tile)
            tilings.append(
                sorted(
                    (item_start, doc_positions[excerpt_start], length)
                    for item_start, excerpt_start, length in tiles
                )
            )
            coverages.append(sum(tile.length for tile in tiles) / len(item_words))
        pairs = batch.select(["doc_id", "item_id"]).append_column(
            "coverage", pa.array(coverages)
        )
        yield pairs.append_column("tiles", pa.array(tilings, pa.list_(_TILE_TYPE)))
