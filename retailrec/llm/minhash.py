"""Near-duplicate detection using MinHash LSH and sequential Bayesian verification.

Documents that match on a band of their signatures share a bucket. A candidate pair's signatures
are compared batch by batch, and the pair is pruned as soon as the posterior probability that it
meets the threshold is negligible (BayesLSH-Lite; Satuluri and Parthasarathy, 2012). The remaining
pairs are verified on their full shingle sets.

Four optimizations keep large groups cheap without changing the connected components:

* Documents with identical shingle sets are deduplicated first.
* Each document is first compared only with the leader (smallest ID) of each of its buckets, which
  connects large clusters in linear time. Only pairs still unconnected are compared afterwards.
* When boilerplate fills a bucket with unconnected documents, their shingles are counted.
  Documents with too many unique shingles cannot match each other, and are not compared.
* Buckets are split into blocks of bounded weight. A task processes one pair of blocks (a *tile*)
  at a time and emits a spanning forest of its edges, so pairs are never materialized as rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from retailrec.llm.arrays import (
    fields,
    sizes_to_offsets,
    build_list_array,
    concat_ranges,
    unpack_binary_array,
    iter_text_chunks,
    unpack_list_array,
)
from retailrec.llm.tables import select_id_and_text, join_by_id, deduplicate_by_id
from retailrec.llm.words import Words
from retailrec.operators.graph import connected_components
from retailrec.operators.joins import join_dimension
from retailrec.runtime import eager_shuffle_cleanup, stage
from retailrec.settings import SEED

# A document's weight is its shingle count plus a constant, which bounds both the text size and
# the number of pairs in a block.
BLOCK_WEIGHT = 400_000
DOCUMENT_WEIGHT = 1_000

# Above this many groups in a bucket, counting shingles is cheaper than pairwise comparison.
LARGE_BUCKET_THRESHOLD = 4_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        shingle_words: Words per shingle.
        hashes: Min-hashes per signature.
        band_rows: Min-hashes per band. With the defaults, a pair exactly at the threshold has a
            one in a million chance of sharing no band.
        batch: Min-hashes compared per pruning round.
        miss_probability: Posterior match probability below which a pair is pruned, divided
            evenly across the rounds.
        seed: Seed for the hash functions.
    """

    percent: int = 75
    shingle_words: int = 5
    hashes: int = 256
    band_rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-6
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError(f"percent must lie between 0 and 100, not {self.percent}")
        if self.hashes % self.batch or not 0 < self.band_rows <= self.hashes <= 1_000:
            raise ValueError(
                "hashes must be a multiple of batch, from band_rows up to 1000"
            )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_rows

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the probability that a pair meets the threshold, given its min-hash matches.

        Under a uniform prior the similarity is Beta(matches + 1, misses + 1), whose upper tail
        is a binomial sum.
        """
        t, n = self.percent / 100, num_compared + 1
        return sum(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(matches + 1)
        )

    def fewest_matches(self) -> list[int]:
        """Return the minimum cumulative min-hash matches needed to pass each pruning round."""
        hash_counts = range(self.batch, self.hashes + 1, self.batch)
        bound = self.miss_probability / len(hash_counts)
        return [
            next(m for m in range(n + 1) if self.posterior(m, n) >= bound)
            for n in hash_counts
        ]


def find_near_duplicates(
    docs: DataFrame,
    rules: MinHashConfig = MinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
    crowd: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster documents whose word shingle sets are similar, directly or transitively.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle; a null or blank text has none and matches nothing. Null and duplicate IDs are
    handled by ``deduplicate_by_id``, and other columns are ignored. ``block_weight`` and ``crowd``
    (the large-bucket threshold) only affect performance.

    Returns:
        One row per document: ``doc_id``, ``n_shingles`` (distinct count), ``component_id`` (the
        smallest ID in its cluster) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = deduplicate_by_id(select_id_and_text(docs))
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        sketches = stage(
            texts.mapInArrow(partial(_compute_sketches, rules=rules), schema)
        )
        by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
        canonical_docs = stage(
            by_digest.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        )
        unique_sketches = join_by_id(
            sketches, canonical_docs.select(col("node").alias("doc_id"))
        )
        components = _find_components(
            stage(unique_sketches), texts, rules, block_weight, crowd
        )
        digest_roots = canonical_docs.join(components, "node", "left")
        digest_roots = stage(digest_roots.withColumn("root", coalesce("root", "node")))
    component_id = coalesce("root", "doc_id")
    return join_dimension(
        sketches.drop("signature"), digest_roots, "digest", "left", counts="copies"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rules: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = stage(
        find_near_duplicates(docs, rules).filter(~col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti")


def _find_components(
    sketches: DataFrame,
    texts: DataFrame,
    rules: MinHashConfig,
    block_weight: int,
    crowd: int,
) -> DataFrame:
    """Return ``node`` and ``root`` for matched documents, given sketches of distinct sets."""
    bucket_members = _find_shared_buckets(sketches, rules)
    weight = least(col("n_shingles") + DOCUMENT_WEIGHT, lit(block_weight)).alias(
        "weight"
    )
    candidates = join_by_id(
        texts, join_by_id(sketches, bucket_members.select("doc_id").distinct())
    )
    candidates = stage(candidates.select("doc_id", weight, "signature", "text"))

    def find_edges(members: DataFrame) -> DataFrame:
        with_signatures = stage(
            join_dimension(members, candidates.drop("text"), "doc_id")
        )
        return _verified_links(
            _build_tiles(with_signatures, block_weight), candidates, rules
        )

    non_leaders = bucket_members.filter(col("doc_id") != col("leader"))
    leader_buckets = non_leaders.select(
        "leader", explode(array("leader", "doc_id")).alias("doc_id")
    )
    leader_buckets = leader_buckets.distinct().select(
        col("leader").alias("bucket"),
        lit(0).alias("band"),
        "doc_id",
        (col("doc_id") == col("leader")).cast("long").alias("group"),
    )
    initial_components = connected_components(find_edges(leader_buckets))
    remaining = non_leaders.join(
        initial_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    remaining = remaining.select(
        "bucket", "band", "doc_id", coalesce("root", "doc_id").alias("group")
    )
    remaining = _filter_multi_group_buckets(stage(remaining))
    large_buckets = remaining.filter(col("roots") > crowd)
    if not large_buckets.isEmpty():
        dissimilar_groups = _find_dissimilar_groups(
            stage(large_buckets.select("group").distinct()),
            remaining,
            candidates,
            rules,
        )
        remaining = _filter_multi_group_buckets(
            _merge_groups(remaining.drop("roots"), dissimilar_groups)
        )
    return connected_components(
        initial_components.union(find_edges(remaining.drop("roots")))
    )


def _find_shared_buckets(sketches: DataFrame, rules: MinHashConfig) -> DataFrame:
    """Return ``bucket``, ``band``, ``doc_id`` and ``leader`` for multi-document LSH buckets."""
    band_bytes = 2 * rules.band_rows
    band = explode(sequence(lit(0), lit(rules.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = sketches.select("*", band).select(
        "doc_id", "band", bucket.alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    buckets = stage(buckets.filter(col("size") > 1))
    return stage(join_dimension(members, buckets, "bucket", counts="size").drop("size"))


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple groups, adding the bucket's root count as ``roots``."""
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        count_if(col("doc_id") == col("group")).alias("roots"),
        _has_multiple_groups(),
    )
    buckets = stage(buckets.filter("divided").drop("divided"))
    return stage(join_dimension(members, buckets, "bucket", counts="size").drop("size"))


def _has_multiple_groups() -> Column:
    return (F.min("group") < F.max("group")).alias("divided")


def _find_dissimilar_groups(
    groups: DataFrame, members: DataFrame, candidates: DataFrame, rules: MinHashConfig
) -> DataFrame:
    """Return a subset of ``groups`` that cannot match each other.

    At similarity t, the smaller set of a pair shares at least 2t / (1 + t) of its shingles with
    the other. Every cross-group match therefore needs a document with that fraction of its
    shingles in other groups. The returned groups contain no such document.
    """
    docs = join_dimension(members.select("doc_id", "group").distinct(), groups, "group")
    docs = join_by_id(candidates.select("doc_id", "text"), docs)
    schema = "doc_id long, group long, shingles array<long>"
    shingle_sets = stage(docs.mapInArrow(partial(_list_shingles, rules=rules), schema))
    size = F.size("shingles").cast("long")
    shingle = explode("shingles")
    doc_shingles = shingle_sets.select(
        "doc_id", "group", size.alias("size"), shingle.alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), _has_multiple_groups()
    )
    overlap = join_dimension(
        doc_shingles,
        stage(shingle_stats.filter("divided")),
        "shingle",
        counts="holders",
    )
    overlap = overlap.groupBy("doc_id", "group", "size").count()
    has_min_overlap = (100 + rules.percent) * col("count") >= 2 * rules.percent * col(
        "size"
    )
    return stage(
        groups.join(
            overlap.filter(has_min_overlap).select("group").distinct(),
            "group",
            "left_anti",
        )
    )


def _merge_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign one ID to all ``groups``, so their members are not compared with each other."""
    group_mapping = groups.withColumn("name", groups.agg(F.min("group")).scalar())
    members = join_dimension(members, group_mapping, "group", "left")
    return stage(members.withColumn("group", coalesce("name", "group")).drop("name"))


def _build_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per ``tile``, covering each cross-group pair in a bucket exactly once.

    If a bucket exceeds one block, its heaviest group gets dedicated blocks, which are numbered
    last and are not paired with each other.
    """
    groups = members.groupBy("bucket", "group").agg(F.sum("weight").alias("weight"))
    buckets = groups.groupBy("bucket").agg(
        F.sum("weight").alias("total"),
        F.max(struct("weight", "group")).alias("heaviest"),
    )
    isolated_group = when(col("total") > block_weight, col("heaviest"))
    isolated_weight = coalesce(isolated_group["weight"], lit(0))
    layout = buckets.select(
        "bucket",
        "total",
        isolated_group["group"].alias("group_apart"),
        ceil((col("total") - isolated_weight) / block_weight).alias("mixed"),
        ceil(isolated_weight / block_weight).alias("pure"),
    )
    is_isolated = col("group").eqNullSafe(col("group_apart"))
    doc_hash = xxhash64("doc_id")
    block = when(is_isolated, col("mixed") + pmod(doc_hash, "pure")).otherwise(
        pmod(doc_hash, "mixed")
    )
    num_paired_blocks = col("mixed") + when(is_isolated, 0).otherwise(col("pure"))
    assignments = join_dimension(
        members, stage(layout), "bucket", counts="total"
    ).withColumn("block", block)
    assignments = assignments.withColumn(
        "other", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    block_pair = least("block", "other"), greatest("block", "other")
    tile = xxhash64("bucket", *block_pair).alias("tile")
    tiles = assignments.groupBy(
        tile, "band", (col("block") == col("other")).alias("diagonal")
    )
    return tiles.agg(_collect_sorted_members("doc_id", "group", "block", "signature"))


def _verified_links(
    tiles: DataFrame, candidates: DataFrame, rules: MinHashConfig
) -> DataFrame:
    """Prune each tile's pairs by signature, then join the texts and verify the remaining pairs."""
    schema = "tile long, doc_id long, partners array<long>"
    screened = stage(tiles.mapInArrow(partial(_screen_candidates, rules=rules), schema))
    with_texts = join_dimension(screened, candidates.select("doc_id", "text"), "doc_id")
    tiles = with_texts.groupBy("tile").agg(
        _collect_sorted_members("doc_id", "partners", "text")
    )
    return tiles.mapInArrow(partial(_verify_tiles, rules=rules), "node long, root long")


def _collect_sorted_members(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns))).alias("members")


def _shingle_sets(
    texts: pa.Array, rules: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and a flat array of each text's sorted, distinct shingles."""
    words = Words.between_blanks(texts)
    offsets, shingles = words.shingles(rules.shingle_words, short_as_one=True)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return sizes_to_offsets(is_first)[offsets], shingles[is_first[:-1]]


def _list_shingles(
    batches: Iterable[pa.RecordBatch], rules: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        offsets, shingles = _shingle_sets(chunk["text"], rules)
        shingle_sets = build_list_array(offsets, shingles.view(np.int64))
        yield chunk.select(["doc_id", "group"]).append_column("shingles", shingle_sets)


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], rules: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, set digest and signature (16 bits per min-hash)."""
    multipliers = (
        np.random.default_rng(rules.seed).integers(0, 2**32, rules.hashes, np.uint32)
        | 1
    )
    for chunk in iter_text_chunks(batches):
        offsets, shingles = _shingle_sets(chunk["text"], rules)
        sizes, shingles32 = np.diff(offsets), shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        signatures = np.zeros((len(chunk), rules.hashes), np.uint16)
        min_hashes = [
            np.minimum.reduceat(shingles32 * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[sizes > 0] = np.column_stack(min_hashes)
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def filter_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that have enough matching min-hashes after every batch."""
    matches = np.zeros(len(left), np.int64)
    for batch, threshold in zip(np.hsplit(signatures, len(min_matches)), min_matches):
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        keep_mask = matches >= threshold
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        if not len(left):
            break
    return left, right


def _screen_candidates(
    batches: Iterable[pa.RecordBatch], rules: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in each tile's unpruned pairs, with their higher-ID ``partners``."""
    min_matches = rules.fewest_matches()
    id_type = pa.int64()
    schema = pa.schema(
        {"tile": id_type, "doc_id": id_type, "partners": pa.list_(id_type)}
    )
    for batch in batches:
        offsets, members = unpack_list_array(batch["members"])
        tiles = batch.drop_columns("members").to_pylist()
        rows = []
        for tile, (start, end) in zip(tiles, pairwise(offsets.tolist()), strict=True):
            doc_ids, groups, blocks = fields(
                members[start:end], "doc_id", "group", "block"
            )
            _, signature_bytes = unpack_binary_array(
                members[start:end].field("signature")
            )
            signatures = signature_bytes.view(np.uint16).reshape(
                end - start, rules.hashes
            )
            pair_mask = (groups[:, None] != groups) & (
                tile["diagonal"] | (blocks[:, None] != blocks)
            )
            left, right = filter_candidate_pairs(
                signatures, *np.nonzero(np.triu(pair_mask)), min_matches
            )
            left, right = _deduplicate_band_pairs(
                tile["band"], signatures, left, right, rules
            )
            for member in np.union1d(left, right):
                pair_start, pair_end = np.searchsorted(left, [member, member + 1])
                rows.append(
                    (tile["tile"], doc_ids[member], doc_ids[right[pair_start:pair_end]])
                )
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _deduplicate_band_pairs(
    band: int,
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rules: MinHashConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that share an earlier band, since that band's bucket already covers them."""
    for start in range(0, band * rules.band_rows, rules.band_rows):
        if not len(left):
            break
        earlier_band = signatures[:, start : start + rules.band_rows]
        differs = (earlier_band[left] != earlier_band[right]).any(axis=1)
        left, right = left[differs], right[differs]
    return left, right


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], rules: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for tile in batch["members"]
            for edge in _find_spanning_links(tile.values, rules)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )


def _find_spanning_links(
    members: pa.StructArray, rules: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Verify a tile's pairs by exact Jaccard similarity, skipping pairs already connected."""
    (doc_ids,) = fields(members, "doc_id")
    offsets, shingles = _shingle_sets(members.field("text"), rules)
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    last_seen_in = np.full(len(unique_shingles), -1)
    components = np.arange(len(doc_ids))
    for member, partners in enumerate(members.field("partners")):
        partner_idx = np.searchsorted(doc_ids, partners.values.to_numpy())
        partner_idx = partner_idx[components[partner_idx] != components[member]]
        if not len(partner_idx):
            continue
        last_seen_in[codes[offsets[member] : offsets[member + 1]]] = member
        is_shared = (
            last_seen_in[codes[concat_ranges(offsets[partner_idx], sizes[partner_idx])]]
            == member
        )
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[partner_idx])[:-1], dtype=np.int64
        )
        matched_idx = partner_idx[
            100 * overlap
            >= rules.percent * (sizes[member] + sizes[partner_idx] - overlap)
        ]
        matched_components, first_idx = np.unique(
            components[matched_idx], return_index=True
        )
        components[np.isin(components, matched_components)] = components[member]
        yield from (
            (doc_id, doc_ids[member]) for doc_id in doc_ids[matched_idx[first_idx]]
        )
