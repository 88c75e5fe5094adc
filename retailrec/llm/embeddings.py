"""Near-duplicate detection for embeddings using spherical-cap filters.

Each distinct vector is list-decoded to the filters that it passes. Vectors that share a filter
become candidate pairs, which are verified by cosine similarity.

The self-join on filters runs on *cells*: groups of vectors with the same label and nearest filter.
A dense cluster occupies few cells regardless of its size, so it yields few candidate rows. Each
vector belongs to one cell, so no pair is verified or counted twice. Cells are split into blocks,
and each pair of blocks (a *tile*) is verified with one matrix multiplication, emitting only node
degrees and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from retailrec.llm.arrays import fields, sizes_to_offsets, build_list_array
from retailrec.llm.product_code import BLOCKS, ProductCodes
from retailrec.llm.tables import deduplicate_by_id
from retailrec.operators.graph import connected_components
from retailrec.operators.joins import join_dimension, join_dimensions
from retailrec.runtime import eager_shuffle_cleanup, stage, get_task_count
from retailrec.settings import SEED

VECTORS_PER_BLOCK = 512
MIN_CODEWORDS = 64

# Number of block scores that a task holds in memory at once while decoding.
_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class CapFilterConfig:
    """Similarity threshold and recall settings for near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to be linked.
        codes: Number of product codes. The default gives over 99% recall at a cosine of 0.93,
            and higher recall for closer pairs; a lower threshold needs more codes.
        mean_filters: Average number of filters that a vector passes per code.
        words: Codewords per block of the code. By default it scales with the largest label group,
            so that each vector collides with about one unrelated vector by chance.
        seed: Random seed used to generate the codes.
    """

    min_cosine: float = 0.93
    codes: int = 48
    mean_filters: int = 2
    words: int | None = None
    seed: int = SEED


def find_similar_vectors(
    embeddings: DataFrame,
    rules: CapFilterConfig = CapFilterConfig(),
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` values meet the cosine threshold.

    Cosine similarity is computed in double precision. A row has no links if its label or vector is
    null, or the vector is empty, all zeros or contains a null or non-finite value. Vectors of
    different dimensions never link. Null and duplicate IDs are handled by ``deduplicate_by_id``.

    Returns:
        One row per vector: ``vec_id``, ``n_links`` (number of direct neighbors), ``component_id``
        (smallest ID in its connected component) and ``kept`` (whether the two IDs are equal).
    """
    with eager_shuffle_cleanup(embeddings.sparkSession):
        vectors = embeddings.select(col("vec_id").cast("long"), "embedding", "label")
        vectors = deduplicate_by_id(vectors, "vec_id", "embedding").withColumn(
            "digest", _vector_digest()
        )
        distinct_vectors = (
            vectors.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                first("label").alias("label"),
                first("embedding").alias("embedding"),
            )
        )
        distinct_vectors = stage(distinct_vectors)
        tiles = _build_tiles(
            _decoded(distinct_vectors.drop("digest"), rules), block_vectors
        )
        verify = partial(_verify_tiles, min_cosine=rules.min_cosine)
        links = stage(tiles.mapInArrow(verify, "node long, root long, links long"))
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(links.select("node", "root"))
        nodes = distinct_vectors.select("digest", "node", "copies").join(
            degrees, "node", "left"
        )
        nodes = stage(nodes.join(components, "node", "left").fillna({"links": 0}))
    component_id = coalesce("root", "node", "vec_id")
    return join_dimension(
        vectors.select("vec_id", "digest"), nodes, "digest", "left", "copies"
    ).select(
        "vec_id",
        coalesce(col("links") + col("copies") - 1, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Hash the label and embedding into a deduplication key, or return null for invalid rows."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    hashes = (xxhash64(lit(salt), "label", "embedding") for salt in range(2))
    return when(is_valid, concat_ws(":", *map(F.hex, hashes)))


def _decoded(vectors: DataFrame, rules: CapFilterConfig) -> DataFrame:
    """Add ``filters`` and ``cell`` columns, both scoped to the vector's label and dimension."""
    max_label_count = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    filters_needed = max_label_count * rules.codes * rules.mean_filters**2
    words = rules.words or max(MIN_CODEWORDS, math.ceil(filters_needed ** (1 / BLOCKS)))
    repartitioned = vectors.repartition(get_task_count(vectors.sparkSession), "node")
    schema = repartitioned.withColumn("filters", lit(None).cast("array<long>")).schema
    decoded = repartitioned.mapInArrow(
        partial(_assign_filters, rules=rules, words=words), schema
    )
    keys = transform(
        "filters", lambda filter_id: xxhash64("label", size("embedding"), filter_id)
    )
    return stage(
        decoded.withColumn("filters", keys).withColumn("cell", col("filters")[0])
    )


def _build_tiles(vectors: DataFrame, block_vectors: int) -> DataFrame:
    """Return the ``left`` and ``right`` blocks of every tile that may contain a similar pair."""
    cells = vectors.groupBy("cell").agg(count("*").alias("size"))
    cells = stage(cells.withColumn("blocks", ceil(col("size") / block_vectors)))
    vectors = stage(join_dimension(vectors, cells, "cell", counts="size"))
    block_id = xxhash64("cell", pmod(xxhash64("node"), "blocks"))
    members = collect_list(struct("node", "copies", "label", "embedding")).alias(
        "members"
    )
    blocks = stage(vectors.groupBy(block_id.alias("block")).agg(members))

    def explode_block_ids(cell: Column) -> Column:
        indices = sequence(lit(0), cell["blocks"] - 1)
        return explode(transform(indices, lambda index: xxhash64(cell["cell"], index)))

    pairs = _find_candidate_cell_pairs(vectors).withColumn(
        "left_block", explode_block_ids(col("one"))
    )
    pairs = pairs.repartition(
        get_task_count(vectors.sparkSession), "left_block", "other"
    )
    pairs = pairs.withColumn("right_block", explode_block_ids(col("other")))
    is_canonical = (col("one") != col("other")) | (
        col("left_block") <= col("right_block")
    )
    lookups = {
        f"{side}_block": blocks.toDF(f"{side}_block", side)
        for side in ("left", "right")
    }
    return join_dimensions(
        stage(pairs.filter(is_canonical).select(*lookups)), lookups
    ).select("left", "right")


def _find_candidate_cell_pairs(vectors: DataFrame) -> DataFrame:
    """Return the distinct pairs of cells (``one``, ``other``) that share a filter.

    A cell with multiple vectors is also paired with itself.
    """
    cell = struct("cell", "blocks")
    cell_filters = vectors.select(explode("filters").alias("filter"), cell.alias("one"))
    entries = stage(cell_filters.distinct())
    shared_filters = stage(entries.groupBy("filter").count().filter(col("count") > 1))
    entries = stage(
        join_dimension(entries, shared_filters, "filter", counts="count").drop("count")
    )
    pairs = join_dimension(entries, entries.withColumnRenamed("one", "other"), "filter")
    cross_cell_pairs = pairs.filter(col("one.cell") < col("other.cell")).select(
        "one", "other"
    )
    return cross_cell_pairs.union(
        vectors.filter(col("size") > 1).select(cell, cell)
    ).distinct()


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two so that its squared norm cannot overflow or underflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_filters(
    batches: Iterable[pa.RecordBatch], rules: CapFilterConfig, words: int
) -> Iterator[pa.RecordBatch]:
    codes_by_dim: dict[int, ProductCodes] = {}
    chunk_size = max(_SCORES_PER_BATCH // (BLOCKS * words), 1)
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique().to_pylist():
            if dim not in codes_by_dim:
                codes_by_dim[dim] = ProductCodes(
                    dim, rules.codes, words, rules.mean_filters, rules.seed
                )
            dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(dim_batch), chunk_size):
                chunk = dim_batch.slice(start, chunk_size)
                matrix = _to_scaled_matrix(chunk["embedding"])
                counts, filters = codes_by_dim[dim].decode(
                    matrix / np.linalg.norm(matrix, axis=1)[:, None]
                )
                yield chunk.append_column(
                    "filters", build_list_array(sizes_to_offsets(counts), filters)
                )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["left"], batch["right"], strict=True)
        links = np.hstack(
            [
                _find_tile_links(left.values, right.values, min_cosine)
                for left, right in tiles
            ]
        )
        yield pa.record_batch(list(links), ["node", "root", "links"])


def _find_tile_links(
    left: pa.StructArray, right: pa.StructArray, min_cosine: float
) -> np.ndarray:
    """Return a (3, n) array of node ID, local root and link count for a tile's linked vectors."""
    a = _to_scaled_matrix(left.field("embedding"))
    b = _to_scaled_matrix(right.field("embedding"))
    a_ids, a_copies, a_labels = fields(left, "node", "copies", "label")
    b_ids, b_copies, b_labels = fields(right, "node", "copies", "label")
    cosines = a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    adjacency = (
        (cosines >= min_cosine)
        & (a_ids[:, None] != b_ids)
        & (a_labels[:, None] == b_labels)
    )
    if a_ids[0] == b_ids[0]:
        adjacency = np.triu(adjacency)
    a_roots = a_ids
    b_roots = b_ids
    converged = not adjacency.any()
    while not converged:
        b_roots = np.minimum(
            b_roots, np.where(adjacency, a_roots[:, None], b_roots).min(axis=0)
        )
        next_a_roots = np.where(adjacency, b_roots, a_roots[:, None]).min(axis=1)
        a_roots, converged = next_a_roots, np.array_equal(next_a_roots, a_roots)
    links = np.hstack(
        [[a_ids, a_roots, adjacency @ b_copies], [b_ids, b_roots, a_copies @ adjacency]]
    )
    return links[:, links[2] > 0]
