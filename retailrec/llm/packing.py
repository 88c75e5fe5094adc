"""Batch documents for training, using length bucketing to minimize padding.

Documents are tokenized and split into sequences. Dynamic programming over the histogram of all
sequence lengths picks the bucket lengths that minimize padding, and each bucket's sequences are
assigned, in a seeded random order, to batches that fill a token budget.

Only token counts are shuffled to build the plan. The histogram has one entry per possible length,
and each bucket is ranked across many tasks, so neither becomes a bottleneck as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from retailrec.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    unpack_binary_array,
    iter_text_chunks,
)
from retailrec.llm.tables import select_id_and_text, join_by_id, deduplicate_by_id
from retailrec.llm.tokens import Tokenizer, read_rank_file
from retailrec.operators.ranking import rank_all
from retailrec.runtime import create_local_dataframe, stage
from retailrec.settings import SEED

# Each distinct word is encoded once per chunk, so large chunks are more efficient.
_ENCODING_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class PackingConfig:
    """Tokenization, length bucketing and batch size settings.

    Attributes:
        max_length: Maximum tokens per sequence; longer documents are split into several.
        buckets: Maximum number of distinct lengths that sequences are padded to.
        token_budget: Maximum tokens per batch, including padding.
        rank_file: Tokenizer vocabulary file; see ``read_rank_file``. Only needed on the driver.
        seed: Seed for the sequence order within a bucket.
    """

    max_length: int = 2_048
    buckets: int = 16
    token_budget: int = 65_536
    rank_file: str | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "buckets must be positive, and max_length from 1 to token_budget"
            )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to ``max_buckets`` ascending bucket lengths that minimize total padding."""
    lengths = sorted(histogram)
    cumulative_counts = sizes_to_offsets([histogram[length] for length in lengths])
    # cost[n] is the minimum token count, including padding, for the n shortest lengths.
    cost = cumulative_counts * np.array([0, *lengths])
    splits = []
    for _ in range(min(max_buckets, len(lengths)) - 1):
        best_cost = cost.copy()
        split = np.zeros(len(cost), np.int64)
        for n, length in enumerate(lengths, 1):
            split_costs = (
                cost[:n] + (cumulative_counts[n] - cumulative_counts[:n]) * length
            )
            split[n] = split_costs.argmin()
            best_cost[n] = split_costs[split[n]]
        cost = best_cost
        splits.append(split)
    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def plan_batches(docs: DataFrame, rules: PackingConfig = PackingConfig()) -> DataFrame:
    """Split documents into sequences and assign every sequence to a batch.

    Each document ends with an end-of-text token; a null or empty text has only that token.
    Null and duplicate IDs are handled by ``deduplicate_by_id``, and other columns are ignored.

    Returns:
        One row per sequence: ``doc_id``, ``token_start`` and ``n_tokens`` (its span in the
        document), ``bucket_length``, ``padding``, ``batch_id`` (consecutive from 0) and ``slot``
        (its row in the batch). Only the last batch of each bucket may be partial.
    """
    count_tokens = partial(_count, rank_file=_broadcast_rank_file(docs, rules))
    token_counts = stage(
        deduplicate_by_id(select_id_and_text(docs)).mapInArrow(
            count_tokens, "doc_id long, size long"
        )
    )
    return _build_plan(token_counts, rules)


def fill_batches(
    docs: DataFrame,
    plan: DataFrame | None = None,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Build padded token batches from a plan.

    If ``plan`` is omitted, the ``plan_batches`` plan is computed from the same tokenization pass.

    Returns:
        One row per batch: ``batch_id`` and the slot-ordered arrays ``doc_ids``, ``lengths``,
        ``input_ids`` and ``token_starts``. The ``input_ids`` are right-padded with the
        end-of-text token.
    """
    rank_file = _broadcast_rank_file(docs, rules)
    encode = partial(_encode_documents, rank_file=rank_file)
    schema = "doc_id long, size long, ids binary"
    tokens = deduplicate_by_id(select_id_and_text(docs)).mapInArrow(encode, schema)
    if plan is None:
        tokens = stage(tokens, compression="zstd")
        plan = _build_plan(tokens.drop("ids"), rules)
    assignment = struct("batch_id", "bucket_length", "slot", "token_start", "n_tokens")
    assignments = plan.groupBy("doc_id").agg(collect_list(assignment).alias("places"))
    sequences = join_by_id(tokens, assignments).select(
        "doc_id", "ids", inline("places")
    )
    id_bytes = Tokenizer(rank_file.value).id_type.itemsize
    token_ids = substring(
        "ids", col("token_start") * id_bytes + 1, col("n_tokens") * id_bytes
    )
    sequence = struct("slot", "doc_id", "n_tokens", "token_start", "ids")
    batches = sequences.withColumn("ids", token_ids).repartition("batch_id")
    batches = batches.groupBy("batch_id", "bucket_length")
    batches = batches.agg(sort_array(collect_list(sequence)).alias("rows"))
    schema = """batch_id long, doc_ids array<long>, lengths array<long>,
        input_ids array<array<int>>, token_starts array<long>"""
    return batches.mapInArrow(partial(_pad_sequences, rank_file=rank_file), schema)


def list_sequences(batches: DataFrame) -> DataFrame:
    """Explode batches into sequences with the ``plan_batches`` columns and padded ``input_ids``."""
    slots = posexplode(arrays_zip("doc_ids", "token_starts", "lengths", "input_ids"))
    bucket_length = size("row.input_ids").cast("long")
    return batches.select("batch_id", slots.alias("slot", "row")).select(
        col("row.doc_ids").alias("doc_id"),
        col("row.token_starts").alias("token_start"),
        col("row.lengths").alias("n_tokens"),
        bucket_length.alias("bucket_length"),
        (bucket_length - col("row.lengths")).alias("padding"),
        "batch_id",
        col("slot").cast("long"),
        "row.input_ids",
    )


def _broadcast_rank_file(docs: DataFrame, rules: PackingConfig) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(read_rank_file(rules.rank_file))


def _build_plan(token_counts: DataFrame, rules: PackingConfig) -> DataFrame:
    """Build the batch plan from per-document token counts in the ``size`` column."""
    spark = token_counts.sparkSession
    starts = explode(F.sequence(lit(0), col("size") - 1, lit(rules.max_length)))
    length = least(col("size") - col("token_start"), lit(rules.max_length))
    sequences = (
        token_counts.withColumn("token_start", starts)
        .withColumn("n_tokens", length)
        .drop("size")
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    schema = StructType.fromDDL(
        "n_tokens long, bucket_length long, rows long, first_batch long"
    )
    layout = broadcast(
        create_local_dataframe(spark, _compute_bucket_layout(histogram, rules), schema)
    )
    sort_keys = [
        xxhash64("doc_id", "token_start", lit(rules.seed)),
        "doc_id",
        "token_start",
    ]
    ranked = rank_all(sequences.join(layout, "n_tokens"), ["bucket_length"], sort_keys)
    return ranked.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket_length",
        (col("bucket_length") - col("n_tokens")).alias("padding"),
        expr("first_batch + (rank - 1) div rows").alias("batch_id"),
        ((col("rank") - 1) % col("rows")).alias("slot"),
    )


def _compute_bucket_layout(
    histogram: Mapping[int, int], rules: PackingConfig
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each sequence length with its bucket's length, batch size and first batch ID."""
    prev_boundary = first_batch = 0
    for boundary in find_optimal_boundaries(histogram, rules.buckets):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        batch_size = rules.token_budget // boundary
        yield from ((length, boundary, batch_size, first_batch) for length in lengths)
        first_batch += -(-sum(histogram[length] for length in lengths) // batch_size)
        prev_boundary = boundary


def _count(
    batches: Iterable[pa.RecordBatch], rank_file: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(rank_file.value)
    for chunk in iter_text_chunks(batches, _ENCODING_CHUNK_BYTES):
        token_counts = tokenizer.count(chunk["text"]) + 1
        yield pa.record_batch({"doc_id": chunk["doc_id"], "size": token_counts})


def _encode_documents(
    batches: Iterable[pa.RecordBatch], rank_file: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(rank_file.value)
    for chunk in iter_text_chunks(batches, _ENCODING_CHUNK_BYTES):
        token_ids = tokenizer.encode_all(chunk["text"])
        token_counts = (
            np.diff(unpack_binary_array(token_ids)[0]) // tokenizer.id_type.itemsize + 1
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "size": token_counts, "ids": token_ids}
        )


def _pad_sequences(
    batches: Iterable[pa.RecordBatch], rank_file: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Right-pad sequences with end-of-text tokens, the first of which terminates the document."""
    tokenizer = Tokenizer(rank_file.value)
    for batch in (chunk[i : i + 1] for chunk in batches for i in range(len(chunk))):
        rows, bucket_length = batch["rows"].flatten(), batch["bucket_length"][0].as_py()
        offsets, data = unpack_binary_array(rows.field("ids"))
        is_text = (
            np.arange(bucket_length)
            < np.diff(offsets)[:, None] // tokenizer.id_type.itemsize
        )
        padded_ids = np.full(is_text.shape, tokenizer.end_of_text, np.int32)
        padded_ids[is_text] = data.view(tokenizer.id_type)
        by_slot = {
            "doc_ids": rows.field("doc_id"),
            "lengths": rows.field("n_tokens"),
            "input_ids": build_list_array(
                np.arange(len(rows) + 1) * bucket_length, padded_ids.ravel()
            ),
            "token_starts": rows.field("token_start"),
        }
        list_columns = {
            name: build_list_array(sizes_to_offsets([len(rows)]), values)
            for name, values in by_slot.items()
        }
        yield pa.record_batch({"batch_id": batch["batch_id"], **list_columns})
