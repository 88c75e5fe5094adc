"""Pipeline that turns raw documents into training batches.

Each stage consumes the output of the previous one. All but the last preserve the columns of
``documents``. ``sf_dir`` is the directory containing ``documents``, ``labels`` and ``benchmark``.

From the second stage on, ``doc_id`` is the primary key: rows with a null ID are dropped, and
duplicate IDs resolve to the row whose text sorts last. Nulls in other columns pass through, as do
extra columns of any name. Empty input produces no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from retailrec.llm.decontamination import drop_contaminated
from retailrec.llm.lines import remove_repeated_lines
from retailrec.llm.minhash import drop_near_duplicates
from retailrec.llm.packing import fill_batches, list_sequences
from retailrec.llm.quality import filter_by_quality
from retailrec.llm.queries import quality_model
from retailrec.llm.tables import read_table, row_as_struct
from retailrec.runtime import eager_shuffle_cleanup, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, all are kept."""
    return filter_by_quality(docs, quality_model(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, updating ``n_chars`` and dropping documents left blank as a result."""
    has_removed_lines = col("removed_lines") > 0
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", row_as_struct(docs, "text"))
    )
    deduped = deduped.filter(~has_removed_lines | col("text").rlike(r"\S"))
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(has_removed_lines, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*(column.alias(name) for name, column in columns.items()))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return each sequence's bucket, batch, slot and padded token IDs."""
    return list_sequences(fill_batches(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
    return docs
