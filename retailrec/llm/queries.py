"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from retailrec.llm.chat import format_chats
from retailrec.llm.decontamination import flag_contaminated
from retailrec.llm.embeddings import find_similar_vectors
from retailrec.llm.language import fit_language_model, identify_languages
from retailrec.llm.lines import remove_repeated_lines
from retailrec.llm.minhash import find_near_duplicates
from retailrec.llm.packing import fill_batches, list_sequences
from retailrec.llm.passages import remove_repeated_passages
from retailrec.llm.quality import QualityModel, fit_quality_model, score_quality
from retailrec.llm.tables import select_id_and_text, read_table

# Holdout splits, as (number of folds, index of the held-out fold).
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (3, 1)


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns it to ``fold``, or null for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on the ``labels`` table, excluding held-out documents."""
    return fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out(*QUALITY_FOLD))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = select_id_and_text(read_table(spark, sf_dir, "documents"))
    scored = score_quality(docs, quality_model(spark, docs, sf_dir))
    return scored.select("doc_id", held_out(*QUALITY_FOLD), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's similarity links and group among vectors with the same label."""
    return find_similar_vectors(read_table(spark, sf_dir, "embeddings"))


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair each conversation's roles and format it as ChatML text."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that duplicate an earlier line in the corpus."""
    return remove_repeated_lines(
        select_id_and_text(read_table(spark, sf_dir, "documents"))
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the supporting evidence."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the passages that also occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(*LANGUAGE_FOLD)))
    predictions = identify_languages(select_id_and_text(docs), model)
    return predictions.select("doc_id", held_out(*LANGUAGE_FOLD), "lang_pred", "score")


def training_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bucket, batch, slot and padded token IDs for each sequence of each document."""
    return list_sequences(fill_batches(read_table(spark, sf_dir, "documents")))
