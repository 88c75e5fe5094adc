"""Helpers shared by the operators for reading, deduplicating and joining corpus tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_json,
    transform,
)

from retailrec.functions.text import named
from retailrec.operators.joins import join_dimension
from retailrec.runtime import stage


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def row_as_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct to avoid name collisions."""
    return struct(*map(named, df.drop(*exclude).columns)).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark does not reuse subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per ID, as required by operators that compare rows and reference them by ID.

    Rows with a null ID are dropped. Among duplicates, the row with the greatest ``content_col`` is
    kept. If IDs are already unique, only the ID column is read and full rows are not shuffled.
    """
    df = df.filter(isnotnull(id_col))
    duplicate_ids = stage(
        df.groupBy(col(id_col).alias("id")).count().filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return df
    rows = df.select(col(id_col).alias("id"), row_as_struct(df))
    rows = join_dimension(rows, duplicate_ids, "id", "left", counts="count")
    max_row = max_by("row", struct(col("row")[content_col], to_json("row")))
    deduplicated = (
        rows.filter(isnotnull("count")).groupBy("id").agg(max_row.alias("row"))
    )
    return (
        rows.filter(isnull("count")).select("row.*").union(deduplicated.select("row.*"))
    )


def join_by_id(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join documents to annotations that have at most one row per ``doc_id``.

    Annotations are never broadcast: they grow with the corpus, and numeric arrays take many times
    their stored size in memory.
    """
    return docs.join(annotations_df.hint("merge"), "doc_id", how)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the tasks expect."""
    typed = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return typed.toDF("doc_id", "text")
