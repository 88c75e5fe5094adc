"""A sparse matrix stored as three DataFrames, with long natural keys replaced by integer IDs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from retailrec.operators.joins import fits_in_broadcast, join_dimensions
from retailrec.operators.ranking import with_sequential_id
from retailrec.operators.search.cells import CELL_COLUMNS
from retailrec.operators.sieve import KeyBloomFilter
from retailrec.runtime import run_concurrently, stage

_STAT_COLUMNS = ("value", "width", "squares", "height")


@dataclass(frozen=True)
class SparseMatrix:
    """Positive integers indexed by ``row`` and ``column``, such as units by customer and article.

    A search shuffles many times more entries than the matrix has, so entries use 8-byte IDs
    instead of natural keys. IDs are assigned in key order, so they can be used to break ties.

    Attributes:
        rows: ``row_key``, ``row``, ``width`` (cell count) and ``squares`` (squared norm).
        columns: ``column_key``, ``column`` and ``height`` (upper bound on the cell count).
        cells: ``row``, ``column`` and ``value``, with their row and column statistics.
    """

    rows: DataFrame
    columns: DataFrame
    cells: DataFrame

    @classmethod
    def of(
        cls, entries: DataFrame, row: str, column: str, value: str, min_total: int = 1
    ) -> SparseMatrix:
        """Build a matrix from a stored or materialised table with one entry per row and column.

        Rows whose values sum to less than ``min_total`` are dropped.
        """
        return cls.several(entries, row, column, [value], min_total)[0]

    @classmethod
    def several(
        cls,
        entries: DataFrame,
        row: str,
        column: str,
        values: Sequence[str],
        min_total: int = 1,
        row_keys: DataFrame | None = None,
    ) -> list[SparseMatrix]:
        """Build one matrix per column in ``values``, with shared IDs. Null values are skipped.

        If the entries identify rows by surrogate keys, ``row_keys`` maps them to natural keys.
        """
        value_columns = {n: f"value_{n}" for n in range(len(values))}
        entries = entries.select(row, column, *values)
        entries = entries.toDF("label", "column_key", *value_columns.values())
        widths = [
            when(F.sum(value) >= min_total, count(value)).alias(f"width_{n}")
            for n, value in value_columns.items()
        ]
        squared_norms = [
            F.sum(F.pow(value, 2)).alias(f"squares_{n}")
            for n, value in value_columns.items()
        ]
        heights = [
            count(value).alias(f"height_{n}") for n, value in value_columns.items()
        ]
        row_stats = entries.groupBy("label").agg(*widths, *squared_norms)
        row_stats = row_stats.dropna(
            "all", subset=[f"width_{n}" for n in value_columns]
        )
        if row_keys is None:
            row_stats = row_stats.withColumnRenamed("label", "row_key")
        else:
            keys = row_keys.toDF("label", "row_key").dropDuplicates(["label"])
            row_stats = row_stats.join(keys.hint("merge"), "label")
        column_stats = entries.groupBy("column_key").agg(*heights)
        rows, columns = run_concurrently(
            entries.sparkSession,
            lambda: with_sequential_id(row_stats, ["row_key"], "row"),
            lambda: with_sequential_id(column_stats, ["column_key"], "column"),
        )
        row_lookup = (
            rows.withColumnRenamed("row_key", "label") if row_keys is None else rows
        )
        dimensions = {"label": row_lookup.drop("row_key"), "column_key": columns}
        cells = stage(join_dimensions(entries, dimensions).drop(*dimensions), "zstd")
        rows = rows.drop("label")
        return [
            cls(*(_select_matrix(df, n) for df in (rows, columns, cells)))
            for n in value_columns
        ]

    def only_rows(self, keys: DataFrame) -> SparseMatrix:
        """Filter to the row keys in a one-column DataFrame, without shuffling other rows' cells."""
        rows = self.rows.join(keys.toDF("row_key").distinct(), "row_key", "left_semi")
        rows = stage(rows, "zstd")
        row_ids = stage(rows.select("row"))
        cells = self.cells
        if not fits_in_broadcast(row_ids):
            cells = KeyBloomFilter(row_ids, "row").caught(cells)
        cells = cells.join(row_ids, "row", "left_semi")
        return SparseMatrix(rows, self.columns, stage(cells, "zstd"))

    def row_vectors(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all rows, or those in a one-column DataFrame, as cells for cosine scoring."""
        cells = self.cells if keys is None else self.only_rows(keys).cells
        return cells.select("row", "column", "value", "squares", "height").toDF(
            *CELL_COLUMNS
        )

    def rows_with_widths(self) -> DataFrame:
        """Return all ``row_vectors`` with their ``width``, which a search adds to its matches."""
        cells = self.cells.select(
            "row", "column", "value", "squares", "height", "width"
        )
        return cells.toDF(*CELL_COLUMNS, "width")

    def column_vectors(self) -> DataFrame:
        """Return the columns as cells for unnormalised dot product scoring."""
        return self.cells.select("column", "row", "value", lit(1.0), "width").toDF(
            *CELL_COLUMNS
        )

    def with_row(self, df: DataFrame, id_col: str, key_col: str) -> DataFrame:
        """Look up the row key for each ID in ``id_col`` and add it as ``key_col``."""
        return df.join(
            self.rows.select("row", "row_key").toDF(id_col, key_col), id_col, "left"
        )

    def with_column(self, df: DataFrame, id_col: str, key_col: str) -> DataFrame:
        """Look up the matrix column key for each ID in ``id_col`` and add it as ``key_col``."""
        keys = self.columns.select("column", "column_key").toDF(id_col, key_col)
        return df.join(keys, id_col, "left")


def _select_matrix(df: DataFrame, index: int) -> DataFrame:
    """Select one matrix's data from a DataFrame that holds the statistics of several."""
    keys = [name for name in df.columns if not name.startswith(_STAT_COLUMNS)]
    stat_columns = [name for name in _STAT_COLUMNS if f"{name}_{index}" in df.columns]
    selected = df.select(
        *keys, *(col(f"{name}_{index}").alias(name) for name in stat_columns)
    )
    selected = selected.dropna(subset=stat_columns)
    return selected.filter(col("height") > 0) if "height" in stat_columns else selected
