"""File-based storage for tables shared between pipeline stages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StringType, StructType

from retailrec.errors import MissingTableError
from retailrec.runtime import run_concurrently, scratch_folder
from retailrec.sources import csv_files, filesystem

SUCCESS_MARKER = "_SUCCESS"

# Null marker for free-text CSV tables, where empty strings are distinct from null. A literal value
# consisting of backslashes followed by N is escaped with an extra backslash.
CSV_NULL = r"\N"


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    Attributes:
        name: Directory name, without the format suffix.
        schema: Schema applied on read.
        partition_by: Partition columns.
        free_text: Whether values may be empty or contain line breaks; only affects CSV.
        rebalanced: Whether to shuffle by partition columns before writing, to reduce file count.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    free_text: bool = False
    rebalanced: bool = True


def create_overwrite_writer(
    df: DataFrame, partition_by: tuple[str, ...] = (), *, rebalance: bool = True
) -> DataFrameWriter:
    """Return a writer that overwrites the entire table and writes a success marker on completion.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    return (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


@dataclass(frozen=True)
class Warehouse:
    """Tables stored in one format under a root directory. A table exists only once committed."""

    spark: SparkSession
    folder: str
    table_format: str = "parquet"

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.folder}/{table.name}.{self.table_format}"

    def has(self, table: Table) -> bool:
        """Return whether the table has a success marker, indicating a completed write."""
        return filesystem.exists(self.spark, f"{self.path(table)}/{SUCCESS_MARKER}")

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema; raise if it is missing or incomplete."""
        path = self.path(table)
        if not self.has(table):
            raise MissingTableError(
                f"Table '{table.name}' is missing or unfinished at {path}"
            )
        if self.table_format == "parquet":
            df = self.spark.read.schema(table.schema).parquet(path)
        else:
            df = csv_files.scan_csv(
                self.spark,
                path,
                table.schema,
                line_breaks=table.free_text,
                **_csv_options(table),
            )
            df = _replace_in_free_text(df, table, r"\A\\(\\+N)\z", "$1")
        return df.select(table.schema.names) if table.partition_by else df

    def read_optional(self, table: Table) -> DataFrame | None:
        """Read the table, or return ``None`` if it is missing or incomplete."""
        return self.read(table) if self.has(table) else None

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Parquet output also retains undeclared columns."""
        path = filesystem.validate_overwrite_path(self.spark, self.path(table))
        partition_options = {
            "partition_by": table.partition_by,
            "rebalance": table.rebalanced,
        }
        if self.table_format == "parquet":
            create_overwrite_writer(df, **partition_options).parquet(
                path, compression="zstd"
            )
        else:
            df = _replace_in_free_text(df, table, r"\A\\+N\z", r"\\$0")
            writer = create_overwrite_writer(
                df.select(table.schema.names), **partition_options
            )
            writer.options(**csv_files.WRITE_OPTIONS, **_csv_options(table)).csv(path)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an ad hoc table using the DataFrame's schema, then read it back."""
        table = Table(name, df.schema, free_text=True)
        self.write(table, df)
        return self.read(table)

    def write_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite multiple independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *item) for item in table_dfs.items())
        )

    def build_all(self, builders: Mapping[Table, Callable[[], DataFrame]]) -> None:
        """Build and write tables concurrently, for builders that trigger their own Spark jobs."""

        def build_table(table: Table) -> None:
            self.write(table, builders[table]())

        run_concurrently(
            self.spark, *(partial(build_table, table) for table in builders)
        )


def get_output_warehouse(
    spark: SparkSession, output_dir: str | None, table_format: str = "parquet"
) -> Warehouse:
    """Return a warehouse at ``output_dir``, defaulting to a new shared scratch directory."""
    return Warehouse(spark, output_dir or scratch_folder(spark, "output"), table_format)


def _csv_options(table: Table) -> dict[str, str]:
    return {"lineSep": "\n", "nullValue": CSV_NULL if table.free_text else ""}


def _replace_in_free_text(
    df: DataFrame, table: Table, pattern: str, replacement: str
) -> DataFrame:
    columns = [
        f.name for f in table.schema if table.free_text and f.dataType == StringType()
    ]
    return df.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in columns}
    )
