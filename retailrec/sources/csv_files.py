"""Round-trip-safe readers and writers for CSV with headers, plus decimal-comma report export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, regexp_replace
from pyspark.sql.types import DecimalType, StructType

from retailrec.errors import SchemaError
from retailrec.sources.filesystem import validate_overwrite_path

# Standard CSV: embedded quotes are escaped by doubling, and backslashes are literal.
DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
STRICT_READ_OPTIONS = {**DIALECT, "enforceSchema": False, "mode": "FAILFAST"}
WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size because each multiline CSV file is read by a single task.
ROWS_PER_FILE = 250_000


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV files at ``path``."""
    return spark.read.options(**DIALECT).csv(path).columns


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    line_breaks: bool,
    **options: object,
) -> DataFrame:
    """Read CSV files lazily; a header mismatch or malformed value fails the scan.

    ``line_breaks`` enables multiline mode, where files are not splittable and get one task each.
    """
    reader = spark.read.options(**STRICT_READ_OPTIONS, multiLine=line_breaks, **options)
    return reader.schema(schema).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, eagerly validating the header against the schema.

    Empty strings are read as null.
    """
    header = read_header(spark, path)
    if header != schema.names:
        raise SchemaError(f"{path} has the header {header}, expected {schema.names}")
    return scan_csv(spark, path, schema, line_breaks=True, lineSep="\n")


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header and a per-file row limit, overwriting any previous export."""
    writer = df.write.mode("overwrite").options(
        **WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(validate_overwrite_path(df.sparkSession, path))


def write_decimal_comma_csv(
    report_df: DataFrame, path: str, scales: Mapping[str, int]
) -> None:
    """Write a small report as one CSV file for spreadsheets that expect decimal commas (``0,25``).

    ``scales`` maps column names to decimal places. These columns are rounded half to even and
    stripped of trailing zeros.
    """
    formatted_columns = {}
    for name, scale in scales.items():
        fixed_point = bround(name, scale).cast(DecimalType(38, scale)).cast("string")
        formatted_columns[name] = regexp_replace(fixed_point, r"\.(\d+?)0*$", ",$1")
    write_csv(report_df.withColumns(formatted_columns).coalesce(1), path)
