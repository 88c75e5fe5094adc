"""Readers for raw inputs stored as ``<name>.parquet`` or ``<name>.csv`` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
)

from retailrec.errors import MissingTableError, SchemaError
from retailrec.functions.text import named
from retailrec.settings import TABLE_FORMATS
from retailrec.sources import csv_files, filesystem, schemas

# Only these inputs contain free text. The others are read line by line to keep files splittable.
MULTILINE_INPUTS = ("customers", "articles")


def resolve_input_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of an input table, preferring Parquet when both formats exist."""
    for table_format in TABLE_FORMATS:
        path = f"{folder}/{name}.{table_format}"
        if filesystem.exists(spark, path):
            return path
    raise MissingTableError(
        f"Input '{name}' is missing: no {name}.parquet or .csv in {folder}"
    )


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table's declared columns; raise on a missing column or incompatible type."""
    return read_validated_input(spark, folder, name).select(schemas.INPUTS[name].names)


def read_validated_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table and validate its schema, keeping extra columns after the declared ones.

    Columns are matched by name, ignoring order and case. Extra CSV columns are read as strings.
    """
    path = resolve_input_path(spark, folder, name)
    expected_schema = schemas.INPUTS[name]
    if path.endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), expected_schema, name)
    types = {field.name: field.dataType for field in expected_schema}
    header = csv_files.read_header(spark, path)
    csv_schema = schemas.schema(
        **{col: types.get(col.lower(), schemas.STRING) for col in header}
    )
    df = csv_files.scan_csv(
        spark, path, csv_schema, line_breaks=name in MULTILINE_INPUTS
    )
    return conform_to_schema(df, expected_schema, name)


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, name: str
) -> DataFrame:
    """Rename, cast and reorder columns to match the schema, keeping extra columns at the end.

    Raise ``SchemaError`` if a column is missing or has an incompatible type.
    """
    remaining_fields = {field.name.lower(): field for field in df.schema}
    columns, errors = [], []
    for field in expected_schema:
        actual_field = remaining_fields.pop(field.name, None)
        if actual_field is None:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_field.dataType, field.dataType):
            errors.append(
                f"column {actual_field.simpleString()} should be {field.simpleString()}"
            )
        else:
            columns.append(
                named(actual_field.name).cast(field.dataType).alias(field.name)
            )
    if errors:
        raise SchemaError(
            f"Input '{name}' does not fit its schema: {'; '.join(errors)}"
        )
    return df.select(
        *columns, *(named(field.name) for field in remaining_fields.values())
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the types match, allowing numeric width changes and integer-to-float casts."""
    if isinstance(expected, FractionalType):
        return isinstance(actual, NumericType)
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    return actual == expected
