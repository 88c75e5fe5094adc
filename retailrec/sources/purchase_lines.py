"""Strict line-by-line parsing of purchase CSV files from retail outlets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    when,
)

from retailrec.sources.schemas import PURCHASES

HEADER = ",".join(PURCHASES.names)

# Possessive quantifiers prevent backtracking, keeping matching linear on long malformed lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
RECORD_PATTERN = (
    rf"\A(?:(?:{FIELD_PATTERN}),){{{len(PURCHASES) - 1}}}(?:{FIELD_PATTERN})\z"
)
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def parse_purchase_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into the purchase schema, or record a rejection reason.

    Empty lines and headers are dropped. All other rows keep their input columns, followed by
    ``accepted``, the five purchase columns (null when rejected) and ``reason``. Spark's built-in
    CSV parser is too permissive here: it would accept ``NaN``, ``1,5`` or ``2024-1-5``.
    """
    records_df = lines_df.filter(~col("raw_line").isin("", HEADER))
    records_df = records_df.withColumn("fields", _fields(col("raw_line")))
    string_columns = {
        name: _unquote(get("fields", i)) for i, name in enumerate(PURCHASES.names)
    }
    parsed_df = records_df.withColumns(string_columns).withColumns(
        {
            "t_dat": _try_cast_field("t_dat", DATE_PATTERN),
            "price": _try_cast_field("price", DECIMAL_PATTERN),
            "sales_channel_id": _try_cast_field("sales_channel_id", INTEGER_PATTERN),
            "has_price": col("price").isNotNull(),
        }
    )
    rejection_reason = (
        when(
            ~array_size("fields").eqNullSafe(len(PURCHASES)),
            "not five well-formed fields",
        )
        .when(col("t_dat").isNull(), "t_dat is not a yyyy-MM-dd date")
        .when(col("has_price") & col("price").isNull(), "price is not a decimal number")
        .when(
            col("sales_channel_id").isNull(),
            "sales_channel_id is not a one-byte integer",
        )
    )
    is_valid = col("reason").isNull()
    return parsed_df.withColumn("reason", rejection_reason).select(
        *lines_df.columns,
        is_valid.alias("accepted"),
        *(when(is_valid, col(name)).alias(name) for name in PURCHASES.names),
        "reason",
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; only the rare quoted lines need the regex."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD_PATTERN), fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _try_cast_field(name: str, pattern: str) -> Column:
    raw_value = col(name)
    return when(raw_value.rlike(pattern), raw_value.try_cast(PURCHASES[name].dataType))
