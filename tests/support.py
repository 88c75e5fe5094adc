"""Helpers for building small test tables and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailrec.runtime import create_local_dataframe
from retailrec.sources import schemas

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples, with the schema given as a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(spark, rows, schema)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def write_file(data_dir, table_name, rows, part=0):
    """Add one Parquet file to an input table."""
    schema = to_arrow_schema(schemas.INPUTS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
    )


def write_inputs(data_dir, tables, files=1):
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for name in schemas.INPUTS:
        for part in range(files):
            write_file(data_dir, name, tables.get(name, [])[part::files], part)
    return str(data_dir)


def run_sql(data_dir, statement, **extra_tables):
    """Run a DuckDB query over the input tables and extra Arrow tables, returning an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and comparing floats to 9 digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-13, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def get_physical_plan(df):
    """Return the untruncated physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().treeString()


def assert_scalable(plan):
    """Assert that the plan has no cross joins or row-at-a-time Python UDFs."""
    violations = [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not violations, f"The plan has {violations}:\n{plan}"
