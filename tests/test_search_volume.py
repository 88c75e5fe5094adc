"""Tests that neighbour search keeps shuffle volume low, even when nothing can be broadcast."""

import pyarrow as pa
from pyspark.sql.functions import expr, lit

from retailrec.operators.search import index, parcels
from retailrec.runtime import stage
from tests.support import collect_sorted_rows
from tests.test_data_volume import count_shuffled_rows


def test_matrix_entries_and_lists_are_shuffled_in_batches(spark, monkeypatch):
    monkeypatch.setattr(index, "SHARD_SIZE", 10_000, raising=False)
    entries_df = spark.range(60_000, numPartitions=2).select(
        "id", expr("id DIV 2 AS key")
    )
    entries_df = stage(
        entries_df.withColumns({"value": lit(1), "scale": lit(1.0), "height": lit(2)})
    )
    result_df = index.Index(entries_df, 1).search(entries_df).select("query", "item")
    assert sum(count_shuffled_rows(result_df)) < 60_000 / 5
    assert collect_sorted_rows(result_df) == [(n, n ^ 1) for n in range(60_000)]


def test_payload_round_trip_preserves_extreme_values_and_nested_rows():
    profiles = [[], [{"key": 9, "value": 2**40}, {"key": 3, "value": -1}], [], []]
    columns = {
        "id": [2**63 - 1, -(2**63), 0, 7],
        "scale": [0.25, 2.0**70, 2.0**61, 1e18],
    }
    batch = pa.record_batch({**columns, "page": [0] * 4, "profile": profiles})
    for batch_slice in (batch, batch[1:3], batch[2:], batch[:0]):
        assert parcels.deserialise_payload(
            parcels.wrap(batch_slice), pa.struct(batch.schema)
        ).equals(batch_slice)
