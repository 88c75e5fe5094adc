"""Test detection of keys that recur across documents against a plain Python count."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from retailrec.llm.recurring_keys import _build_shard_payloads, find_recurring_keys
from tests.support import collect_sorted_rows

KEYED_DOCS_SCHEMA = (
    "doc_id long, places array<struct<start long, end long>>, keys binary"
)


@pytest.mark.parametrize("tasks", [1, 7])
def test_returns_each_occurrence_of_cross_document_keys_once(spark, tasks):
    rng = np.random.default_rng(0)
    positions = [*range(3, 13), *range(40, 50)]
    rows = [(99, [], b"")]
    entries = []
    docs_by_key = defaultdict(set)
    for doc_id in [-(2**63), 2**63 - 1, *range(-20, 20)]:
        keys = rng.integers(-600, 600, (len(positions), 2))
        keys[:2, 0], keys[2:4, 0] = 2**63 - 1, rng.integers(1_000, 2**62)
        rows.append((doc_id, [(3, 13), (40, 50)], keys.tobytes()))
        for position, (key, rest) in zip(positions, keys.tolist(), strict=True):
            entries.append((doc_id, position, key, rest))
            docs_by_key[key].add(doc_id)
    expected = [
        (*e, e[0] > min(docs_by_key[e[2]]))
        for e in entries
        if len(docs_by_key[e[2]]) > 1
    ]
    keyed_docs = spark.createDataFrame(rows, KEYED_DOCS_SCHEMA).repartition(tasks)
    assert sorted(
        collect_sorted_rows(find_recurring_keys(keyed_docs, "rest"))
    ) == sorted(expected)


def test_hot_key_does_not_skew_shards():
    base_row = {"places": [{"start": 0, "end": 1}], "keys": np.int64(7).tobytes()}
    batch = pa.RecordBatch.from_pylist(
        [{"doc_id": 16 * n, **base_row} for n in range(3_200)]
    )
    payloads = pa.Table.from_batches(_build_shard_payloads([batch], width=1, shards=16))
    sizes = [len(entries) for entries in payloads["entries"].to_pylist()]
    assert len(sizes) == 17 and max(sizes) < sum(sizes) / 10
