"""Test bucket boundaries against brute force, and batch packing by round-tripping the texts."""

from collections import Counter, defaultdict
from itertools import combinations
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from retailrec import runtime
from retailrec.llm import queries
from retailrec.llm.packing import (
    PackingConfig,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from retailrec.llm.tokens import Tokenizer, read_rank_file
from tests.llm.corpus import DOCS_SCHEMA, make_documents, generate_words
from tests.support import make_dataframe, collect_sorted_rows

PACKING_CONFIG = PackingConfig(max_length=128, buckets=4, token_budget=512)
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9
)


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(HISTOGRAMS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_optimal_boundaries_minimise_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    min_size = min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )
    boundaries = find_optimal_boundaries(histogram, buckets)
    assert len(boundaries) <= buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min_size


def test_batches_fit_token_budget_and_round_trip_texts(spark, cluster_like):
    texts = [
        None,
        "",
        "<|endoftext|> 😀",
        *(" ".join(generate_words(n, n % 70)) for n in range(200)),
    ]
    texts.append(" ".join(generate_words(0, 20_000)))
    rows = [(n, text, "clash") for n, text in enumerate(texts)]
    rows += [rows[9], (None, "lost", None)]
    docs = make_dataframe(spark, f"{DOCS_SCHEMA}, size string", rows)
    plan = plan_batches(docs, PACKING_CONFIG)
    batches = {
        row.batch_id: row for row in fill_batches(docs, plan, PACKING_CONFIG).collect()
    }
    assert sorted(batches) == list(range(len(batches)))
    shapes = [np.shape(batch.input_ids) for batch in batches.values()]
    assert all(
        height * width <= PACKING_CONFIG.token_budget for height, width in shapes
    )
    partial_batches = Counter(
        width
        for height, width in shapes
        if height < PACKING_CONFIG.token_budget // width
    )
    assert (
        len({width for _, width in shapes}) == PACKING_CONFIG.buckets
        and max(partial_batches.values()) == 1
    )

    tokens = defaultdict(list)
    tokenizer = Tokenizer(read_rank_file())
    for plan_row in plan.orderBy("token_start").collect():
        batch, slot = batches[plan_row.batch_id], plan_row.slot
        tokens[batch.doc_ids[slot]] += batch.input_ids[slot][: batch.lengths[slot]]
    assert {doc_tokens[-1] for doc_tokens in tokens.values()} == {tokenizer.end_of_text}
    assert [tokenizer.decode(tokens[n][:-1]) for n in sorted(tokens)] == [
        t or "" for t in texts
    ]

    reordered_docs = make_dataframe(
        cluster_like, f"{DOCS_SCHEMA}, size string", rows[::-1]
    ).repartition(5)
    assert collect_sorted_rows(
        plan_batches(reordered_docs, PACKING_CONFIG)
    ) == collect_sorted_rows(plan)


def test_query_and_pipeline_tokens_match_batch_plan(spark, tmp_path):
    texts = [
        None,
        "",
        "it's  é \n\n 😀 ",
        *(" ".join(generate_words(n, 40 * n)) for n in range(30)),
    ]
    docs = make_documents(spark, texts)
    tokenizer = Tokenizer(read_rank_file())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    end_of_text = [tokenizer.end_of_text]
    for plan_row in plan_batches(docs).collect():
        ids = (tokenizer.encode(texts[plan_row.doc_id] or "") + end_of_text)[
            plan_row.token_start :
        ]
        expected.append(
            (*plan_row, ids[: plan_row.n_tokens] + end_of_text * plan_row.padding)
        )
    assert collect_sorted_rows(
        queries.training_batches(spark, str(tmp_path))
    ) == sorted(expected)
    assert collect_sorted_rows(
        corpus_pipeline.pack(spark, docs, str(tmp_path))
    ) == sorted(expected)


def test_empty_input_returns_no_batches(spark):
    docs = make_dataframe(spark, DOCS_SCHEMA, [])
    assert fill_batches(docs, plan_batches(docs)).isEmpty()


def test_staged_tokens_use_zstd_compression(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        runtime, "scratch_folder", lambda *_: f"{tmp_path}/{uuid4().hex}"
    )
    fill_batches(
        make_documents(spark, [" ".join(generate_words(1, 500))]), rules=PACKING_CONFIG
    )
    files = [
        file
        for file in tmp_path.glob("*/*.parquet")
        if "ids" in pq.read_schema(file).names
    ]
    footers = [footer for footer in map(pq.read_metadata, files) if footer.num_rows]
    assert {footer.row_group(0).column(2).compression for footer in footers} == {"ZSTD"}
