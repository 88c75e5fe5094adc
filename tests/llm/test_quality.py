"""Test the attention classifier's gradients, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from retailrec.llm import queries
from retailrec.llm.quality import (
    NUM_FEATURES,
    ForwardPass,
    TrainingConfig,
    Weights,
    fit_quality_model,
    filter_by_quality,
    extract_passage_features,
    score_quality,
)
from retailrec.llm.tables import read_table
from tests.llm.corpus import DOCS_SCHEMA, make_documents, generate_words
from tests.support import make_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights.initial(5, rng)._replace(head=rng.normal(size=5))
    features = rng.normal(size=(9, NUM_FEATURES))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = ForwardPass(weights, features, sizes).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    gradients = ForwardPass(weights, features, sizes).gradients(labels)
    for param, gradient in zip(weights, gradients, strict=True):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=param.shape)
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        " ".join(generate_words(1, 200)),
        None,
        "  ",
        "a a a b!",
        "",
        "a a a b!",
        " É1\n" * 70,
    ]
    batched = extract_passage_features(pa.array(texts), 64)
    per_text = [
        extract_passage_features(pa.array([text], pa.string()), 64)[1] for text in texts
    ]
    assert batched[0].tolist() == [4, 1, 1, 1, 1, 1, 2]
    np.testing.assert_array_equal(batched[1], np.vstack(per_text))


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    def make_text(n):
        words = generate_words(n, 64 * 8)
        if n % 2:
            # Synthetic, deliberately corrupted text.
            words[64 * (n % 7) : 64 * (n % 7 + 1)] = [
                f"{word}$$$" for word in generate_words(-n, 64)
            ]
        return " ".join(words)

    labels = make_dataframe(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(120)])
    model = fit_quality_model(make_documents(spark, map(make_text, range(120))), labels)
    forward_pass = model.read(pa.array([make_text(n) for n in range(200, 220)]))
    assert (forward_pass.scores >= 0.3).tolist() == [True, False] * 10
    top_passages = forward_pass.attention.reshape(20, 8).argmax(axis=1)
    assert top_passages[1::2].tolist() == [n % 7 for n in range(201, 220, 2)]


def test_predicts_held_out_labels_without_leakage(spark, retail_dir, tmp_path):
    labels = read_table(spark, retail_dir, "labels")
    scores = queries.document_quality(spark, retail_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert (held_out.predicted[held_out.quality == 0] == 0).mean() > 0.7

    flipped = when(queries.held_out(*queries.QUALITY_FOLD), 1 - col("quality"))
    labels = labels.withColumn("quality", flipped.otherwise(col("quality")))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, retail_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    retrained_scores = queries.document_quality(spark, str(tmp_path))
    np.testing.assert_allclose(
        collect_sorted_rows(retrained_scores), collect_sorted_rows(scores), atol=1e-9
    )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "x" * 500_000,
        " ".join(generate_words(1, 100_000)),
        "good words",
        "BAD!!",
    ]
    rows = [(n, text, "clash") for n, text in enumerate(texts)]
    docs = make_dataframe(
        spark,
        f"{DOCS_SCHEMA}, score string",
        [*rows, rows[4], (None, "good words", None)],
    )
    label_rows = [(0, 0), (3, 1), (4, 1), (4, 1), (5, 0), (1, None), (None, 1), (9, 0)]
    labels = make_dataframe(spark, LABELS_SCHEMA, label_rows)
    scored = score_quality(
        docs, fit_quality_model(docs, labels, TrainingConfig(max_passages=10))
    ).collect()
    assert len(scored) == 8 and all(0 <= row.score <= 1 for row in scored)
    predictions = {
        (row.text, row.predicted) for row in scored if len(row.text or "") < 20
    }
    assert predictions == {(None, 0), ("", 0), ("good words", 1), ("BAD!!", 0)}


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs = make_documents(spark, ["some text", None])
    model = fit_quality_model(docs, make_dataframe(spark, LABELS_SCHEMA, []))
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
    assert collect_sorted_rows(filter_by_quality(docs, model)) == collect_sorted_rows(
        docs
    )
    assert score_quality(make_dataframe(spark, DOCS_SCHEMA, []), model).isEmpty()
