"""Test the corpus pipeline, running each stage on the output of the previous one."""

import pytest

import corpus_pipeline
from retailrec.runtime import stage
from tests.llm.corpus import replace_random_words, generate_words
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, row int, removed_lines string"
)
FOOTER = "Subscribe to our made-up newsletter today"


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    make_dataframe(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_dataframe(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    texts = {n: " ".join(generate_words(n, 80)) for n in range(40)}
    # Synthetic, deliberately corrupted text.
    texts |= {n: "!! ".join(generate_words(n, 80)).upper() for n in range(40, 60)}
    benchmark_words = generate_words(99, 30)
    texts |= {
        60: f"{' '.join(generate_words(60, 80))}\n{FOOTER}",
        61: f"{' '.join(generate_words(61, 80))}\n{FOOTER}!",
        62: texts[0],
        63: " ".join(replace_random_words(generate_words(1, 80), 1, 1)),
        64: " ".join(
            benchmark_words[15:] + generate_words(64, 80) + benchmark_words[:15]
        ),
        65: " ".join(generate_words(65, 20_000)),
        66: None,
        67: "",
    }
    docs = [(n, text, None, len(text or ""), n, "extra") for n, text in texts.items()]
    docs += [docs[5], (None, texts[6], "en", None, None, None)]
    labels = [(n, int(not 40 <= n < 60)) for n in [*range(60), 66, 67]]
    benchmark_items = [(1, " ".join(benchmark_words))]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, benchmark_items
    )
    stage_dfs = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, run_stage in corpus_pipeline.STAGES:
        stage_dfs[name] = stage(
            run_stage(spark, list(stage_dfs.values())[-1], data_dir)
        )
    return {name: df.collect() for name, df in stage_dfs.items()}


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [{row.doc_id for row in rows} for rows in outputs.values()]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [set(range(40, 60)), {62, None}, {63}, {64}, set()]


def test_rows_are_unchanged_except_for_removed_lines(outputs):
    expected = {row.doc_id: row.asDict() for row in outputs["input"]}
    without_footer = expected[61]["text"].removesuffix(f"\n{FOOTER}!")
    expected[61] |= {"text": without_footer, "n_chars": len(without_footer)}
    for row in outputs["benchmark_decontamination"]:
        assert list(row.asDict().items()) == list(expected[row.doc_id].items())


def test_empty_input_returns_no_batches(spark, tmp_path):
    batches = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert "batch_id" in batches.columns and batches.isEmpty()
