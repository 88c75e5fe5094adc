"""Test naive Bayes language identification on hashed n-grams against an unhashed reference."""

import math
from collections import Counter

import pytest

from retailrec.llm import queries
from retailrec.llm.language import NGramHasher, fit_language_model, identify_languages
from retailrec.llm.tables import read_table
from tests.support import make_dataframe, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [("the cat", "en"), ("The hat", "en"), ("le thé", "fr"), ("der Hut", "de")]


def ngrams(text):
    padded = f"  {text.lower()}"
    return [
        padded[end - n : end] for end in range(3, len(padded) + 1) for n in (1, 2, 3)
    ]


def reference_naive_bayes(text):
    counts = {lang: Counter() for _, lang in EXAMPLES}
    for example, lang in EXAMPLES:
        counts[lang].update(ngrams(example))
    vocabulary = set().union(*counts.values())
    scores = Counter(lang for _, lang in EXAMPLES)
    for lang, lang_counts in counts.items():
        smoothed_total = lang_counts.total() + 0.1 * len(vocabulary)
        scores[lang] *= math.prod(
            (lang_counts[gram] + 0.1) / smoothed_total
            for gram in ngrams(text)
            if gram in vocabulary
        )
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


def test_posteriors_match_reference_naive_bayes(spark):
    model = fit_language_model(make_dataframe(spark, LABELLED_SCHEMA, EXAMPLES))
    texts_df = make_dataframe(
        spark, "text string", [("t",), ("e h",), ("THÉ",), ("ut",), ("ж",)]
    )
    for text, lang, score in identify_languages(texts_df, model).collect():
        assert (lang, score) == (
            reference_naive_bayes(text)[0],
            pytest.approx(reference_naive_bayes(text)[1], 1e-4),
        )


def test_accuracy_on_held_out_documents(spark, retail_dir):
    predictions_df = queries.document_languages(spark, retail_dir).where("held_out")
    rows = predictions_df.join(
        read_table(spark, retail_dir, "documents"), "doc_id"
    ).toPandas()
    assert len(rows) > 300 and (rows.lang_pred == rows.lang).mean() > 0.96


def test_handles_edge_case_rows(spark):
    examples = [("a", "y"), ("a", "x"), (None, "z"), ("b", None)]
    model = fit_language_model(make_dataframe(spark, LABELLED_SCHEMA, examples))
    texts = [None, "", "12 + 3 😀", "a", "a", "a" * 2_000_000]
    rows = [(n, text, "clash") for n, text in enumerate(texts)]
    docs_df = make_dataframe(spark, "n int, text string, score string", rows)
    predictions = collect_sorted_rows(
        identify_languages(docs_df, model).select("n", "lang_pred", "score")
    )
    assert [prediction[1:] for prediction in predictions] == [("und", 0.0)] * 3 + [
        ("x", 0.5)
    ] * 3


def test_handles_empty_training_data_and_input(spark):
    empty_df = make_dataframe(spark, LABELLED_SCHEMA, [])
    model = fit_language_model(empty_df)
    assert (
        identify_languages(make_dataframe(spark, LABELLED_SCHEMA, EXAMPLES), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(empty_df, model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="More than 4 languages"):
        fit_language_model(
            make_dataframe(spark, LABELLED_SCHEMA, [("a", lang) for lang in "vwxyz"]),
            NGramHasher(bits=24),
        )
