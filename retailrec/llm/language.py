"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Each task pre-aggregates its counts, so it
emits at most languages x buckets values regardless of input size. The log-probability matrix is
broadcast, and each batch of texts is scored by multiplying its sparse count matrix by that matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from retailrec.llm.arrays import chunk_slices, sizes_to_offsets, iter_text_chunks

UNDETERMINED = "und"

# Upper bound on languages x buckets, which keeps the broadcast matrix within 256 MB.
MAX_MODEL_CELLS = 2**26

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into 2^``bits`` buckets."""

    longest: int = 3
    bits: int = 18

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError("longest must be positive, and bits from 1 to 24")

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse n-gram count matrix in COO form (rows, buckets, counts), sorted by row.

        Texts are implicitly left-padded with spaces, so every character ends one n-gram of each
        length.
        """
        lowercased = pc.utf8_lower(texts.fill_null(""))
        lengths = pc.utf8_length(lowercased).to_numpy()
        code_points = np.frombuffer(
            "".join(lowercased.to_pylist()).encode("utf-32-le"), np.uint32
        )
        start_offsets = sizes_to_offsets(lengths)[:-1][lengths > 0]
        cell_dtype = np.uint32 if len(texts) << self.bits <= 2**32 else np.uint64
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=cell_dtype) << self.bits, lengths
        )
        hashes, cells = np.zeros_like(code_points), []
        for _ in range(self.longest):
            hashes = ((hashes ^ (hashes >> 15)) + code_points + 1) * _HASH_MULTIPLIER
            cells.append(row_offsets | (hashes >> (32 - self.bits)))
            code_points = np.roll(code_points, 1)
            code_points[start_offsets] = ord(" ")
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        cells = cells.astype(np.int64)
        return cells >> self.bits, cells & (self.buckets - 1), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of log-probabilities per language.

    ``languages`` is sorted alphabetically.
    """

    ngrams: NGramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language (``lang_pred``) and its posterior (``score``)."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            rows, buckets, counts = self.ngrams.count(texts)
            log_joint = self.log_priors + np.column_stack(
                [
                    np.bincount(rows, counts * p[buckets], len(texts))
                    for p in self.log_probabilities
                ]
            )
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            lang_indices[has_letter] = log_joint.argmax(axis=1)[has_letter]
            scores[has_letter] = 1 / odds.sum(axis=1)[has_letter]
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame, ngrams: NGramHasher = NGramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` of every row where both are non-null.

    Raises:
        ValueError: If languages x buckets exceeds ``MAX_MODEL_CELLS``.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    docs_per_lang = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {ngrams.bits} bits"
        )
    languages = list(docs_per_lang)
    count_ngrams = partial(_count_ngrams, ngrams=ngrams, languages=languages)
    cell_counts = (
        labelled.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    flat_indices, totals = (
        column.to_numpy() for column in cell_counts.toArrow().columns
    )
    counts = np.zeros((len(languages), ngrams.buckets), np.float32)
    counts.ravel()[flat_indices] = totals

    # Ignore n-grams unseen in training, or smoothing would favor the language with the least data.
    is_observed = counts.any(axis=0)
    smoothed_totals = counts.sum(axis=1, keepdims=True) + smoothing * max(
        int(is_observed.sum()), 1
    )
    log_probabilities = np.log((counts + smoothing) / smoothed_totals) * is_observed
    doc_counts = np.array(list(docs_per_lang.values()), float)
    return LanguageModel(
        ngrams, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the predicted language ``lang_pred`` and its posterior ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties are broken alphabetically.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    build_model = partial(
        LanguageModel, model.ngrams, model.languages, model.log_priors
    )

    def predict(texts: pa.Array) -> pa.Array:
        local_model = build_model(broadcast_log_probs.value)
        return pa.concat_arrays(
            [local_model.predict(texts[rows]) for rows in chunk_slices(texts)]
        )

    prediction = arrow_udf(predict, "lang_pred string, score double")(
        col("text").cast("string")
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], ngrams: NGramHasher, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by ``cell``, a flat index into the languages x buckets matrix."""
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(ngrams.buckets, np.int64)
    )
    for chunk in iter_text_chunks(batches):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            _, buckets, counts = ngrams.count(texts)
            np.add.at(totals[language.as_py()], buckets, counts)
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        cells = languages.index(language) * ngrams.buckets + nonzero_buckets
        yield pa.record_batch({"cell": cells, "count": counts[nonzero_buckets]})
