"""A quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages. A small network encodes each passage from its surface statistics
and hashed word features. The encodings are pooled with gated attention and the result is scored
(attention-based multiple-instance learning; Ilse, Tomczak and Welling, 2018).

The network is trained on a bounded sample of labelled documents. Scoring processes every passage of
every document and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from retailrec.llm.arrays import (
    chunk_slices,
    mix64,
    sizes_to_offsets,
    parent_indices,
    build_list_array,
    concat_ranges,
    unpack_binary_array,
    iter_text_chunks,
    unpack_list_array,
)
from retailrec.llm.learning import Adam, sigmoid
from retailrec.llm.tables import select_id_and_text
from retailrec.llm.words import Words
from retailrec.runtime import stage
from retailrec.settings import SEED

DEFAULT_QUALITY_THRESHOLD = 0.3
MAX_WORD_LENGTH = 14
WORD_BUCKETS = 64

# Bytes in the same class are counted together; each ASCII punctuation mark has its own class.
_BYTE_CLASS_RANGES = [
    range(0, 9),
    range(11, 32),
    range(48, 58),
    range(65, 91),
    range(97, 123),
]
_BYTE_CLASS_RANGES += [range(128, 192), range(192, 224), range(224, 256)]
_BYTE_CLASS_STARTS = [
    next((byte_range[0] for byte_range in _BYTE_CLASS_RANGES if b in byte_range), b)
    for b in range(256)
]
BYTE_CLASSES = bytes(np.unique(_BYTE_CLASS_STARTS, return_inverse=True)[1].tolist())
NUM_STATISTICS = len(set(BYTE_CLASSES)) + MAX_WORD_LENGTH + 5
NUM_FEATURES = NUM_STATISTICS + WORD_BUCKETS


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Attributes:
        max_documents: Maximum number of labelled documents to sample.
        max_passages: Maximum number of passages in the sample, which bounds memory usage. Whole
            documents are added in random order until the limit would be exceeded.
        passage_words: Maximum number of words per passage.
        width: Dimension of the passage encoding.
        steps: Number of gradient steps.
        batch: Number of documents per step.
        learning_rate: Initial learning rate, decayed linearly to zero.
        weight_decay: Strength of the L2 penalty.
        seed: Random seed for sampling, weight initialisation and batch selection.
    """

    max_documents: int = 8_000
    max_passages: int = 100_000
    passage_words: int = 64
    width: int = 24
    steps: int = 800
    batch: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = SEED


class Weights(NamedTuple):
    """The parameters of the network, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def initial(cls, width: int, rng: np.random.Generator) -> Weights:
        """Initialise random layers and a zero output head, so every document scores 0.5."""

        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        encoder = init_layer(NUM_FEATURES, width), np.zeros(width)
        attention = (
            init_layer(width, width),
            init_layer(width, width),
            init_layer(width),
        )
        return cls(*encoder, *attention, np.zeros(width), np.zeros(1))


class ForwardPass:
    """A forward pass over non-empty bags, with passage counts given by ``bag_sizes``."""

    def __init__(
        self, weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
    ) -> None:
        self._weights = weights
        self._features = features
        self._bag = parent_indices(bag_sizes)
        starts = sizes_to_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = sigmoid(self._encoded @ weights.gate)
        logits = (self._content * self._gate) @ weights.attention
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[self._bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = sigmoid(self._pooled @ weights.head + weights.head_bias)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        errors = (self.scores - labels) / len(labels)
        weighted_errors = errors[self._bag] * self.attention
        d_logits = weighted_errors * (
            (encoded - self._pooled[self._bag]) @ weights.head
        )
        d_gated = np.outer(d_logits, weights.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(weighted_errors, weights.head)
        d_encoded += d_content @ weights.content.T + d_gate @ weights.gate.T
        d_input = d_encoded * (1 - encoded**2)
        return Weights(
            self._features.T @ d_input,
            d_input.sum(axis=0),
            encoded.T @ d_content,
            encoded.T @ d_gate,
            (content * gate).T @ d_logits,
            self._pooled.T @ errors,
            errors.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained network, with the mean (``centre``) and scale (``spread``) to standardise input."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    passage_words: int

    def read(self, texts: pa.Array) -> ForwardPass:
        """Run a forward pass to get per-text ``scores`` and per-passage ``attention`` weights."""
        bag_sizes, features = extract_passage_features(texts, self.passage_words)
        return ForwardPass(
            self.weights, (features - self.centre) / self.spread, bag_sizes
        )

    def score(self, text: Column) -> Column:
        """Return the predicted probability that each text is high quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                self.read(texts[rows]).scores for rows in chunk_slices(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

        return arrow_udf(score_batch, "double")(text.cast("string"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the classifier to ``labels``, which has ``doc_id`` and ``quality`` (0 or 1) columns.

    Null labels and labels for unknown documents are ignored, and duplicate labels are averaged. If
    several texts share an ID, the lexicographically greatest is used. With no training examples,
    all scores are 0.5.
    """
    bag_sizes, features, targets = _sample_labelled_bags(
        select_id_and_text(docs), labels, config
    )
    rng = np.random.default_rng(config.seed)
    weights = Weights.initial(config.width, rng)
    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    if len(targets):
        # Leave hashed word features at their small original scale so the network fits them last.
        mean = features.mean(axis=0)
        scale[:NUM_STATISTICS] = features[:, :NUM_STATISTICS].std(axis=0) + 0.05
        starts = sizes_to_offsets(bag_sizes)
        optimiser = Adam(weights, config.weight_decay)
        for lr in np.linspace(config.learning_rate, 0, config.steps):
            bag_idx = rng.integers(0, len(targets), config.batch)
            inputs = (
                features[concat_ranges(starts[bag_idx], bag_sizes[bag_idx])] - mean
            ) / scale
            optimiser.step(
                ForwardPass(weights, inputs, bag_sizes[bag_idx]).gradients(
                    targets[bag_idx]
                ),
                lr,
            )
    return QualityModel(weights, mean, scale, config.passage_words)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if score >= threshold) columns.

    A null or blank text is scored as one empty passage.
    """
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(model.score(col("text")) >= threshold)


def _sample_labelled_bags(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample labelled documents and return their bag sizes, passage features and labels.

    The sample and its order are deterministic for a given seed.
    """
    sort_keys = [xxhash64("doc_id", lit(config.seed)), "doc_id"]
    doc_labels = labels.groupBy(col("doc_id").cast("long")).agg(
        avg("quality").alias("label")
    )
    doc_labels = doc_labels.dropna().join(docs.select("doc_id").distinct(), "doc_id")
    sample = broadcast(
        stage(doc_labels.orderBy(*sort_keys).limit(config.max_documents))
    )
    texts = (
        docs.join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    featurise = partial(_extract_bag_features, passage_words=config.passage_words)
    bags = stage(
        texts.mapInArrow(
            featurise, "doc_id long, label double, size long, features array<float>"
        )
    )
    bag_sizes = bags.select("doc_id", "size").filter(col("size") <= config.max_passages)
    running_totals = bag_sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    within_limit = broadcast(running_totals.filter(col("total") <= config.max_passages))
    table = bags.join(within_limit, "doc_id", "left_semi").toArrow().sort_by("doc_id")
    _, features = unpack_list_array(table["features"].combine_chunks())
    features = features.to_numpy().reshape(-1, NUM_FEATURES)
    return table["size"].to_numpy(), features, table["label"].to_numpy()


def _extract_bag_features(
    batches: Iterable[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        bag_sizes, features = extract_passage_features(chunk["text"], passage_words)
        bags = chunk.drop_columns("text").append_column("size", pa.array(bag_sizes))
        yield bags.append_column(
            "features",
            build_list_array(
                sizes_to_offsets(bag_sizes * NUM_FEATURES), features.ravel()
            ),
        )


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into evenly sized passages; return the count per text and the feature matrix.

    Features are the square roots of the relative frequencies of byte classes, word lengths, three
    types of repetition and word hash buckets, plus the log word counts of the passage and text.
    """
    words, (byte_offsets, data) = Words.between_blanks(texts), unpack_binary_array(
        texts
    )
    word_counts = words.counts
    word_to_text = parent_indices(words.counts)
    bag_sizes = np.maximum(-(-word_counts // passage_words), 1)
    bag_starts = sizes_to_offsets(bag_sizes)[:-1]
    num_passages = bag_sizes.sum()
    idx_in_bag = (
        concat_ranges(0, word_counts)
        * bag_sizes[word_to_text]
        // word_counts[word_to_text]
    )
    word_to_passage = bag_starts[word_to_text] + idx_in_bag
    passage_lengths = np.bincount(word_to_passage, minlength=num_passages)

    passage_starts = np.append(words.starts, 0)[sizes_to_offsets(passage_lengths)[:-1]]
    passage_starts[bag_starts] = byte_offsets[:-1]
    byte_to_passage = parent_indices(np.diff(passage_starts, append=len(data)))

    def sqrt_frequencies(
        passage_idx: np.ndarray, bins: np.ndarray, width: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * width + bins, minlength=num_passages * width
        ).reshape(-1, width)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    text_word_hashes = words.hashes + mix64(word_to_text.view(np.uint64))
    prev_hashes = np.where(
        concat_ranges(0, word_counts) > 0, np.roll(words.hashes, 1), 0
    )
    repetition_masks = [
        words.hashes == prev_hashes,
        _duplicate_mask(words.hashes + mix64(word_to_passage.view(np.uint64))),
        _duplicate_mask(text_word_hashes + mix64(prev_hashes)),
    ]
    byte_classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    word_lengths = np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1
    columns = [
        sqrt_frequencies(byte_to_passage, byte_classes, len(set(BYTE_CLASSES))),
        sqrt_frequencies(word_to_passage, word_lengths, MAX_WORD_LENGTH),
        *(
            sqrt_frequencies(word_to_passage, mask, 2)[:, 1]
            for mask in repetition_masks
        ),
        np.log1p(passage_lengths),
        np.repeat(np.log1p(word_counts), bag_sizes),
        sqrt_frequencies(
            word_to_passage, (words.hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS
        ),
    ]
    return bag_sizes, np.column_stack(columns).astype(np.float32)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding the first occurrence of each."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_duplicate = np.ones(len(values), bool)
    starts = np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(values)]
    )
    is_duplicate[np.minimum.reduceat(order, starts)] = False
    return is_duplicate
