"""Allow or block URLs using curated rules, falling back to logistic regression.

The model uses hashed character n-grams of the host and path. Parsing, hashing, rule matching and
scoring are all column expressions, so classifying a table takes one scan with no shuffle and no
Python on the executors. Training uses Spark ML, and only the fitted weights are collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from retailrec.llm.tables import let, row_as_struct
from retailrec.runtime import stage
from retailrec.settings import SEED

ALLOW, BLOCK = "allow", "block"
OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlFeatures:
    """Hashes host and path character n-grams of the given ``lengths`` into binary ``buckets``."""

    lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 2**14

    def hashes(self, host: Column, path: Column) -> Column:
        """Return one hash per n-gram. The same n-gram hashes differently in the host and path."""
        return concat(self._ngrams("host", host), self._ngrams("path", path))

    def of(self, host: Column, path: Column) -> Column:
        """Return the distinct bucket indices that ``HashingTF`` would assign to ``hashes``."""
        buckets = transform(
            self.hashes(host, path), lambda h: pmod(F.hash(h), self.buckets)
        )
        return array_distinct(buckets)

    def vectors(self, urls: DataFrame) -> DataFrame:
        """Add ``features``, an L2-normalised sparse vector of the buckets of ``url``."""
        hashed = urls.withColumn(
            "hashes", self.hashes(*extract_host_and_path(col("url")))
        )
        hashing_tf = HashingTF(
            numFeatures=self.buckets, binary=True, inputCol="hashes", outputCol="hits"
        )
        normalizer = Normalizer(inputCol="hits", outputCol="features")
        return normalizer.transform(hashing_tf.transform(hashed)).drop("hashes", "hits")

    def _ngrams(self, component: str, text: Column) -> Column:
        def hash_ngrams(characters: Column) -> Column:
            def hash_ngrams_at(_: Column, start: Column) -> Column:
                ngrams = (
                    F.slice(characters, start + 1, length) for length in self.lengths
                )
                return array(*(F.hash(lit(component), ngram) for ngram in ngrams))

            return flatten(transform(characters, hash_ngrams_at))

        # Slicing a character array takes constant time; each substring call would rescan the text.
        return let(split(concat(lit("^"), text, lit("$")), ""), hash_ngrams)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over L2-normalised URL features, with one weight per bucket."""

    features: UrlFeatures
    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        # A single string needs only one JVM call and is constant-folded into an array.
        weights_csv = ",".join(f"{weight:.5g}" for weight in self.weights)
        weights = split(lit(weights_csv), ",").cast("array<double>")

        def compute_margin(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return total / sqrt(size(buckets)) + self.intercept

        return 1 / (1 + exp(-let(self.features.of(host, path), compute_margin)))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, excluding the query and fragment.

    Only A-Z in the host are lowercased. Both are empty if the URL is null or has no ``://``.
    """
    url = coalesce(url.cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    return host.alias("host"), regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias(
        "path"
    )


def fit_url_model(
    labelled_urls: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    max_examples: int = 20_000,
    reg_param: float = 1e-5,
    max_iter: int = 40,
) -> UrlModel:
    """Fit a logistic regression model on ``url`` and the boolean label ``blocked``.

    Rows with nulls and duplicate rows are dropped, and the rest are randomly sampled down to at
    most ``max_examples``. One empty URL per class is added to keep the fit finite when all labels
    are the same. With no examples, every probability is 0.5.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("double")).dropna().distinct()
    )
    sort_keys = [xxhash64("url", lit(SEED)), "url", "blocked"]
    labels = labelled_urls.sparkSession.range(2, numPartitions=1)
    placeholders = labels.select(lit(""), col("id").cast("double"))
    train_df = stage(
        features.vectors(
            examples.orderBy(*sort_keys).limit(max_examples).union(placeholders)
        )
    )
    estimator = LogisticRegression(
        labelCol="blocked", regParam=reg_param, maxIter=max_iter, standardization=False
    )
    model = estimator.fit(train_df)
    return UrlModel(
        features, tuple(model.coefficients.toArray().tolist()), model.intercept
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Classify each row's ``url`` and add ``OUTPUT_COLUMNS``, replacing any that already exist.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    A rule matches URLs on its host or any subdomain whose path starts with the prefix. The longest
    matching rule takes precedence, with ties broken alphabetically. If none matches, ``rule`` is
    null and the URL is blocked if its probability exceeds the threshold.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'")
    host, path = col("host"), col("path")
    parsed = pages.select(
        row_as_struct(pages, *OUTPUT_COLUMNS), *extract_host_and_path(col("url"))
    )
    rule_matches = [
        when(_matches_rule(rule, host, path), array(lit(rule), lit(rules[rule])))
        for rule in sorted(rules, key=lambda rule: (-len(rule), rule))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    scored = parsed.withColumn("block_probability", model.block_probability(host, path))
    classified = scored.withColumns(
        {"rule": best_match[0], "verdict": coalesce(best_match[1], prediction)}
    )
    return classified.select("row.*", *OUTPUT_COLUMNS)


def _matches_rule(rule: str, host: Column, path: Column) -> Column:
    domain, slash, prefix = rule.partition("/")
    return concat(lit("."), host).endswith(f".{domain.lower()}") & path.startswith(
        slash + prefix
    )
