"""Cluster buyers by recency, frequency and spend (RFM), as an alternative to age segments."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, log, log1p

from retailrec.settings import SEED
from retailrec.sources.filesystem import validate_overwrite_path

NUM_CLUSTERS = 5
MAX_ITERATIONS = 50
TOLERANCE = 0.01


def train(
    buyers: DataFrame, path: str, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> PipelineModel:
    """Fit k-means on standardised log features and save the fitted pipeline to ``path``."""
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="cluster_no",
    )
    if not _has_distinct_buyers(buyers):
        # MLlib's KMeans fails when it finds only one centroid.
        k_means = BisectingKMeans(seed=seed, predictionCol="cluster_no")
    model = Pipeline(stages=[scaler, k_means]).fit(_with_log_features(buyers))
    model.write().overwrite().save(validate_overwrite_path(buyers.sparkSession, path))
    return model


def load(path: str) -> PipelineModel:
    """Load a model saved by ``train``."""
    return PipelineModel.load(path)


def assign(buyers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid."""
    return model.transform(_with_log_features(buyers)).select(
        *buyers.columns, "cluster_no"
    )


def _has_distinct_buyers(buyers: DataFrame) -> bool:
    """Return whether at least two buyers have different feature values."""
    features = buyers.select("recency_days", "total_purchases", "avg_price")
    return len(features.distinct().take(2)) == 2


def _with_log_features(buyers: DataFrame) -> DataFrame:
    """Add log-transformed features so a few very active accounts do not dominate the clusters."""
    log_features = array(
        log1p("recency_days"), log("total_purchases"), log("avg_price")
    )
    return buyers.withColumn("logarithms", array_to_vector(log_features))
