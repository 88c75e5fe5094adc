"""Logistic regression training and scoring on column expressions, shared by binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, lit

from retailrec.runtime import materialize
from retailrec.sources.filesystem import validate_overwrite_path

REGULARISATION = 1e-4
TOLERANCE = 1e-4
MAX_ITERATIONS = 50


def train(
    examples: DataFrame, features: Sequence[Column], label: str, path: str
) -> None:
    """Fit a logistic regression for the boolean ``label`` column and save it to ``path``.

    One all-zero example is added per class (Laplace smoothing). This keeps the fit finite when
    the training set is empty or has a single class, and has a negligible effect otherwise.
    """
    observed = examples.select(
        col(label).cast("double"), array(*features).cast("array<double>")
    )
    smoothing_rows = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), array_repeat(lit(0.0), len(features))
    )
    train_df = materialize(observed.union(smoothing_rows).toDF("label", "signals"))
    regression = LogisticRegression(
        regParam=REGULARISATION, tol=TOLERANCE, maxIter=MAX_ITERATIONS
    )
    model = regression.fit(
        train_df.select("label", array_to_vector("signals").alias("features"))
    )
    model.write().overwrite().save(validate_overwrite_path(examples.sparkSession, path))


def predict_probability(features: Sequence[Column], path: str) -> Column:
    """Return the saved model's probability as a native expression that stays in Spark codegen."""
    model = LogisticRegressionModel.load(path)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    margin = sum((feature * weight for feature, weight in terms), lit(model.intercept))
    return 1 / (1 + exp(-margin))
