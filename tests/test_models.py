"""Test trained models: holdout quality, saved model reuse and inputs with no training signal."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from retailrec.models import factors
from retailrec.plans import experiments, stages, tables
from retailrec.plans.loading import open_star
from retailrec.queries import evaluation
from retailrec.queries.common_sql import METRIC_AGGREGATES, WITH_TABLES, scores
from retailrec.queries.recommendations_sql import collaborative, popular
from retailrec.runtime import run_concurrently
from retailrec.settings import Settings
from retailrec.sources.warehouse import Warehouse
from tests import shops
from tests.support import (
    assert_same_table,
    make_dataframe,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)


def run_reference_sql(data_dir, statement, **extra_tables):
    return run_sql(data_dir, f"{WITH_TABLES} {statement}", **extra_tables).to_pandas()


def assert_ranked(recommendations):
    for _, entries in recommendations.sort_values("rank").groupby("customer_id"):
        assert list(entries["rank"]) == list(range(1, len(entries) + 1))
        assert entries.article_id.is_unique and entries.score.is_monotonic_decreasing
    assert np.isfinite(recommendations.score).all()


def read_reported_map(spark, output_dir):
    """Return each model's MAP@12 from a job's metrics table."""
    report = Warehouse(spark, str(output_dir)).read(stages.get_metrics_table())
    return dict(collect_sorted_rows(report.select("model", "map_at_12")))


def compute_reference_map(data_dir, recommendations):
    return run_reference_sql(
        data_dir,
        f"SELECT {METRIC_AGGREGATES} FROM ({scores('given')})",
        given=recommendations,
    ).map_at_12[0]


def test_tuning_writes_recommendations_for_best_neighbour_count(
    spark, messy_shop, tmp_path
):
    results = evaluation.tune_neighbours(
        spark, messy_shop, str(tmp_path), grid=(1, 4, 30)
    )
    (best_k,) = [row.n_neighbours for row in results.collect() if row.is_best]
    written = Warehouse(spark, str(tmp_path)).read(tables.COLLABORATIVE_LISTS).toArrow()
    assert_same_table(
        written, run_sql(messy_shop, f"{WITH_TABLES} FROM ({collaborative(best_k)})")
    )


def test_reranker_has_no_data_leakage_from_test_period(spark, messy_shop, tmp_path):
    shop = shops.generate_dirty_shop()
    shop["purchases"] = [
        (day, customer, "7" if day >= date(2024, 9, 1) else article, *rest)
        for day, customer, article, *rest in shop["purchases"]
    ]

    def fit_coefficients(data_dir, output_dir):
        star = open_star(spark, data_dir)
        warehouse = Warehouse(spark, str(output_dir))
        experiments.train_and_rerank(
            star, warehouse, Settings(holdout_weeks=5), label_periods=2
        )
        return LogisticRegressionModel.load(
            f"{output_dir}/reranking_model"
        ).coefficients.toArray()

    original, changed = run_concurrently(
        spark,
        lambda: fit_coefficients(messy_shop, tmp_path / "original"),
        lambda: fit_coefficients(
            write_inputs(tmp_path / "in", shop), tmp_path / "changed"
        ),
    )
    assert original.any()
    np.testing.assert_allclose(changed, original, rtol=1e-5)


def test_paged_factor_search_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(4)
    customer_factors = rng.normal(size=(30, 3)).astype(np.float32)
    article_factors = (rng.normal(size=(90, 3)) * rng.uniform(size=(90, 1))).astype(
        np.float32
    )
    is_purchased = rng.uniform(size=(30, 90)) < np.linspace(0, 1, 30)[:, None]
    model = Warehouse(spark, str(tmp_path))
    for table, vectors in (
        (factors.CUSTOMER_FACTORS, customer_factors),
        (factors.ARTICLE_FACTORS, article_factors),
    ):
        rows = [(str(n), vector) for n, vector in enumerate(vectors.tolist())]
        model.write(table, make_dataframe(spark, table.schema, rows))
    pairs = [
        (str(customer), str(article)) for customer, article in np.argwhere(is_purchased)
    ]
    purchases = make_dataframe(spark, "customer_id string, article_id string", pairs)
    targets = make_dataframe(spark, "customer_id string", [[str(n)] for n in range(31)])
    expected = [
        (str(customer), rank, str(article))
        for customer, ranking in enumerate(
            np.argsort(-customer_factors @ article_factors.T)
        )
        for rank, article in enumerate(ranking[~is_purchased[customer, ranking]][:5], 1)
    ]
    recommendations = factors.recommend(model, targets, purchases, 5, page_length=8)
    assert collect_sorted_rows(recommendations.drop("score")) == sorted(expected)
