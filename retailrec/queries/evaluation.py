"""Queries for recommendation model evaluation and hyperparameter tuning."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retailrec.functions.segments import GENERATIONS, generation_or_none
from retailrec.operators import evaluation, lists
from retailrec.operators.collaborative import NEIGHBOUR_GRID
from retailrec.operators.joins import explode_labels
from retailrec.plans import experiments, stages
from retailrec.plans.loading import open_catalogue, open_lists, open_star
from retailrec.plans.trial import ExperimentContext
from retailrec.runtime import materialize
from retailrec.sources.inputs import read_input
from retailrec.sources.warehouse import get_output_warehouse

log = logging.getLogger(__name__)


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test customer's actual purchases in the holdout week."""
    return evaluation.build_ground_truth(
        ExperimentContext(open_star(spark, data_dir)).test
    )


def ground_truth_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units purchased per customer and article in the holdout week.

    Unlike in ``ground_truth``, row size does not grow with a customer's purchase volume.
    """
    return evaluation.build_ground_truth_counts(
        ExperimentContext(open_star(spark, data_dir)).test
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate stored recommendations for ``models`` (default: all) and publish the comparison."""
    ranked_lists = read_input(spark, data_dir, "ranked_lists")
    if models is not None:
        ranked_lists = ranked_lists.filter(ranked_lists.model_name.isin(*models))
        available_models = {
            row.model_name
            for row in ranked_lists.select("model_name").distinct().collect()
        }
        for name in sorted(set(models) - available_models):
            log.warning("Model '%s' has no stored lists and is skipped", name)
    scores = _score_submitted_lists(
        ranked_lists, ExperimentContext(open_star(spark, data_dir)).test
    )
    comparison = evaluation.summarise_scores(scores, ["model_name"])
    return stages.publish_comparison(
        comparison, get_output_warehouse(spark, output_dir), "model_name"
    )


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended articles that each customer purchased in the holdout week."""
    test = ExperimentContext(open_star(spark, data_dir)).test
    hits = evaluation.mark_hits(open_lists(spark, data_dir), test).filter("is_hit")
    return hits.select(*lists.MODEL_CUSTOMER_KEYS, "rank", "article_id")


def customer_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics and hits per model and test customer."""
    ranked_lists = read_input(spark, data_dir, "ranked_lists")
    return _score_submitted_lists(
        ranked_lists, ExperimentContext(open_star(spark, data_dir)).test
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models' stored recommendations with a significance test paired by customer."""
    return evaluation.compare_model_pairs(customer_ranking_metrics(spark, data_dir))


def metrics_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test customers' ranking metrics by model and generation."""
    star = open_star(spark, data_dir)
    test = star.holdout().test(star.sales("age"))
    test = test.withColumn("age_group", generation_or_none(GENERATIONS.label()))
    scores = _score_submitted_lists(
        read_input(spark, data_dir, "ranked_lists"), test, "age_group"
    )
    return evaluation.summarise_scores(scores, ["model_name", "age_group"])


def _score_submitted_lists(
    ranked_lists: DataFrame, test: DataFrame, *attributes: str
) -> DataFrame:
    test = materialize(test.select("customer_id", "article_id", *attributes))
    customers = evaluation.count_test_purchases(test, attributes)
    customers = explode_labels(
        customers, "model_name", lists.collect_model_names(ranked_lists)
    )
    lists_with_hits = evaluation.mark_hits(lists.normalise_lists(ranked_lists), test)
    return evaluation.compute_customer_scores(
        lists_with_hits, customers, ["model_name"]
    )


def catalogue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalogue coverage per model and index group."""
    ranked_lists = read_input(spark, data_dir, "ranked_lists")
    return evaluation.compute_catalogue_coverage(
        lists.normalise_lists(ranked_lists),
        open_catalogue(spark, data_dir),
        lists.collect_model_names(ranked_lists),
    )


def tune_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[int] = NEIGHBOUR_GRID,
) -> DataFrame:
    """Grid-search the neighbour count and write the best collaborative model's recommendations."""
    context = ExperimentContext(open_star(spark, data_dir))
    return experiments.tune_neighbours(
        context, get_output_warehouse(spark, output_dir), grid
    )


def tune_popularity_window(
    spark: SparkSession, data_dir: str, grid: Sequence[int] = experiments.WINDOW_GRID
) -> DataFrame:
    """Grid-search the popularity model's lookback window, in days."""
    return experiments.tune_popularity_window(
        ExperimentContext(open_star(spark, data_dir)), grid
    )


def popularity_backtest(
    spark: SparkSession, data_dir: str, folds: int = experiments.BACKTEST_FOLDS
) -> DataFrame:
    """Backtest the popularity model over consecutive holdout weeks to assess its stability."""
    return experiments.backtest_popularity(open_star(spark, data_dir), folds=folds)


def campaign_aware_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the campaign-aware model against the popularity model on the holdout week."""
    context = ExperimentContext(open_star(spark, data_dir))
    model_lists = {
        "campaign_aware": context.campaign_aware(),
        "popular": context.popular(),
    }
    return evaluation.compare_models(
        lists.union_model_lists(model_lists, "model"),
        context.test,
        "model",
        list(model_lists),
    )
