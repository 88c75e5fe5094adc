"""Experiments on held-out weeks: hyperparameter tuning, backtests and challenger models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, datediff

from retailrec.functions.dates import date_literal
from retailrec.models import reranker
from retailrec.operators import collaborative, evaluation, lists, popularity
from retailrec.operators.popularity import SalesWindow
from retailrec.operators.star import StarSchema
from retailrec.plans import stages, tables
from retailrec.plans.trial import ExperimentContext, get_product_sales
from retailrec.runtime import run_concurrently, materialize, create_local_dataframe
from retailrec.settings import Settings
from retailrec.sources.warehouse import Warehouse

WINDOW_GRID = (7, 30, 90, 180)
BACKTEST_FOLDS = 8
LABEL_PERIODS = 1


def tune_neighbours(
    context: ExperimentContext,
    warehouse: Warehouse,
    grid: Sequence[int] = collaborative.NEIGHBOUR_GRID,
) -> DataFrame:
    """Grid search the collaborative model's neighbour count and write the best run's output."""
    grid = sorted(set(grid))
    param_col = "n_neighbours"
    matrix, test = context.matrix_and_test()
    candidates = materialize(
        collaborative.recommend_for_grid(matrix, test, grid, context.k)
    )
    comparison = evaluation.compare_models(candidates, test, param_col, grid, context.k)
    comparison = evaluation.flag_best(comparison, param_col, context.k)
    rows = comparison.collect()
    is_best = col(param_col).isin([row[param_col] for row in rows if row.is_best])
    warehouse.write(
        tables.COLLABORATIVE_LISTS, candidates.filter(is_best).drop(param_col)
    )
    return create_local_dataframe(warehouse.spark, rows, comparison.schema)


def tune_popularity_window(
    context: ExperimentContext, grid: Sequence[int] = WINDOW_GRID
) -> DataFrame:
    """Evaluate the popularity model for each window length in a single pass."""
    grid, param_col = sorted(set(grid)), "window_days"
    windows = {days: SalesWindow.before(context.holdout, days) for days in grid}
    sales = get_product_sales(context.star)
    segment_lists = popularity.build_segment_lists_by_window(
        sales, windows, param_col, context.k
    )
    test = materialize(
        context.holdout.test(sales).select("customer_id", "article_id", "age_group")
    )
    recommendations = popularity.recommend(
        test.drop("article_id").distinct(), segment_lists
    )
    comparison = evaluation.compare_models(
        recommendations, test, param_col, grid, context.k
    )
    return evaluation.flag_best(comparison, param_col, context.k)


def backtest_popularity(
    star: StarSchema, settings: Settings | None = None, folds: int = BACKTEST_FOLDS
) -> DataFrame:
    """Evaluate the popularity model on consecutive holdout periods; fold 1 is the most recent.

    All folds share one pass over the purchases, and none uses data from after its test period.
    """
    settings = settings or Settings()
    k = settings.list_length
    holdout_days = 7 * settings.holdout_weeks
    holdouts = star.holdouts(folds, settings.holdout_weeks)
    windows = {
        n: SalesWindow.before(h, settings.window_days)
        for n, h in enumerate(holdouts, 1)
    }
    sales = get_product_sales(star)
    segment_lists = popularity.build_segment_lists_by_window(sales, windows, "fold", k)

    end_date = date_literal(holdouts[0].test_end)
    fold = ((datediff(end_date, "t_dat") / holdout_days).cast("int") + 1).alias("fold")
    test = sales.filter(col("t_dat") > date_literal(holdouts[-1].cutoff))
    test = materialize(test.select(fold, "customer_id", "article_id", "age_group"))
    customers = evaluation.count_test_purchases(test, ["fold", "age_group"])
    recommendations = popularity.recommend(
        customers.drop("test_rows"), segment_lists, ["fold"]
    )
    with_hits = evaluation.mark_hits(recommendations, test, ["fold"])
    scores = evaluation.compute_customer_scores(with_hits, customers, ["fold"], k)
    scores = scores.withColumn("cutoff", date_sub(end_date, col("fold") * holdout_days))
    return evaluation.summarise_scores(scores, ["fold", "cutoff"], k)


def train_and_rerank(
    star: StarSchema,
    warehouse: Warehouse,
    settings: Settings | None = None,
    label_periods: int = LABEL_PERIODS,
) -> DataFrame:
    """Train the reranker on the latest training periods, then rerank test customers' candidates.

    ``label_periods`` limits the labelled data. Each period is as long as the holdout and takes its
    candidates from a split just before it, which prevents label leakage. The model is saved, and
    its metrics are written alongside those of the baseline models.
    """
    settings, spark = settings or Settings(), warehouse.spark
    holdouts = star.holdouts(1 + label_periods, settings.holdout_weeks)
    test_context, *train_contexts = (
        ExperimentContext(star, settings, holdout) for holdout in holdouts
    )
    model_path = f"{warehouse.folder}/reranking_model"
    test_context.prepare_matrices_with(*train_contexts)

    def build_base_lists(context: ExperimentContext) -> dict[str, DataFrame]:
        results = run_concurrently(
            spark, lambda: materialize(context.collaborative()), context.popular
        )
        return dict(zip(("collaborative", "popular"), results, strict=True))

    def build_candidates(
        context: ExperimentContext, base_lists: dict[str, DataFrame]
    ) -> DataFrame:
        return reranker.build_candidates(
            **base_lists,
            targets=context.targets,
            recent=context.recent,
            as_of=context.holdout.train_end,
        )

    def train_reranker() -> None:
        train_sets = [
            (build_candidates(ctx, build_base_lists(ctx)), ctx.stored_test)
            for ctx in train_contexts
        ]
        reranker.train(train_sets, model_path)

    def prepare_test_candidates() -> tuple[dict[str, DataFrame], DataFrame]:
        base_lists = build_base_lists(test_context)
        return base_lists, materialize(build_candidates(test_context, base_lists))

    _, (base_lists, candidates) = run_concurrently(
        spark, train_reranker, prepare_test_candidates
    )
    reranked = materialize(reranker.rerank(candidates, model_path, test_context.k))
    lists_by_model = {
        "learned": reranked,
        "hybrid": lists.blend_lists(base_lists, test_context.k),
        "popular": base_lists["popular"],
    }
    stages.publish_model_metrics(
        lists_by_model, test_context.stored_test, warehouse, test_context.k
    )
    return reranked
