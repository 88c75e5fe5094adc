"""Pipeline stages from the cleaned star schema to the model comparison.

Each stage reads persisted upstream output and overwrites its own tables, so it can run alone.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from retailrec.errors import MissingTableError
from retailrec.functions.dates import year_month
from retailrec.operators import collaborative, evaluation, features, lists, popularity
from retailrec.operators.cleaning import with_generation
from retailrec.operators.joins import join_dimension, union_all
from retailrec.operators.splitting import (
    Holdout,
    get_latest_date,
    get_target_customers,
    get_trading_days,
    filter_trailing_partitions,
)
from retailrec.plans import tables
from retailrec.settings import LIST_LENGTH, Settings
from retailrec.sources.csv_files import write_decimal_comma_csv
from retailrec.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

METRICS_REPORT = "metrics_all_models.csv"


def split(warehouse: Warehouse, settings: Settings) -> None:
    """Split the cleaned purchases table into training and test sets."""
    purchases = warehouse.read(tables.PURCHASES)
    write_split(
        purchases,
        Holdout.of(get_trading_days(purchases), settings.holdout_weeks),
        warehouse,
    )


def write_split(purchases: DataFrame, holdout: Holdout, warehouse: Warehouse) -> None:
    """Write the training set, partitioned by month, and the test set."""
    train = holdout.train(purchases).withColumn("year_month", year_month("t_dat"))
    warehouse.write_all({tables.TRAIN: train, tables.TEST: holdout.test(purchases)})
    log.info("Train runs up to %s and test up to %s", holdout.cutoff, holdout.test_end)


def build_features(warehouse: Warehouse, settings: Settings) -> None:
    """Write the four feature tables from the stored customers, articles and training set."""
    customers = warehouse.read(tables.CUSTOMERS)
    articles = warehouse.read(tables.ARTICLES)
    train = warehouse.read(tables.TRAIN)
    train_end = get_latest_date(train)
    recent_sales = filter_trailing_partitions(train, train_end, settings.window_days)
    totals = features.materialise_purchase_totals(train)

    def build_customer_features() -> DataFrame:
        return features.customer_features(customers, train, train_end, totals=totals)

    def build_generation_popularity() -> DataFrame:
        sales_with_age = join_dimension(
            recent_sales, customers.select("customer_id", "age"), "customer_id", "left"
        )
        return features.generation_popularity(with_generation(sales_with_age))

    builders = {
        tables.CUSTOMER_FEATURES: build_customer_features,
        tables.ARTICLE_FEATURES: partial(
            features.article_features, articles, recent_sales
        ),
        tables.GENERATION_POPULARITY: build_generation_popularity,
        tables.INTERACTIONS: partial(
            features.interactions, train, settings.min_purchases, totals
        ),
    }
    warehouse.build_all(builders)


def compute_feature_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and purchase total of each stored feature table."""
    return union_all(
        *(
            warehouse.read(table).agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                coalesce(F.sum(count_column), lit(0)).alias("purchase_total"),
            )
            for table, count_column in tables.FEATURE_TOTALS.items()
        )
    )


def recommend_popular(
    warehouse: Warehouse, settings: Settings, feature_store: Warehouse | None = None
) -> None:
    """Write popularity lists for test customers, using the global list if features are missing."""
    feature_store = feature_store or warehouse
    customers, articles, generation_ranks = map(
        feature_store.read, tables.POPULARITY_FEATURES
    )
    targets = get_target_customers(feature_store.read(tables.TEST))
    targets = targets.join(
        customers.select("customer_id", "age_group"), "customer_id", "left"
    )
    segment_lists = popularity.build_segment_lists_from_features(
        generation_ranks, articles, settings.list_length
    )
    warehouse.write(tables.POPULAR_LISTS, popularity.recommend(targets, segment_lists))


def recommend_collaborative(warehouse: Warehouse, settings: Settings) -> None:
    """Write collaborative filtering recommendations for each test customer."""
    interactions = warehouse.read(tables.INTERACTIONS)
    test = warehouse.read(tables.TEST)
    matrix = collaborative.build_customer_matrix(interactions, settings.min_purchases)
    recommendations = collaborative.recommend(
        matrix, test, settings.neighbours, settings.list_length
    )
    warehouse.write(tables.COLLABORATIVE_LISTS, recommendations)


def recommend_hybrid(warehouse: Warehouse, settings: Settings) -> None:
    """Write hybrid lists: collaborative recommendations padded with popular articles."""
    sources = {
        "collaborative": warehouse.read(tables.COLLABORATIVE_LISTS),
        "popular": warehouse.read(tables.POPULAR_LISTS),
    }
    warehouse.write(
        tables.HYBRID_LISTS, lists.blend_lists(sources, settings.list_length)
    )


def evaluate(
    warehouse: Warehouse,
    settings: Settings,
    models: Mapping[str, Table] = tables.MODEL_LISTS,
) -> None:
    """Evaluate stored lists on the test set and publish the comparison, skipping missing models."""
    model_lists = {}
    for name, table in models.items():
        if (recommendations := warehouse.read_optional(table)) is None:
            log.warning("Model '%s' has no stored lists and is skipped", name)
        else:
            model_lists[name] = recommendations
    if not model_lists:
        raise MissingTableError(f"No model has stored lists in {warehouse.folder}")
    k = settings.list_length
    test = warehouse.read(tables.TEST)
    comparison = evaluation.compare_models(
        lists.union_model_lists(model_lists, "model"),
        test,
        "model",
        list(model_lists),
        k,
    )
    publish_comparison(comparison, warehouse, "model", k)


def get_metrics_table(label_column: str = "model", k: int = LIST_LENGTH) -> Table:
    """Return the metrics table definition, whose column names depend on the list length ``k``."""
    return Table("metrics", evaluation.build_comparison_schema(label_column, k))


def publish_comparison(
    comparison: DataFrame, warehouse: Warehouse, label_column: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Write the full-precision metrics and a rounded CSV report; return the stored metrics."""
    table = get_metrics_table(label_column, k)
    warehouse.write(table, comparison)
    metrics = warehouse.read(table)
    report = metrics.coalesce(1).sortWithinPartitions(label_column).drop("n_evaluated")
    path = f"{warehouse.folder}/{METRICS_REPORT}"
    write_decimal_comma_csv(report, path, evaluation.get_report_decimals(k))
    return metrics


def publish_model_metrics(
    models: Mapping[str, DataFrame],
    test: DataFrame,
    warehouse: Warehouse,
    k: int = LIST_LENGTH,
) -> None:
    """Evaluate the given models' lists on the test set and write the ``metrics`` table."""
    comparison = evaluation.compare_models(
        lists.union_model_lists(models, "model"), test, "model", list(models), k
    )
    warehouse.write(get_metrics_table(k=k), comparison)
    log.info("Wrote the quality on test to %s", warehouse.path(get_metrics_table(k=k)))
