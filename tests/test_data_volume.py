"""Test that large steps limit shuffle, storage and broadcast volume without changing results."""

import re
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, when
from pyspark.sql.classic.dataframe import DataFrame

from retailrec.models import factors
from retailrec.operators import affinity, collaborative, features, sieve
from retailrec.operators.search import index
from retailrec.operators.splitting import Holdout
from retailrec.operators.star import MasterData, StarSchema
from retailrec.plans import stages, tables
from retailrec.plans.loading import open_star
from retailrec.plans.trial import ExperimentContext
from retailrec.runtime import stage
from retailrec.sources import csv_files, schemas
from retailrec.sources.warehouse import Warehouse
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

CELLS_SCHEMA = "id long, key long, value long, scale double, height long"


@pytest.fixture
def written(monkeypatch):
    """Record every DataFrame that is written or staged."""
    written_dfs, get_writer = [], DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    return written_dfs


def count_shuffled_rows(df, *columns):
    """Execute a DataFrame and return the row count of each shuffle containing the given columns."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        ):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return counts


@pytest.mark.parametrize("block_size", [10**9, 25_000])
def test_posting_list_is_sent_once_per_query_block(spark, monkeypatch, block_size):
    monkeypatch.setattr(index, "BLOCK_SIZE", block_size, raising=False)
    arrow_inputs = []
    map_in_arrow = DataFrame.mapInArrow
    monkeypatch.setattr(
        DataFrame,
        "mapInArrow",
        lambda df, *args: arrow_inputs.append(df) or map_in_arrow(df, *args),
    )
    vectors = make_dataframe(
        spark, CELLS_SCHEMA, [(n, 0, 1, 1.0, 1_000) for n in range(1_000)]
    )
    matches = index.Index(vectors, 1).search(vectors).select("query", "item", "rank")
    assert collect_sorted_rows(matches) == [(n, int(n == 0), 1) for n in range(1_000)]
    assert arrow_inputs[-1].toArrow().nbytes < 1_000**2


def test_posting_lists_preserve_large_values_and_fractional_scales(spark):
    items = [(-5, 7, 3, 0.25, 3), (128, 7, 2**40, 2.0**70, 3), (2**62, 7, 1, 17.0, 3)]
    queries = make_dataframe(
        spark, CELLS_SCHEMA, [(1, 7, 1, 1.0, 3), (1, 9, 1, 1.0, 1), (2, 9, 1, 1.0, 1)]
    )
    matches = index.Index(
        make_dataframe(spark, CELLS_SCHEMA, items), None, self_search=False
    ).search(queries)
    expected = [(1, item, value, scale) for item, _, value, scale, _ in items]
    assert (
        collect_sorted_rows(matches.select("query", "item", "dot", "scale")) == expected
    )


def test_neighbour_votes_are_written_once_per_parameter_grid(spark, written):
    rows = [(f"c{n}", article, 1) for n in range(30) for article in ("staple", f"a{n}")]
    counts = make_dataframe(spark, schemas.INTERACTIONS, rows)
    matrix = collaborative.build_customer_matrix(counts)
    assert (
        collaborative.recommend_for_grid(matrix, counts, [8, 9, 10], 5).count()
        == 30 * 3 * 5
    )
    assert [df.count() for df in written if "MapInArrow" in get_physical_plan(df)] == [
        30 * 11
    ]


def skewed_baskets(spark):
    """Build skewed purchases: 3,000 across 500 customers and 3,000 for a single hot key."""
    row_id = col("id")
    return spark.range(6_000, numPartitions=2).select(
        when(row_id < 3_000, row_id % 500).otherwise(-1).alias("customer_id"),
        (row_id % 3).alias("article_id"),
        lit(date(2024, 1, 1)).alias("t_dat"),
        lit(0.5).alias("price"),
        lit(2).alias("sales_channel_id"),
    )


def test_purchase_counts_are_clustered_by_customer(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    counts = features.count_purchases(skewed_baskets(session)).collect()
    expected = [(c, a, 1_000 if c < 0 else 2) for c in range(-1, 500) for a in range(3)]
    assert sorted(map(tuple, counts)) == expected
    assert (
        sum(
            row[0] != prev_row[0]
            for prev_row, row in zip(counts, counts[1:], strict=False)
        )
        < 700
    )


def test_activity_of_non_skewed_customers_uses_one_shuffle(cluster_like):
    activity = features.compute_customer_activity(skewed_baskets(cluster_like))
    assert sorted(count_shuffled_rows(activity))[-2] < 500
    totals = activity.select(
        "total_purchases", "unique_articles", "avg_price", "preferred_channel"
    )
    assert collect_sorted_rows(totals) == [(6, 3, 0.5, 2)] * 500 + [(3_000, 3, 0.5, 2)]


def test_generation_weights_are_never_broadcast(spark, written):
    rows = [("known", "Gen Z", "a"), ("open", None, "a")]
    purchases = make_dataframe(
        spark, "customer_id string, age_group string, article_id string", rows
    )
    weights = affinity.infer_generations(purchases, steps=2)
    assert ("open", "Gen Z", 0.8125) in collect_sorted_rows(weights)
    iteration_dfs = [df for df in written if "weight_0" in df.columns]
    assert iteration_dfs and not any(
        "Broadcast" in get_physical_plan(df) for df in [*iteration_dfs, weights]
    )


@pytest.mark.parametrize("words", [sieve.SIEVE_WORDS, 1])
def test_cleaning_against_large_dimensions_does_not_shuffle_sales(
    cluster_like, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    customers = make_dataframe(
        cluster_like, "customer_id string", zip(["once", "twice", "twice", None])
    )
    articles = make_dataframe(cluster_like, "article_id string", zip(["1", "2", "02"]))
    customer_ids = ["once", "once", "twice", None, *(f"unknown{n}" for n in range(200))]
    rows = [
        (customer, article, 1.0)
        for customer in customer_ids
        for article in ("01", "2", "3", None)
    ]
    purchases = make_dataframe(
        cluster_like, "customer_id string, article_id string, price double", rows
    )
    sales = StarSchema(MasterData(customers, articles), purchases).sales()
    assert not count_shuffled_rows(sales)
    sales_counts = collect_sorted_rows(
        sales.groupBy("customer_id", col("article_id").cast("int")).count()
    )
    assert sales_counts == [
        ("once", 1, 2),
        ("once", 2, 4),
        ("twice", 1, 2),
        ("twice", 2, 4),
    ]


def test_large_partition_is_exported_as_multiple_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1)
    path = str(tmp_path / "rows.csv")
    csv_files.write_csv(df, path)
    assert (
        max(file.read_text().count("\n") for file in Path(path).glob("*.csv")) < 300_000
    )
    reloaded = csv_files.read_csv(spark, path, df.schema)
    assert reloaded.agg(count("id"), F.sum("id")).first() == (
        600_000,
        sum(range(600_000)),
    )


def test_active_customer_filter_does_not_shuffle_retained_rows(cluster_like):
    active_rows = [(f"c{n % 50}", f"a{n}", 1) for n in range(1_000)]
    rows = [
        *active_rows,
        (None, "a0", 1),
        *((f"single{n}", "a0", 1) for n in range(20)),
    ]
    filtered_df = features.filter_active_customers(
        stage(make_dataframe(cluster_like, schemas.INTERACTIONS, rows))
    )
    assert 0 < sum(count_shuffled_rows(filtered_df)) < 200
    assert collect_sorted_rows(filtered_df) == [*sorted(active_rows), (None, "a0", 1)]


def test_successive_splits_share_matrix_indices(cluster_like, messy_shop, written):
    def collect_cells_with_ids(matrix):
        cells = matrix.with_column(
            matrix.with_row(matrix.cells, "row", "c"), "column", "a"
        )
        return collect_sorted_rows(
            cells.select("c", "a", "value", "width", "squares", "height")
        )

    star = open_star(cluster_like, messy_shop)
    contexts = [ExperimentContext.on_whole_history(star), ExperimentContext(star)]
    contexts[0].prepare_matrices_with(contexts[1])
    full_cells, train_cells = (
        collect_cells_with_ids(context.matrix) for context in contexts
    )
    assert sum({"row", "column"} <= set(df.columns) for df in written) == 1
    standalone_matrix = collaborative.build_customer_matrix(
        stage(features.count_purchases(contexts[1].train))
    )
    assert train_cells == collect_cells_with_ids(standalone_matrix) != full_cells


def test_split_is_written_compressed_without_shuffle(spark, tmp_path, written):
    warehouse = Warehouse(spark, str(tmp_path))
    holdout = Holdout.of([date(2024, 2, 1)])
    stages.write_split(skewed_baskets(spark), holdout, warehouse)
    assert written and not any("Exchange" in get_physical_plan(df) for df in written)
    train = spark.read.parquet(warehouse.path(tables.TRAIN))
    assert collect_sorted_rows(train.groupBy("year_month").count()) == [
        ("2024-01", 6_000)
    ]
    assert all(file.endswith(".zstd.parquet") for file in train.inputFiles())


def synthetic_star(spark):
    """Build a synthetic star schema in which customer ``n`` bought articles ``n`` to ``n + 2``."""
    customers = make_dataframe(
        spark, "customer_id string", [(f"{n:064}",) for n in range(40)]
    )
    articles = make_dataframe(
        spark, "article_id string", [(f"{n:010}",) for n in range(42)]
    )
    rows = [(f"{n:064}", f"{a:010}", 1.0) for n in range(40) for a in range(n, n + 3)]
    purchases = make_dataframe(
        spark, "customer_id string, article_id string, price double", rows
    )
    purchases = purchases.withColumn("t_dat", lit(date(2024, 1, 1)))
    return StarSchema(MasterData(customers, articles), purchases)


def test_matrix_stores_each_customer_id_once(spark, written):
    matrix = ExperimentContext.on_whole_history(synthetic_star(spark)).matrix
    assert collect_sorted_rows(matrix.rows.select("row", "row_key")) == [
        (n + 1, f"{n:064}") for n in range(40)
    ]
    assert (
        sum(row.count(f"{7:064}") for df in written for row in collect_sorted_rows(df))
        == 1
    )


def test_short_ids_remain_unique_on_hash_collision(spark, monkeypatch):
    master = synthetic_star(spark).master
    monkeypatch.setattr(F, "xxhash64", lambda key: F.hash(key) % 8)
    assert master.raw_customers.select(master.short_id).distinct().count() == 40


def test_id_lookup_for_few_targets_shuffles_matches_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    counts = session.range(6_000).select(
        sha2(col("id").cast("string"), 256).alias("customer_id"),
        (col("id") % 20).alias("article_id"),
        lit(2).alias("interaction_count"),
    )
    targets = stage(counts.limit(7))
    neighbours = collaborative.neighbours(
        collaborative.build_customer_matrix(counts), targets, 31
    )
    assert count_shuffled_rows(neighbours).count(7 * 31) == 1


def test_customer_factors_are_not_shuffled_per_article_page(spark, tmp_path):
    # Use synthetic article vectors with equal norms so that no page can be pruned.
    rng = np.random.default_rng(0)
    model = Warehouse(spark, str(tmp_path))
    customer_factors = rng.normal(size=(100, 4))
    article_factors = rng.normal(size=(300, 4))
    article_factors /= np.linalg.norm(article_factors, axis=1, keepdims=True)
    for table, vectors in (
        (factors.CUSTOMER_FACTORS, customer_factors),
        (factors.ARTICLE_FACTORS, article_factors),
    ):
        rows = [(f"{n:03}", vector) for n, vector in enumerate(vectors.tolist())]
        model.write(table, make_dataframe(spark, table.schema, rows))
    top_articles = np.argsort(-customer_factors @ article_factors.T)[:, :3]
    ranked = [
        (f"{c:03}", rank, f"{a:03}") for (c, rank), a in np.ndenumerate(top_articles)
    ]
    purchases = make_dataframe(
        spark, schemas.INTERACTIONS, [(c, a, 1) for c, rank, a in ranked if rank == 0]
    )
    recommendations = factors.recommend(
        model, purchases, purchases, 2, page_length=4
    ).drop("score")
    assert max(count_shuffled_rows(recommendations)) <= 100 * 10
    assert collect_sorted_rows(recommendations) == [row for row in ranked if row[1] > 0]


def test_enrichment_shuffles_customer_id_only_for_unmatched_purchases(cluster_like):
    star = synthetic_star(cluster_like)
    template_df = star.purchases.filter("article_id = '0000000000'")
    for customer_id in (None, "unknown"):
        unmatched_df = template_df.withColumn(
            "customer_id", lit(customer_id).cast("string")
        )
        star = StarSchema(star.master, star.purchases.union(unmatched_df))
    enriched = star.enriched()
    assert max(count_shuffled_rows(enriched, "customer_id", "price")) == 2
    assert collect_sorted_rows(enriched) == collect_sorted_rows(star.purchases)


def test_preference_scores_are_not_shuffled_with_customer_id(cluster_like, corner_shop):
    recommendations = ExperimentContext(
        open_star(cluster_like, corner_shop)
    ).campaign_aware()
    assert count_shuffled_rows(recommendations, "liking")
    assert not count_shuffled_rows(
        recommendations, "liking", "customer_id", "article_id"
    )
    assert count_shuffled_rows(recommendations, "liking", "buyer")


def matrix_with_popular_article(spark):
    """Build a matrix of 2,000 customers with 5 articles each; 100 also buy one popular article."""
    rows = [(f"c{n}", f"a{n + offset}", 1) for n in range(2_000) for offset in range(5)]
    rows += [(f"c{n}", "staple", 1) for n in range(0, 2_000, 20)]
    return collaborative.build_customer_matrix(
        make_dataframe(spark, schemas.INTERACTIONS, rows)
    )


def test_only_cells_of_targets_and_popular_article_buyers_are_shuffled(
    cluster_like, written
):
    matrix = matrix_with_popular_article(cluster_like)
    written.clear()
    customer_index = index.Index(matrix.row_vectors(), 2, crowd_size=50)
    query_vectors = matrix.row_vectors(
        make_dataframe(cluster_like, "customer_id string", [("c41",)])
    )
    assert (
        max(
            row_count
            for df in written
            for row_count in count_shuffled_rows(df, "value")
        )
        < 1_000
    )
    assert collect_sorted_rows(
        customer_index.search(query_vectors).select("billionths")
    ) == [(730296743,), (800000000,)]


def test_recommendations_resolve_customer_ids_from_targets_only(cluster_like):
    targets = make_dataframe(cluster_like, "customer_id string", [("c45",)])
    recommendations = collaborative.recommend(
        matrix_with_popular_article(cluster_like), targets, 2
    )
    assert count_shuffled_rows(recommendations, "customer_id") == [1]
    assert collect_sorted_rows(recommendations) == [
        ("c45", 1, "a44", 0.8),
        ("c45", 2, "a50", 0.8),
    ]
