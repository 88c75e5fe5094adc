"""Tests for skew handling, partition balance, and scan pruning and pushdown."""

import random
import re
from datetime import date
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.classic.dataframe import DataFrame

from retailrec import runtime
from retailrec.models import reranker
from retailrec.operators import affinity, features, ranking
from retailrec.operators.cleaning import sort_purchase_history
from retailrec.operators.graph import connected_components
from retailrec.operators.joins import KeySkewEstimator, join_dimension
from retailrec.operators.splitting import filter_trailing_partitions
from retailrec.plans import tables
from retailrec.plans.loading import open_star
from retailrec.plans.trial import ExperimentContext
from retailrec.queries import preparation, sales
from retailrec.sources.warehouse import Warehouse
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with AQE coalescing and auto-broadcast disabled to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("busy_key", [0, None])
@pytest.mark.parametrize("table_format", ["parquet", "csv", None])
def test_shuffle_join_distributes_duplicate_rows_of_hot_key(
    uncoalesced, tmp_path, table_format, busy_key
):
    key = when(col("id") % 2 == 0, lit(busy_key)).otherwise(col("id") % 900)
    fact_df = uncoalesced.range(30_000, numPartitions=16).select(
        key.alias("key"), lit(1)
    )
    if table_format:
        fact_df = Warehouse(uncoalesced, str(tmp_path), table_format).store(
            "facts", fact_df
        )
    dim_df = uncoalesced.range(800).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = join_dimension(fact_df, dim_df, "key", "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.3
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", "left")
    )


def test_salt_counts_scale_with_key_frequency_for_many_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "125")
    sizes = [30_000] + [490] * 100 + [3] * 7_000
    counts_df = make_dataframe(session, "key long, rows long", enumerate(sizes))
    uniform_df = spark.range(200_000)
    salts = collect_sorted_rows(
        counts_df.select("key", KeySkewEstimator(counts_df, "rows").salts("key"))
    )
    assert [num_salts for _, num_salts in salts] == [300] + [5] * 100 + [1] * 7_000
    assert (
        uniform_df.agg(F.max(KeySkewEstimator(uniform_df).salts("id"))).first()[0] == 1
    )


@pytest.fixture
def join_shares(monkeypatch):
    """Record the largest partition's share of output rows for each large non-broadcast join."""
    shares, original_join = [], DataFrame.join

    def instrumented_join(left, right, *args):
        joined_df = original_join(left, right, *args)
        top_join = re.search(r"\w+Join", get_physical_plan(joined_df))
        if top_join and top_join[0] != "BroadcastHashJoin":
            sizes = joined_df.groupBy(spark_partition_id()).agg(
                count("*"), F.max(struct("*"))
            )
            sizes = [row[1] for row in sizes.collect()]
            if sum(sizes) >= 10_000:
                shares.append(max(sizes) / sum(sizes))
        return joined_df

    monkeypatch.setattr(DataFrame, "join", instrumented_join)
    return shares


def rerank_candidates(purchases):
    ranked_df = purchases.select("customer_id", "article_id", lit(1).alias("rank"))
    scored_df = ranked_df.withColumnRenamed("rank", "score")
    return reranker.build_candidates(
        ranked_df, scored_df, purchases, purchases, date(2024, 1, 9)
    )


@pytest.mark.parametrize(
    "job",
    [
        features.interactions,
        rerank_candidates,
        lambda purchases: affinity.infer_generations(purchases, steps=1),
        lambda purchases: connected_components(
            purchases.select("customer_id", "article_id")
        ),
    ],
    ids=["interactions", "reranking", "generations", "components"],
)
def test_joins_stay_balanced_with_hot_customer_and_article_keys(
    uncoalesced, join_shares, job
):
    row_id = col("id")
    purchases = uncoalesced.range(30_000, numPartitions=8).select(
        when(row_id % 3 == 0, 10**6).otherwise(row_id).alias("customer_id"),
        when(row_id % 3 == 1, -1).otherwise(-2 - row_id).alias("article_id"),
        lit(date(2024, 1, 1)).alias("t_dat"),
        lit(None).cast("string").alias("age_group"),
    )
    job(runtime.stage(purchases))
    assert join_shares and max(join_shares) < 0.28


@pytest.mark.parametrize("store", [runtime.stage, runtime.materialize])
def test_plan_check_rejects_cross_join_in_materialized_step(spark, store):
    with pytest.raises(AssertionError, match="NestedLoopJoin|Cartesian"):
        store(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_daily_sales_aggregates_before_second_shuffle_join(cluster_like, corner_shop):
    plan = get_physical_plan(sales.daily_sales(cluster_like, corner_shop))
    pattern = (
        r"Join \[article_id.*keys=\[article_id#\d+, t_dat#\d+\].*Join \[customer_id"
    )
    assert re.search(pattern, plan, re.DOTALL)


def test_trailing_filter_prunes_train_partitions(spark, corner_shop, tmp_path):
    preparation.temporal_split(spark, corner_shop, str(tmp_path))
    train_df = Warehouse(spark, str(tmp_path)).read(tables.TRAIN)
    recent_df = filter_trailing_partitions(train_df, date(2020, 9, 15), days=30)
    assert re.search(
        r"PartitionFilters: \[.*year_month#\d+ >= 2020-08", get_physical_plan(recent_df)
    )
    assert recent_df.count() == 7


def test_sort_purchase_history_distributes_duplicate_rows(uncoalesced):
    skewed_columns = dict.fromkeys(
        ["customer_id", "t_dat"], greatest(col("id") % 4, lit(2))
    )
    purchases = (
        uncoalesced.range(8_000, numPartitions=16)
        .withColumns(skewed_columns)
        .drop("id")
    )
    assert largest_partition_share(sort_purchase_history(purchases)) < 0.3


def test_small_dimension_joins_do_not_shuffle_purchases(spark, retail_dir):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        open_star(spark, retail_dir).sales("age")
    )


def test_ranks_and_running_totals_continue_across_partitions(uncoalesced):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), n, rng.randrange(1, 5)) for n in range(2_000)]
    df = make_dataframe(uncoalesced, "g string, id int, weight long", rows)
    order_by = [desc("weight"), "id"]
    expected_ranks, expected_totals = [], []
    for group in "ab":
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda r: (-r[2], r[1])
        )
        expected_ranks += [(*row, rank) for rank, row in enumerate(group_rows, 1)]
        running_totals = accumulate(row[2] for row in group_rows)
        expected_totals += [
            (*row, total) for row, total in zip(group_rows, running_totals, strict=True)
        ]
    ranked_df = ranking.rank_all(df, ["g"], order_by)
    assert collect_sorted_rows(ranked_df) == sorted(expected_ranks)
    assert largest_partition_share(ranked_df) < 0.3
    assert collect_sorted_rows(
        ranking.rank_in_many_groups(df, "g", order_by)
    ) == sorted(expected_ranks)
    assert collect_sorted_rows(
        ranking.with_running_total(df, ["g"], order_by, "weight")
    ) == sorted(expected_totals)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = ranking.top_k(
        spark.range(99).withColumn("g", col("id") % 2), ["g"], ["id"], 3
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(top_df))


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_date_and_price_filters_are_pushed_down(spark, retail_dir, broadcast_threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(ExperimentContext(open_star(session, retail_dir)).recent)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(price,0.0\).*GreaterThanOrEqual\(t_dat", plan
    )


def test_reports_prune_description_column(spark, retail_dir):
    assert "detail_desc" not in get_physical_plan(sales.top_products(spark, retail_dir))


def test_staging_tables_are_written_to_shared_dir(spark):
    files = runtime.stage(spark.range(3)).inputFiles()
    assert files and all(
        runtime.shared_folder(spark).removeprefix("file:") in f for f in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
