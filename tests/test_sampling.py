"""Test that samples are exactly sized, unbiased and independent of partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, when

from retailrec.operators import sampling
from retailrec.plans import tables
from retailrec.queries import preparation
from retailrec.queries.common_sql import WITH_TABLES
from retailrec.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    make_dataframe,
    run_sql,
    collect_sorted_rows,
)


@pytest.mark.parametrize(("customers", "picked"), [(4, 0), (25, 2), (35, 4)])
def test_cohort_size_is_rounded_half_to_even(spark, customers, picked):
    assert (
        sampling.sample_customers(spark.range(customers).toDF("customer_id")).count()
        == picked
    )


def test_cohort_depends_on_seed_but_not_partitioning(spark):
    customers = spark.range(300).toDF("customer_id")
    cohort = collect_sorted_rows(sampling.sample_customers(customers))
    assert cohort == collect_sorted_rows(
        sampling.sample_customers(customers.repartition(5))
    )
    assert cohort != collect_sorted_rows(sampling.sample_customers(customers, seed=1))


def test_cohort_keeps_full_histories_and_uses_global_median_age(
    spark, messy_shop, tmp_path
):
    cohort = preparation.clean_customer_cohort(
        spark, messy_shop, str(tmp_path), 0.5
    ).toArrow()
    statement = f"""{WITH_TABLES}
        SELECT customer_id, age, count(price) AS total_purchases,
            count(DISTINCT article_id) AS unique_articles
        FROM people SEMI JOIN cohort USING (customer_id) LEFT JOIN clean USING (customer_id)
        GROUP BY ALL"""
    assert cohort.num_rows == 30
    assert_same_table(cohort, run_sql(messy_shop, statement, cohort=cohort))
    buyer_count = sum(total > 0 for total in cohort["total_purchases"].to_pylist())
    assert Warehouse(spark, str(tmp_path)).read(tables.CUSTOMERS).count() == buyer_count


def test_cohort_samples_about_ten_percent_of_each_large_group(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sampled_ids = (
        preparation.clean_customer_cohort(spark, data_dir).toPandas().customer_id
    )
    customers = preparation.clean_customers(spark, data_dir).toPandas()
    is_sampled = customers.customer_id.isin(sampled_ids)
    groups = [
        *is_sampled.groupby(customers.age),
        *is_sampled.groupby(customers.club_member_status),
    ]
    large_groups = [group for _, group in groups if len(group) >= 1_000]
    assert large_groups and all(
        abs(g.sum() - len(g) / 10) <= 1.5 * len(g) ** 0.5 for g in large_groups
    )


def test_duplicate_rows_are_sampled_individually(spark):
    value = when(col("id") % 3 > 0, floor(col("id") / 6))
    df = spark.range(60_000).select(value.alias("value"))
    sample = collect_sorted_rows(sampling.sample_rows(df, 3_000))
    value_counts = Counter(value for _, _, value in sample)
    assert [row[:2] for row in sample] == [(n, 60_000) for n in range(1, 3_001)]
    assert value_counts.pop(None) == pytest.approx(1_000, abs=110)
    assert max(value_counts.values()) <= 4
    assert sum(count > 1 for count in value_counts.values()) == pytest.approx(
        140, abs=50
    )
    assert sample == collect_sorted_rows(sampling.sample_rows(df.repartition(3), 3_000))


def test_balanced_sample_rejects_undersized_stratum(spark):
    with pytest.raises(ValueError, match=r"month \[2\]"):
        sampling.balanced_sample(
            make_dataframe(spark, "month int", [[1], [1], [2]]), "month", 2
        )
