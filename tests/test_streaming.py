"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from retailrec.operators.lists import filter_by_model
from retailrec.plans.loading import (
    open_catalogue,
    open_lists,
    open_master_data,
    open_star,
)
from retailrec.queries import streams_sql as sql
from retailrec.queries.serving_sql import RECOMMENDATION_LOOKUP
from retailrec.streaming.deliveries import CleanDeliveries, ListHits, LookupResponses
from retailrec.streaming.job import (
    ROCKSDB_PROVIDER,
    STATE_STORE_SETTING,
    read_input_stream,
)
from retailrec.streaming.purchases import (
    CustomerActivity,
    DailySales,
    GenerationBestSellers,
)
from tests import shops
from tests.support import assert_same_table, run_sql, collect_sorted_rows, write_file


def served_lists(spark, data_dir):
    return filter_by_model(open_lists(spark, data_dir), "stylist")


# Job class -> (streaming source, static table loaders, SQL for the expected final result).
JOBS = {
    CleanDeliveries: ("purchase_batches", [open_master_data], sql.STREAM_CLEAN_BATCHES),
    ListHits: ("purchase_batches", [open_lists], sql.STREAM_LIST_HITS),
    LookupResponses: (
        "lookup_requests",
        [served_lists, open_catalogue],
        sql.STREAM_LOOKUP_ANSWERS,
    ),
    DailySales: ("purchases", [], sql.STREAM_DAILY_SALES),
    CustomerActivity: ("purchases", [open_star], sql.STREAM_CUSTOMER_FEATURES),
    GenerationBestSellers: (
        "purchases",
        [open_master_data],
        sql.STREAM_GENERATION_BESTSELLERS,
    ),
}


@pytest.mark.parametrize("kind", JOBS)
def test_micro_batch_replay_is_idempotent(spark, messy_shop, tmp_path, kind):
    source, loaders, expected_sql = JOBS[kind]
    rows = shops.generate_dirty_shop()[source]
    input_dir = str(tmp_path / "inbox")

    def create_job():
        static_tables = (loader(spark, messy_shop) for loader in loaders)
        return kind(spark, str(tmp_path / "job"), *static_tables)

    def read_stream():
        return read_input_stream(spark, input_dir, source, files_per_trigger=1)

    for part in range(2):
        write_file(input_dir, source, rows[part::3], part)
    failing_job = create_job()
    original_commit = failing_job.commit

    def commit_then_fail(batch, version):
        original_commit(batch, version)
        if version == 1:
            raise OSError("stopped before the checkpoint")

    failing_job.commit = commit_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        failing_job.catch_up(read_stream())

    write_file(input_dir, source, rows[2::3], part=2)
    job = create_job()
    assert_same_table(
        job.catch_up(read_stream()).toArrow(), run_sql(messy_shop, expected_sql)
    )
    if kind is CustomerActivity:
        assert (
            ROCKSDB_PROVIDER
            in (tmp_path / "job" / "checkpoint" / "offsets" / "2").read_text()
        )
        assert spark.conf.get(STATE_STORE_SETTING, None) is None
    if kind is LookupResponses:
        assert_same_table(
            job.answers.read().toArrow(), run_sql(messy_shop, RECOMMENDATION_LOOKUP)
        )


def test_late_rows_are_counted_only_on_or_after_window_start(
    spark, corner_shop, tmp_path
):
    job = GenerationBestSellers(
        spark, str(tmp_path / "job"), open_master_data(spark, corner_shop)
    )
    batches = [
        [
            shops.make_purchase("2020-12-01", "u1", "1"),
            shops.make_purchase("2021-04-01", "u1", "2"),
        ],
        [shops.make_purchase("2021-04-01", "u1", "2")],
        [
            shops.make_purchase("2021-01-01", "u1", "3"),
            shops.make_purchase("2020-12-31", "u1", "4"),
        ],
    ]
    for part, rows in enumerate(batches):
        write_file(tmp_path, "purchases", rows, part)
        result_df = job.catch_up(read_input_stream(spark, str(tmp_path), "purchases"))
    assert collect_sorted_rows(result_df) == [
        ("Gen Z", 1, shops.zero_pad_id(2), 2),
        ("Gen Z", 2, shops.zero_pad_id(3), 1),
    ]
