"""Test publishing jobs: stored outputs, partial runs and state after an interruption."""

from datetime import UTC, datetime
from functools import partial

import pytest

from retailrec import cli
from retailrec.errors import MissingTableError, RunError
from retailrec.plans import stages, tables
from retailrec.plans.loading import open_star
from retailrec.queries import quality, serving
from retailrec.runtime import run_concurrently
from retailrec.sources.inputs import read_input
from retailrec.sources.warehouse import Warehouse
from tests.shops import SMALL_SHOP, zero_pad_id, make_purchase
from tests.support import (
    assert_same_table,
    make_dataframe,
    collect_sorted_rows,
    write_inputs,
)

NIGHTLY_RUN_TIME = datetime(2020, 9, 26, tzinfo=UTC)


def test_lookups_run_standalone_with_or_without_catalogue(spark, tmp_path):
    requests = [
        (1, NIGHTLY_RUN_TIME, "u1"),
        (1, NIGHTLY_RUN_TIME, "u1"),
        (2, NIGHTLY_RUN_TIME, "U1"),
        (3, NIGHTLY_RUN_TIME, None),
    ]
    input_dir = write_inputs(tmp_path / "in", {"lookup_requests": requests})
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def run_lookups():
        return collect_sorted_rows(
            serving.serve_hybrid_lookups(spark, input_dir, warehouse.folder, reuse=True)
        )

    with pytest.raises(MissingTableError, match="lists_hybrid"):
        run_lookups()

    hybrid_rows = [("u1", 1, zero_pad_id(4), "popular")]
    warehouse.write(
        tables.HYBRID_LISTS,
        make_dataframe(spark, tables.HYBRID_LISTS.schema, hybrid_rows),
    )
    assert run_lookups() == [
        (1, 1, "u1", True, zero_pad_id(4), "Producto desconocido", "N/A", "N/A"),
        (2, 0, "U1", False, None, None, None, None),
        (3, 0, None, False, None, None, None, None),
    ]

    article_row = (zero_pad_id(4), "coat", "top", "garment", "black", "ladieswear", "")
    warehouse.write(
        tables.ARTICLES, make_dataframe(spark, tables.ARTICLES.schema, [article_row])
    )
    assert run_lookups()[0] == (
        1,
        1,
        "u1",
        True,
        zero_pad_id(4),
        "coat",
        "top",
        "black",
    )


def test_serving_does_not_overwrite_raw_catalogue(spark, corner_shop):
    with pytest.raises(RunError, match="input folder"):
        serving.serve_hybrid_lookups(spark, corner_shop, corner_shop)


def copy_inputs_with_changes(spark, source_dir, target_dir, **transforms):
    for name in (
        "customers",
        "articles",
        "purchases",
        "purchase_batches",
        "lookup_requests",
    ):
        input_df = read_input(spark, source_dir, name)
        transforms.get(name, lambda df: df)(input_df).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


def test_exploration_report_tables_match_individual_queries(
    spark, messy_shop, tmp_path, capsys
):
    report = quality.raw_exploration_report(spark, messy_shop, str(tmp_path))
    table_names = [row.table_name for row in report.collect()]
    queries = cli.available_queries()
    assert len(table_names) == 15
    assert "detail_desc" in capsys.readouterr().out

    def assert_matches_query(name):
        stored_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert_same_table(
            stored_df.toArrow(), queries[name](spark, messy_shop).toArrow()
        )

    run_concurrently(
        spark, *(partial(assert_matches_query, name) for name in table_names)
    )
