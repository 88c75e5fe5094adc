"""Test that incremental loads are order-independent, idempotent and safe to interrupt."""

from pathlib import Path

import pytest

from retailrec.errors import MissingTableError, RunError
from retailrec.operators.star import StarSchema
from retailrec.plans.incremental import InteractionStore, PurchaseHistory
from retailrec.plans.loading import open_star
from retailrec.queries.preparation_sql import (
    APPEND_PURCHASE_BATCHES,
    MERGE_BATCHES_INTO_INTERACTIONS,
)
from retailrec.runtime import materialize
from retailrec.sources.inputs import read_input
from tests.support import assert_same_table, run_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def star(spark, messy_shop):
    return open_star(spark, messy_shop)


@pytest.fixture(scope="module")
def delivered(spark, messy_shop, star):
    return materialize(
        StarSchema(
            star.master, read_input(spark, messy_shop, "purchase_batches")
        ).sales()
    )


def test_append_is_idempotent_and_recovers_from_interruption(
    spark, messy_shop, star, delivered, tmp_path
):
    PurchaseHistory(spark, str(tmp_path)).load(star.sales())
    history = PurchaseHistory(spark, str(tmp_path))
    history.append(delivered.filter("batch_id >= 3"))
    rows_before = collect_sorted_rows(history.daily_rows())

    # Simulate an interrupted append, which leaves data files but no success marker.
    uncommitted_path = Path(
        tmp_path, "purchase_history", "changes", "version=2", "year_month=2024-09"
    )
    delivered.write.parquet(str(uncommitted_path))
    assert collect_sorted_rows(history.daily_rows()) == rows_before

    for _ in range(2):
        history.append(delivered)
    assert_same_table(
        history.daily_rows().toArrow(), run_sql(messy_shop, APPEND_PURCHASE_BATCHES)
    )
    assert (
        history.table.read()
        .filter("year_month <> date_format(t_dat, 'yyyy-MM')")
        .isEmpty()
    )


def test_merge_is_idempotent_and_recovers_from_interruption(
    spark, messy_shop, star, delivered, tmp_path, monkeypatch
):
    store = InteractionStore(spark, str(tmp_path))
    store.load(star.sales())
    rows_before = collect_sorted_rows(store.interactions())

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "_count_ledger", raise_interrupt)
        store.merge(delivered.filter("batch_id >= 3"))
    assert collect_sorted_rows(store.interactions()) == rows_before

    store.merge(delivered.filter("batch_id <= 3"))
    store.merge(delivered.filter("batch_id = 1"))
    expected = run_sql(messy_shop, MERGE_BATCHES_INTO_INTERACTIONS)
    assert_same_table(store.interactions().toArrow(), expected)


def test_append_requires_initial_history_load(spark, delivered, tmp_path):
    with pytest.raises(MissingTableError, match="Load the history"):
        PurchaseHistory(spark, str(tmp_path)).append(delivered)


@pytest.mark.parametrize("kind", [PurchaseHistory, InteractionStore])
def test_store_rejects_reload_with_different_history(
    spark, corner_shop, tmp_path, kind
):
    history = open_star(spark, corner_shop).sales()
    for _ in range(2):
        kind(spark, str(tmp_path)).load(history)
    for modified_history in (history.union(history), history.replace("u1", "u2")):
        with pytest.raises(RunError, match="another history"):
            kind(spark, str(tmp_path)).load(modified_history)
