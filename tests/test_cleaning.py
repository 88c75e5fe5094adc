"""Test edge cases of column functions and cleaning rules."""

import math
import statistics
from datetime import UTC, date, datetime

import pytest

from retailrec.functions import dates
from retailrec.functions.segments import GENERATIONS, AgeSegments
from retailrec.functions.text import WHITE_SPACE, normalise_text, pad_id
from retailrec.operators import cleaning, profiling
from retailrec.operators.splitting import Holdout
from retailrec.settings import Settings
from tests.shops import NAN
from tests.support import make_dataframe, collect_sorted_rows


def apply(spark, data_type, values, *expressions):
    rows = (
        make_dataframe(spark, f"x {data_type}", [[value] for value in values])
        .select(*expressions)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_ids_are_padded_but_never_truncated(spark):
    ids = ["1", "0000000001", "12345678901", None]
    assert apply(spark, "string", ids, pad_id("x")) == ["0000000001", *ids[1:]]


def test_normalise_text_trims_only_surrounding_whitespace(spark):
    texts = [f"{WHITE_SPACE}CRÊPE  Top{WHITE_SPACE}", WHITE_SPACE, None]
    assert apply(spark, "string", texts, normalise_text("x")) == [
        "crêpe  top",
        "",
        "unknown",
    ]


def test_generation_upper_bounds_are_inclusive(spark):
    ages = [0, 1, 25, 26, 40, 41, 60, 61, 120, 121, None]
    expected_labels = [label for label in GENERATIONS.labels for _ in range(2)]
    assert apply(spark, "int", ages, GENERATIONS.label("x")) == [
        None,
        *expected_labels,
        None,
        None,
    ]


def test_age_segments_require_increasing_boundaries():
    with pytest.raises(ValueError, match="rising"):
        AgeSegments((0, 40, 25), ("young", "old"))


def test_seasons_in_both_hemispheres(spark):
    days = [date(2024, month, 1) for month in (12, 2, 3, 6, 11)]
    assert apply(
        spark, "date", days, dates.season("x"), dates.season("x", "north")
    ) == [
        ("Summer", "Winter"),
        ("Summer", "Winter"),
        ("Autumn", "Spring"),
        ("Winter", "Summer"),
        ("Spring", "Autumn"),
    ]


def test_utc_date_and_hour_ignore_session_time_zone(cluster_like):
    timestamps = [
        datetime(2024, 3, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 1, tzinfo=UTC),
    ]
    parts = apply(
        cluster_like, "timestamp", timestamps, dates.utc_date("x"), dates.utc_hour("x")
    )
    assert parts == [(timestamp.date(), timestamp.hour) for timestamp in timestamps]


@pytest.mark.parametrize(
    "ages",
    [
        [30],
        [25, 40],
        [25.9, 26.2],
        [25.1, 26.2],
        [25.1, 25.9, 90, 3],
        [-1.5, -0.2],
        [20, 30, 1e12],
    ],
)
def test_imputes_missing_ages_with_truncated_exact_median(spark, ages):
    rows = [(False, age) for age in ages] + [(True, None), (True, NAN)]
    imputed = cleaning.impute_median(
        make_dataframe(spark, "missing boolean, age double", rows)
    )
    assert (
        collect_sorted_rows(imputed.filter("missing"))
        == [(True, math.trunc(statistics.median(ages)))] * 2
    )


def test_clean_articles_handles_extra_columns_and_is_idempotent(spark):
    articles = make_dataframe(
        spark, "article_id string, `care.label` string, size int", [("7", " DRY ", 3)]
    )
    cleaned = cleaning.clean_articles(articles)
    assert (
        collect_sorted_rows(cleaned)
        == collect_sorted_rows(cleaning.clean_articles(cleaned))
        == [("0000000007", "dry", 3)]
    )


def test_training_set_ends_on_its_last_trading_day():
    days = [date(2024, 1, day) for day in (1, 2, 20, 31)]
    assert Holdout.of(days) == Holdout(
        date(2024, 1, 24), date(2024, 1, 31), date(2024, 1, 20)
    )
    assert Holdout.of(days, 2, fold=2) == Holdout(
        date(2024, 1, 3), date(2024, 1, 17), days[1]
    )
    assert Holdout.of(days, 5).train_end is None


def test_null_report_sorts_by_null_count_descending(spark):
    df = make_dataframe(
        spark, "a int, b double, c string", [(1, NAN, None), (2, None, "")]
    )
    report = profiling.build_null_report(df, only_affected=True).collect()
    assert [tuple(row) for row in report] == [("b", 2, 100.0), ("c", 1, 50.0)]


def test_count_duplicates_treats_nulls_as_equal(spark):
    df = make_dataframe(spark, "a int, b int", [(1, None), (1, None), (1, 2), (3, 2)])
    assert collect_sorted_rows(profiling.count_duplicates(df)) == [(1,)]
    assert collect_sorted_rows(profiling.count_duplicates(df, ["a"])) == [(2,)]
    assert collect_sorted_rows(profiling.preview(df, 1, ["b", "a"])) == [(1, None)]


@pytest.mark.parametrize(
    "setting",
    [
        {"sample_fraction": 0},
        {"neighbours": 0},
        {"window_days": -1},
        {"table_format": "x"},
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)
