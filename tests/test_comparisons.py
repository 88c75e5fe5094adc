"""Test paired model comparisons and catalogue turnover against hand-computed values."""

import math
from datetime import date

import pytest

from retailrec.operators import evaluation, sales
from retailrec.queries.sales import catalogue_turnover
from tests.shops import zero_pad_id
from tests.support import make_dataframe, collect_sorted_rows


def compare_models(spark, **models):
    rows = [
        (name, str(n), score) for name in models for n, score in enumerate(models[name])
    ]
    scores = make_dataframe(
        spark, "model_name string, customer_id string, average_precision double", rows
    )
    return collect_sorted_rows(evaluation.compare_model_pairs(scores))


def test_model_wins_only_if_confidence_interval_excludes_zero(spark):
    margin = 1.96 * 0.25 / math.sqrt(3)
    result = compare_models(
        spark, a=[1.0, 0.5, 0.75], b=[0.0, 0.0, 0.0], c=[1.0, 0.5, 0.75 + 1e-15]
    )
    assert result == [
        pytest.approx(("a", "b", 3, 3, 0, 0.75, 0.75 - margin, 0.75 + margin, "a")),
        ("a", "c", 3, 0, 0, 0.0, 0.0, 0.0, None),
        pytest.approx(("b", "c", 3, 0, 3, -0.75, -0.75 - margin, -0.75 + margin, "c")),
    ]
    assert compare_models(spark, a=[1.0, 0.0], b=[0.0, 0.5]) == [
        pytest.approx(("a", "b", 2, 1, 1, 0.25, -1.22, 1.72, None))
    ]


def test_single_customer_has_no_interval_and_single_model_has_no_pairs(spark):
    assert compare_models(spark, a=[1.0], b=[0.5]) == [
        ("a", "b", 1, 1, 0, 0.5, None, None, None)
    ]
    assert compare_models(spark, a=[1.0, 0.5]) == []


def test_catalogue_turnover_matches_expected_values(spark, corner_shop):
    def make_date(month, day):
        return date(2020, month, day)

    assert collect_sorted_rows(catalogue_turnover(spark, corner_shop)) == [
        (zero_pad_id(1), 3, make_date(9, 1), make_date(9, 2), 0, 3, 1100 / 14, True),
        (zero_pad_id(2), 1, make_date(9, 2), make_date(9, 2), 0, 5, 100.0, False),
        (zero_pad_id(3), 4, make_date(9, 10), make_date(9, 20), 5, 1, 400 / 14, True),
        (zero_pad_id(4), 4, make_date(6, 17), make_date(9, 16), 87, 2, 800 / 14, True),
        (zero_pad_id(5), 2, make_date(6, 16), make_date(9, 22), 0, 4, 1300 / 14, True),
    ]


def test_core_catalogue_ends_at_exact_cumulative_share_threshold(spark):
    rows = [(date(2024, 1, 1), article) for article in "aaaab"]
    turnover = sales.compute_catalogue_turnover(
        make_dataframe(spark, "t_dat date, article_id string", rows)
    )
    assert collect_sorted_rows(turnover.select("article_id", "is_core")) == [
        ("a", True),
        ("b", False),
    ]
