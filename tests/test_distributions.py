"""Test exact statistics on distributions that do not occur in the retail data."""

import numpy as np
import pytest

from retailrec.operators.distributions import (
    ValueCounts,
    correlation_matrix,
    compute_histogram,
)
from tests.shops import NAN
from tests.support import make_dataframe, collect_sorted_rows


def column(spark, values):
    return make_dataframe(spark, "x double", [[value] for value in values])


def test_density_curve_includes_all_grid_points_across_wide_gap(spark):
    values = np.array([0.0] * 5_000 + [1.0] * 5_000 + [900.0])
    curve = collect_sorted_rows(
        ValueCounts.of_columns(column(spark, values), ["x"]).density()
    )
    grid = np.linspace(0, 900, 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
        axis=1
    )
    assert [row[2] for row in curve] == pytest.approx(grid)
    assert [row[3] for row in curve] == pytest.approx(
        kernel_means / bandwidth / np.sqrt(2 * np.pi)
    )


def test_summary_is_exact_for_distinct_values_far_from_zero(spark):
    values = 1e9 + np.random.default_rng(1).normal(size=4_000)
    (summary,) = collect_sorted_rows(
        ValueCounts.of_columns(column(spark, [*values, NAN]), ["x"]).summary()
    )
    assert summary[1:4] == pytest.approx((4_000, values.mean(), values.std(ddof=1)))
    assert summary[4:] == pytest.approx(
        np.percentile(values, [0, 25, 50, 75, 100]), abs=1e-6
    )


def test_histogram_of_constant_column_has_unit_range(spark):
    bins = collect_sorted_rows(
        compute_histogram(column(spark, [7.0, 7.0, None]), "x", bins=2)
    )
    assert bins == [(1, 6.5, 7.0, 0), (2, 7.0, 7.5, 2)]


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1.0, 3.0, 5.0), (2.0, 2.0, 5.0), (3.0, 1.0, None), (90.0, NAN, 6.0)]
    matrix = correlation_matrix(
        make_dataframe(spark, "a double, b double, c double", rows), "abc"
    )
    correlations = {
        a + b: correlation for a, b, correlation in collect_sorted_rows(matrix)
    }
    assert correlations["ab"] == correlations["ba"] == pytest.approx(-1)
    assert correlations["bc"] is None and correlations["cc"] == 1
