"""Report and lookup tests on the 17-purchase dataset, checked against hand-calculated values."""

from datetime import date

import pytest
from retailrec.plans.loading import STAR_INPUTS
from retailrec.queries import evaluation, quality, sales
from retailrec.sources import schemas
from tests import shops
from tests.shops import zero_pad_id
from tests.support import get_physical_plan, collect_sorted_rows, write_inputs

# Of the 14 clean purchases, u1 has 5, u2 and u3 have 3 each, u4 has 2 and u5 has 1.
EXPECTED_RESULTS = {
    sales.channel_share: [(1, 4, 100 * 4 / 14), (2, 10, 100 * 10 / 14)],
    sales.ticket_and_frequency: [(14, 5, 1.11 / 14, 2.8, 5)],
    sales.category_sales: [("ladieswear", 14, 1)],
    sales.top_products: [
        (1, "coat", 4),
        (2, "jeans", 4),
        (3, "tee", 4),
        (4, "unknown", 2),
    ],
    sales.peak_days: [
        (1, date(2020, 9, 1), 2),
        (2, date(2020, 9, 2), 2),
        (3, date(2020, 9, 16), 2),
        (4, date(2020, 6, 16), 1),
        (5, date(2020, 6, 17), 1),
    ],
    sales.weekday_sales: [
        (1, "Monday", 0),
        (2, "Tuesday", 5),
        (3, "Wednesday", 5),
        (4, "Thursday", 1),
        (5, "Friday", 1),
        (6, "Saturday", 4),
        (7, "Sunday", 1),
    ],
    sales.top_products_by_season: [
        ("Spring", 1, "jeans", 4),
        ("Spring", 2, "tee", 4),
        ("Spring", 3, "coat", 3),
        ("Spring", 4, "unknown", 1),
        ("Winter", 1, "coat", 1),
        ("Winter", 2, "unknown", 1),
    ],
    sales.top_products_by_generation: [
        ("Gen Z", 1, "tee", 4),
        ("Gen Z", 2, "coat", 2),
        ("Gen Z", 3, "jeans", 2),
        ("Millennials", 1, "coat", 2),
        ("Millennials", 2, "jeans", 2),
        ("Millennials", 3, "unknown", 1),
    ],
    sales.channel_share_by_generation: [
        ("Gen Z", 1, 2, 25.0),
        ("Gen Z", 2, 6, 75.0),
        ("Millennials", 1, 2, 40.0),
        ("Millennials", 2, 3, 60.0),
    ],
    sales.colour_share_by_department: [("ladieswear", "black", 14, 100.0)],
    sales.price_outliers_by_category: [("ladieswear", 4, 4)],
    sales.most_expensive_products: [(1, "coat", 0.2)],
    sales.monthly_category_sales: [(6, "ladieswear", 2), (9, "ladieswear", 14)],
    quality.orphan_keys: [("article", zero_pad_id(9), 1), ("customer", "u9", 1)],
    quality.value_ranges: [(1, 22.0, 121.0, 293 / 6)],
    quality.data_quality_audit: [
        ("article_key_repeats", 0),
        ("customer_key_repeats", 0),
        ("impossible_ages", 0),
        ("missing_ages", 1),
        ("missing_ids", 0),
        ("missing_prices", 0),
        ("non_positive_prices", 1),
        ("orphan_articles", 1),
        ("orphan_customers", 1),
        ("purchase_row_repeats", 2),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, corner_shop, query):
    assert collect_sorted_rows(query(spark, corner_shop)) == [
        pytest.approx(row) for row in EXPECTED_RESULTS[query]
    ]


def test_audit_prints_five_rows_per_table_with_all_columns(spark, corner_shop, capsys):
    quality.data_quality_audit(spark, corner_shop)
    lines = capsys.readouterr().out.replace(" ", "").splitlines()
    rows = [line.strip("|").split("|") for line in lines if line.startswith("|")]
    assert len(rows) == 3 * 6
    assert rows[::6] == [schemas.INPUTS[name].names for name in STAR_INPUTS]


def test_published_report_matches_expected_results(spark, corner_shop, tmp_path):
    published_reports = dict(
        collect_sorted_rows(
            sales.sales_analysis_report(spark, corner_shop, str(tmp_path))
        )
    )
    for query in (
        query for query in EXPECTED_RESULTS if query.__name__ in published_reports
    ):
        report_df = spark.read.parquet(f"{tmp_path}/{query.__name__}.parquet")
        assert collect_sorted_rows(report_df) == [
            pytest.approx(row) for row in EXPECTED_RESULTS[query]
        ]


def test_ground_truth_aggregates_hot_customer_without_collect_list(spark, tmp_path):
    skewed_purchases = [
        shops.make_purchase("2020-09-21", "u7", str(1 + n % 2)) for n in range(20_001)
    ]
    dataset = {
        **shops.SMALL_SHOP,
        "purchases": shops.SMALL_SHOP["purchases"] + skewed_purchases,
    }
    ground_truth_df = evaluation.ground_truth_counts(
        spark, write_inputs(tmp_path, dataset)
    )
    assert "collect_list" not in get_physical_plan(
        ground_truth_df
    ) and "partial_count" in get_physical_plan(ground_truth_df)
    assert [
        (customer, int(article), units)
        for customer, article, units in collect_sorted_rows(ground_truth_df)
    ] == [
        ("u1", 4, 2),
        ("u2", 3, 1),
        ("u4", 3, 1),
        ("u5", 5, 1),
        ("u7", 1, 10_001),
        ("u7", 2, 10_000),
    ]
