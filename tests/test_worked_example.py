"""End-to-end pipeline tests on 17 purchases, checked against hand-calculated values."""

import json
from pathlib import Path

import pytest

from retailrec import cli
from retailrec.plans import stages, tables
from retailrec.plans.run import RecommendationRun
from retailrec.settings import Settings
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module", params=["parquet", "csv"])
def warehouse(request, spark, corner_shop, tmp_path_factory):
    settings = Settings(neighbours=2, list_length=3, table_format=request.param)
    run = RecommendationRun(
        spark, corner_shop, str(tmp_path_factory.mktemp("runs")), settings
    )
    run.complete()
    return run.warehouse


def lists(warehouse, table):
    articles_by_customer = {}
    for customer, _, article, *_ in collect_sorted_rows(warehouse.read(table)):
        articles_by_customer.setdefault(customer, []).append(int(article))
    return articles_by_customer


def test_cleaning_keeps_only_dimension_rows_referenced_by_valid_purchases(warehouse):
    ages = dict(
        collect_sorted_rows(
            warehouse.read(tables.CUSTOMERS).select("customer_id", "age")
        )
    )
    assert ages == {"u1": 25, "u2": 22, "u3": 40, "u4": 32, "u5": 121}
    articles = [row[:2] for row in collect_sorted_rows(warehouse.read(tables.ARTICLES))]
    assert [name for _, name in articles] == ["tee", "tee", "jeans", "coat", "unknown"]
    assert articles[0][0] == "0000000001"


def test_train_split_includes_cutoff_date(warehouse):
    assert [warehouse.read(split).count() for split in (tables.TRAIN, tables.TEST)] == [
        9,
        5,
    ]


def test_customer_features(warehouse):
    assert collect_sorted_rows(warehouse.read(tables.CUSTOMER_FEATURES)) == [
        pytest.approx(("u1", 25, "Gen Z", 3, 2, 0.02, 2, 0, 1.5)),
        pytest.approx(("u2", 22, "Gen Z", 2, 2, 0.01, 1, 13, 2.0)),
        pytest.approx(("u3", 40, "Millennials", 3, 3, 0.10, 2, 5, 21 / 86)),
        pytest.approx(("u4", 32, "Millennials", 1, 1, 0.20, 2, 3, 1.0)),
        ("u5", 121, None, 0, 0, 0.0, 1, 999, 0.0),
    ]


def test_every_generation_ranks_every_recent_article(warehouse):
    rows = (
        warehouse.read(tables.GENERATION_POPULARITY)
        .orderBy("rank_in_generation")
        .collect()
    )
    rankings = {}
    for row in rows:
        rankings.setdefault(row.age_group, []).append(
            (int(row.article_id), row.purchase_count)
        )
    assert rankings["Gen Z"] == [(1, 3), (2, 1), (3, 1), (4, 0)]
    assert rankings["Millennials"] == [(4, 2), (3, 1), (1, 0), (2, 0)]
    assert rankings["Gen X"] == rankings["Seniors"] == [(1, 0), (2, 0), (3, 0), (4, 0)]


def test_popularity_collaborative_and_hybrid_recommendations(warehouse):
    popular = {"u1": [1, 3, 4], "u2": [1, 3, 4], "u4": [4, 3, 1], "u5": [1, 3, 4]}
    assert lists(warehouse, tables.POPULAR_LISTS) == popular
    assert lists(warehouse, tables.COLLABORATIVE_LISTS) == {"u1": [2, 4, 5], "u2": [3]}
    assert lists(warehouse, tables.HYBRID_LISTS) == {
        **popular,
        "u1": [2, 4, 5],
        "u2": [3, 1, 4],
    }


def test_metrics_report_has_rounded_values_with_decimal_commas(warehouse):
    (report_path,) = Path(warehouse.folder, stages.METRICS_REPORT).glob("*.csv")
    assert report_path.read_text(encoding="utf-8").splitlines() == [
        "model,map_at_3,ndcg_at_3,precision_at_3,recall_at_3,coverage_pct,cold_start",
        'Modelo 1 (Popularidad),"0,29167","0,39211","0,25","0,625","75,0",0',
        'Modelo 2 (Colaborativo),"0,3125","0,34671","0,16667","0,375","50,0",2',
        'Modelo Híbrido,"0,4375","0,50445","0,25","0,625","75,0",0',
    ]


def test_lookup_prints_hybrid_recommendations_with_catalogue_details(
    warehouse, capsys, caplog
):
    run_args = ["--run-dir", warehouse.folder, "--table-format", warehouse.table_format]
    assert cli.main(["lookup", *run_args, "u2", "u7"]) == 0
    items = json.loads(capsys.readouterr().out)["recommendations"]
    assert [item["name"] for item in items] == ["jeans", "tee", "coat"]
    assert "No recommendations for customer u7" in caplog.text
