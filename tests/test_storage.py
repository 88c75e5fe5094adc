"""Tests for reading inputs and writing tables."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error, rand

from retailrec.errors import MissingTableError, RunError, SchemaError
from retailrec.plans import loading, publishing, tables
from retailrec.queries import preparation, serving, streams
from retailrec.settings import Settings
from retailrec.sources import csv_files, schemas
from retailrec.sources.inputs import read_input, read_validated_input
from retailrec.sources.warehouse import Table, Warehouse
from tests import shops
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)

STOCK = Table("stock", schemas.schema(article_id=schemas.STRING, units=schemas.LONG))

# Synthetic files whose column order and case differ from the schemas, plus one extra column.
CSV_INPUTS = {
    "customers": "customer_id,FN,Active,club_member_status,fashion_news_frequency,age,postal_code\n"
    "u1,1.0,,ACTIVE,NONE,31.5,01234\nu2,,,,,,\n",
    "articles": "prod_name,article_id,product_type_name,product_group_name,colour_group_name,"
    'index_group_name,detail_desc\n" Tee ""A""",007,,,,,"two\nlines"\n',
    "purchases": "t_dat,customer_id,article_id,price,sales_channel_id\r\n"
    "2024-01-02,u2,7,0.5,2\r\n2024-01-01,u2,07,0.5,1\r\n",
}


@pytest.fixture
def csv_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("csv")
    for name, text in CSV_INPUTS.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    return input_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def make_stock(spark, **units):
    return make_dataframe(spark, STOCK.schema, units.items())


def inject_write_failure(df):
    """Return a DataFrame that raises at execution time, after the write has started."""
    return df.repartition(2).filter(raise_error(rand().cast("string")).isNull())


def test_csv_columns_are_resolved_by_name(csv_dir, warehouse):
    load_result = loading.load_clean_star(str(csv_dir), warehouse, Settings())
    assert load_result.rows == {"customers": 1, "articles": 1, "purchases": 2}
    assert collect_sorted_rows(warehouse.read(tables.CUSTOMERS)) == [
        ("u2", 0, 0, None, None, 31)
    ]
    defaults = ("unknown",) * 4
    expected_article = ("0000000007", 'tee "a"', *defaults, "two\nlines")
    assert collect_sorted_rows(warehouse.read(tables.ARTICLES)) == [expected_article]
    assert [row.t_dat.day for row in warehouse.read(tables.PURCHASES).collect()] == [
        1,
        2,
    ]


def test_nothing_is_written_if_a_column_is_missing(csv_dir, warehouse):
    (csv_dir / "purchases.csv").write_text(
        "t_dat,customer_id,article_id,sales_channel_id\n"
    )
    with pytest.raises(SchemaError, match="price is missing"):
        loading.load_clean_star(str(csv_dir), warehouse, Settings())
    assert not Path(warehouse.folder).exists()


def test_rejects_input_dir_as_output_dir(spark, corner_shop):
    with pytest.raises(RunError, match="must not be the input"):
        loading.load_clean_star(
            corner_shop, Warehouse(spark, f"file:{corner_shop}/"), Settings()
        )


def test_does_not_overwrite_non_spark_files(spark, csv_dir):
    for path in (csv_dir, csv_dir / "articles.csv"):
        with pytest.raises(RunError, match="Refusing to replace"):
            csv_files.write_csv(make_stock(spark, a=1), str(path))
    assert (csv_dir / "articles.csv").is_file()


def test_rejects_numeric_ids_that_lose_leading_zeros(spark, corner_shop, tmp_path):
    articles_df = read_input(spark, corner_shop, "articles").withColumn(
        "article_id", lit(7)
    )
    articles_df.write.parquet(str(tmp_path / "articles.parquet"))
    with pytest.raises(SchemaError, match="article_id:int should be article_id:string"):
        read_validated_input(spark, str(tmp_path), "articles")


def test_lookup_raises_if_ranked_lists_are_missing(spark, csv_dir):
    with pytest.raises(MissingTableError, match="ranked_lists"):
        serving.recommendation_lookup(spark, str(csv_dir))


def test_cleaning_is_idempotent(spark, messy_shop, warehouse, tmp_path):
    rerun_warehouse = Warehouse(spark, str(tmp_path / "again"))
    loading.load_clean_star(messy_shop, warehouse, Settings())
    loading.load_clean_star(warehouse.folder, rerun_warehouse, Settings())
    for table in tables.STAR_TABLES:
        assert collect_sorted_rows(rerun_warehouse.read(table)) == collect_sorted_rows(
            warehouse.read(table)
        )


EDGE_CASE_STRINGS = [
    "#a",
    " a ",
    " ",
    '"',
    '""',
    "\\",
    'a\\"',
    "\r",
    "a\r\nb",
    "\0",
    "x" * 99_999,
]
NULL_LIKE_STRINGS = ["", "\\N", "\\\\N", "\\N\n", "a\\N", "N"]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [*EDGE_CASE_STRINGS, "\\N", "\N{ZERO WIDTH NO-BREAK SPACE}", None]
    df = make_dataframe(
        spark, "a string, b string", [(a, b) for a in values[:-1] for b in values]
    )
    csv_files.write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_csv_tables_distinguish_empty_string_from_null(spark, tmp_path):
    df = make_dataframe(
        spark,
        "n int, text string",
        enumerate([*EDGE_CASE_STRINGS, *NULL_LIKE_STRINGS, None]),
    )
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path), "csv").store("notes", df)
    ) == collect_sorted_rows(df)


def test_read_csv_rejects_mismatched_header(spark, csv_dir):
    with pytest.raises(SchemaError, match="header"):
        csv_files.read_csv(spark, str(csv_dir / "articles.csv"), schemas.ARTICLES)


def test_partially_written_table_is_treated_as_missing(spark, warehouse):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.write(STOCK, inject_write_failure(make_stock(spark, a=1)))
    assert warehouse.read_optional(STOCK) is None
    with pytest.raises(MissingTableError, match="stock"):
        warehouse.read(STOCK)


def test_trailing_window_prunes_month_partitions(spark, corner_shop, warehouse):
    loading.write_monthly_purchases(
        loading.open_star(spark, corner_shop).sales(), warehouse
    )
    partition_dirs = Path(warehouse.path(tables.MONTHLY_PURCHASES)).glob("year_month=*")
    assert sorted(path.name[-7:] for path in partition_dirs) == ["2020-06", "2020-09"]
    window_df = loading.reload_trailing_window(warehouse, days=6)
    assert "PartitionFilters: [isnotnull(year_month" in get_physical_plan(window_df)
    assert window_df.count() == 5


def test_documents_are_exported_as_json_lines_per_model(spark, messy_shop, tmp_path):
    lists_df = loading.open_lists(spark, messy_shop)
    articles_df = loading.open_catalogue(spark, messy_shop)
    publishing.export_documents(lists_df, articles_df, str(tmp_path))
    trend_df = lists_df.filter("model_name = 'trend'")
    documents_df = publishing.export_documents(trend_df, articles_df, str(tmp_path))
    (partition_dir,) = (tmp_path / "documents").glob("model_name=*")
    lines = [
        line
        for file in partition_dir.glob("*.txt")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert partition_dir.name == "model_name=trend"
    assert sorted(lines) == sorted(row.document for row in documents_df.collect())
    assert list(json.loads(lines[0])) == ["customer_id", "recommendations"]


@pytest.mark.parametrize(
    "job",
    [
        preparation.temporal_split,
        streams.stream_daily_sales,
    ],
)
def test_missing_column_raises_and_preserves_existing_output(
    spark, corner_shop, tmp_path, job
):
    def read_output_files():
        return {path: path.read_bytes() for path in (tmp_path / "out").rglob("part-*")}

    invalid_dir = write_inputs(tmp_path / "in", shops.SMALL_SHOP)
    missing_price_df = read_input(spark, corner_shop, "purchases").drop("price")
    missing_price_df.write.mode("overwrite").parquet(f"{invalid_dir}/purchases.parquet")
    job(spark, corner_shop, str(tmp_path / "out"))
    original_output = read_output_files()
    with pytest.raises(SchemaError, match="price is missing"):
        job(spark, invalid_dir, str(tmp_path / "out"))
    assert original_output and read_output_files() == original_output
