"""SQL fragments shared by the DuckDB reference queries.

The queries are written for clarity, without the optimisations used in the Spark code.
They expect the input tables to be registered as views with the same names.
"""

from __future__ import annotations


def pad_article_id(column: str = "article_id") -> str:
    """Return SQL that left-pads an article ID with zeros to at least 10 characters."""
    return f"lpad({column}, greatest(length({column}), 10)::INT, '0')"


def normalise_text(column: str) -> str:
    """Return SQL that trims and lowercases catalogue text, replacing null with 'unknown'."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"coalesce(lower(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')), 'unknown')"


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def generation(max_age: int = 120, third: str = "Gen X") -> str:
    """Return SQL that buckets an integer ``age`` by generation; ``third`` labels ages 41 to 60."""
    return f"""CASE WHEN age BETWEEN 1 AND 25 THEN 'Gen Z'
        WHEN age BETWEEN 26 AND 40 THEN 'Millennials' WHEN age BETWEEN 41 AND 60 THEN '{third}'
        WHEN age BETWEEN 61 AND {max_age} THEN 'Seniors' END"""


AGE_BAND = """CASE WHEN age BETWEEN 1 AND 19 THEN '<20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
    WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
    WHEN age BETWEEN 50 AND 100 THEN '50+' END"""

SEASON = """CASE WHEN month(t_dat) IN (12, 1, 2) THEN 'Summer' WHEN month(t_dat) <= 5 THEN 'Autumn'
    WHEN month(t_dat) <= 8 THEN 'Winter' ELSE 'Spring' END"""

# CTEs prepended to every query; DuckDB evaluates only those the query references.
WITH_TABLES = f"""
WITH RECURSIVE
people AS (
    SELECT customer_id,
        trunc(coalesce({nan_to_null("fn")}, 0))::TINYINT AS fn,
        trunc(coalesce({nan_to_null("active")}, 0))::TINYINT AS active,
        club_member_status, fashion_news_frequency,
        trunc(coalesce({nan_to_null("age")}, median({nan_to_null("age")}) OVER ()))::SMALLINT AS age
    FROM customers),
catalogue AS (
    SELECT {pad_article_id()} AS article_id,
        {normalise_text("prod_name")} AS prod_name,
        {normalise_text("product_type_name")} AS product_type_name,
        {normalise_text("product_group_name")} AS product_group_name,
        {normalise_text("colour_group_name")} AS colour_group_name,
        {normalise_text("index_group_name")} AS index_group_name,
        {normalise_text("detail_desc")} AS detail_desc
    FROM articles),
raw AS (
    SELECT t_dat, customer_id, {pad_article_id()} AS article_id, {nan_to_null("price")} AS price, sales_channel_id
    FROM purchases),
clean AS (
    SELECT raw.* FROM raw SEMI JOIN people USING (customer_id)
    SEMI JOIN catalogue USING (article_id) WHERE price > 0),
sales AS (SELECT * FROM clean JOIN people USING (customer_id) JOIN catalogue USING (article_id)),
train AS (SELECT * FROM clean WHERE t_dat <= (SELECT max(t_dat) - 7 FROM clean)),
test AS (SELECT * FROM clean WHERE t_dat > (SELECT max(t_dat) - 7 FROM clean)),
recent AS (SELECT * FROM train WHERE t_dat >= (SELECT max(t_dat) - 90 FROM train)),
cells AS (
    SELECT customer_id, article_id, count(*) AS interaction_count FROM train
    WHERE customer_id IN (SELECT customer_id FROM train GROUP BY ALL HAVING count(*) >= 2)
    GROUP BY ALL),
delivered AS (
    SELECT DISTINCT batch_id, row_no, t_dat, customer_id, {pad_article_id()} AS article_id,
        {nan_to_null("price")} AS price, sales_channel_id
    FROM purchase_batches),
clean_delivered AS (
    SELECT delivered.* FROM delivered SEMI JOIN people USING (customer_id)
    SEMI JOIN catalogue USING (article_id) WHERE price > 0),
lists AS (
    SELECT model_name, customer_id,
        row_number() OVER (PARTITION BY model_name, customer_id ORDER BY slot, article_id) AS rank,
        article_id
    FROM (SELECT model_name, customer_id, {pad_article_id()} AS article_id, min(slot) AS slot
          FROM ranked_lists WHERE article_id IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 12)
"""

METRIC_AGGREGATES = """avg(average_precision) AS map_at_12, avg(ndcg) AS ndcg_at_12,
    avg(precision_at_12) AS precision_at_12, avg(recall_at_12) AS recall_at_12,
    100 * avg((hits > 0)::INT) AS coverage_pct, count(*) FILTER (list_length = 0) AS cold_start,
    count(*) AS n_evaluated"""


def scores(
    lists_table: str, test_table: str = "test", models: str | None = None
) -> str:
    """Return SQL for metrics per test customer, and per ``model_name`` in ``models`` if given."""
    key_columns = "model_name, customer_id" if models else "customer_id"
    model_join = (
        f"CROSS JOIN (SELECT DISTINCT model_name FROM {models})" if models else ""
    )
    return f"""
    WITH bought AS (SELECT customer_id, article_id FROM {test_table}),
    entries AS (
        SELECT *, count(hit) OVER (PARTITION BY {key_columns} ORDER BY rank) AS hits_so_far
        FROM {lists_table} LEFT JOIN (SELECT DISTINCT *, true AS hit FROM bought)
            USING (customer_id, article_id))
    SELECT {key_columns}, count(rank) AS list_length, test_rows, count(hit) AS hits,
        coalesce(string_agg(article_id, ' ' ORDER BY rank) FILTER (hit), '') AS hit_ids,
        coalesce(sum(hits_so_far / rank) FILTER (hit), 0) / least(test_rows, 12)
            AS average_precision,
        coalesce(sum(1 / log2(rank + 1)) FILTER (hit), 0)
            / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(test_rows, 12))]) AS ndcg,
        count(hit) / 12 AS precision_at_12, count(hit) / test_rows AS recall_at_12
    FROM (SELECT customer_id, count(*) AS test_rows FROM bought GROUP BY customer_id) {model_join}
    LEFT JOIN entries USING ({key_columns}) GROUP BY {key_columns}, test_rows"""
