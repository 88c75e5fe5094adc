"""DuckDB SQL equivalents of the data preparation queries."""

from retailrec.queries.common_sql import AGE_BAND, SEASON, WITH_TABLES, generation

CLEAN_CUSTOMERS = f"""{WITH_TABLES}
SELECT *, {generation()} AS age_group, {AGE_BAND} AS age_band FROM people"""

CLEAN_ARTICLES = f"{WITH_TABLES} SELECT * FROM catalogue"

ENRICHED_PURCHASES = f"""{WITH_TABLES}
SELECT raw.*, prod_name, index_group_name, colour_group_name, age, {generation()} AS age_group,
    strftime(t_dat, '%Y-%m') AS year_month, dayname(t_dat) AS day_name, {SEASON} AS season
FROM raw LEFT JOIN people USING (customer_id) LEFT JOIN catalogue USING (article_id)"""

CLEAN_STAR_LOAD = f"""{WITH_TABLES}
SELECT t_dat, customer_id, article_id, price, sales_channel_id, age, fn, active, prod_name,
    index_group_name
FROM sales"""

TEMPORAL_SPLIT = f"""{WITH_TABLES},
sides AS (SELECT 'train' AS side, * FROM train UNION ALL SELECT 'test', * FROM test)
SELECT side, (SELECT max(t_dat) - 7 FROM clean) AS cutoff, count(t_dat) AS row_count,
    count(DISTINCT customer_id) AS customers, count(DISTINCT article_id) AS articles,
    min(t_dat) AS first_date, max(t_dat) AS last_date
FROM (VALUES ('train'), ('test')) AS names (side) LEFT JOIN sides USING (side) GROUP BY side"""

CATALOGUE_CSV_ROUND_TRIP = "SELECT nullif(COLUMNS(*), '') FROM articles"

CUSTOMERS_CSV_ROUND_TRIP = """
SELECT * REPLACE (nullif(club_member_status, '') AS club_member_status,
    nullif(fashion_news_frequency, '') AS fashion_news_frequency)
FROM customers"""

PURCHASES_CSV_ROUND_TRIP = "SELECT * FROM purchases"

MONTHLY_PURCHASE_STORE = f"""{WITH_TABLES}
SELECT strftime(t_dat, '%Y-%m') AS year_month, count(*) AS stored_rows,
    count(*) FILTER (t_dat >= (SELECT max(t_dat) - 90 FROM clean)) AS window_rows
FROM clean GROUP BY year_month"""

APPEND_PURCHASE_BATCHES = f"""{WITH_TABLES}
SELECT t_dat, count(*) - count(batch_id) AS history_rows, count(batch_id) AS added_rows,
    count(*) AS total_rows
FROM (FROM clean UNION ALL BY NAME FROM clean_delivered) GROUP BY t_dat"""

MERGE_BATCHES_INTO_INTERACTIONS = f"""{WITH_TABLES}
SELECT customer_id, article_id, count(*) AS interaction_count, count(batch_id) AS added_count
FROM (FROM clean UNION ALL BY NAME FROM clean_delivered) GROUP BY customer_id, article_id
QUALIFY sum(count(*)) OVER (PARTITION BY customer_id) >= 2"""
