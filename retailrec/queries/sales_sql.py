"""DuckDB reference SQL for the sales queries."""

from retailrec.queries.common_sql import AGE_BAND, SEASON, WITH_TABLES, generation

_WITH_LABELS = f"""{WITH_TABLES},
labelled AS (
    SELECT *, {generation(100)} AS age_group, year(t_dat)::INT AS year_no, {SEASON} AS season
    FROM sales)"""

_MEAN_PRICE = """count(*) AS purchases, avg(price) AS avg_price,
    avg(price) - 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_low,
    avg(price) + 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_high"""

CHANNEL_SHARE = f"""{WITH_TABLES}
SELECT sales_channel_id, count(*) AS purchases, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clean GROUP BY sales_channel_id"""

CHANNEL_SHARE_BY_GENERATION = f"""{_WITH_LABELS}
SELECT age_group, sales_channel_id, count(*) AS purchases,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS share_pct
FROM labelled WHERE age_group IS NOT NULL GROUP BY age_group, sales_channel_id"""

TICKET_AND_FREQUENCY = f"""{WITH_TABLES},
buyers AS (SELECT count(*) AS units FROM clean GROUP BY customer_id)
SELECT count(*) AS purchases, count(DISTINCT customer_id) AS customers, avg(price) AS avg_ticket,
    (SELECT avg(units) FROM buyers) AS avg_per_customer,
    (SELECT max(units) FROM buyers) AS max_per_customer
FROM clean"""

DAILY_SALES = (
    f"{WITH_TABLES} SELECT t_dat, count(*) AS purchases FROM clean GROUP BY t_dat"
)

PEAK_DAYS = f"""{WITH_TABLES}
SELECT row_number() OVER (ORDER BY count(*) DESC, t_dat) AS rank, t_dat, count(*) AS purchases
FROM clean GROUP BY t_dat QUALIFY rank <= 5"""

WEEKDAY_SALES = """
SELECT weekday_no::INT AS weekday_no, dayname(DATE '2023-12-31' + weekday_no::INT) AS day_name,
    (SELECT count(*) FROM purchases WHERE isodow(t_dat) = weekday_no) AS purchases
FROM generate_series(1, 7) AS days (weekday_no)"""

CATEGORY_SALES = f"""{WITH_TABLES}
SELECT index_group_name, count(*) AS purchases,
    row_number() OVER (ORDER BY count(*) DESC, index_group_name) AS rank
FROM sales GROUP BY index_group_name"""

MONTHLY_CATEGORY_SALES = f"""{WITH_TABLES}
SELECT month(t_dat)::INT AS month_no, index_group_name, count(*) AS purchases
FROM raw JOIN catalogue USING (article_id) GROUP BY ALL"""

AGE_BAND_CATEGORY_SALES = f"""{WITH_TABLES}
SELECT {AGE_BAND} AS age_band, index_group_name, count(*) AS purchases
FROM raw JOIN people USING (customer_id) JOIN catalogue USING (article_id)
WHERE age_band IS NOT NULL GROUP BY ALL"""

CUSTOMER_VALUE_COUNTS = f"""{WITH_TABLES},
buyers AS (
    SELECT {generation()} AS age_group, club_member_status, fashion_news_frequency
    FROM people SEMI JOIN clean USING (customer_id))
SELECT *, count(*) AS customers
FROM (UNPIVOT buyers ON COLUMNS(*) INTO NAME attribute VALUE value) GROUP BY ALL"""

TOP_CATALOGUE_VALUES = f"""{WITH_TABLES},
listed AS (
    SELECT attribute,
        row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value) AS rank,
        value, count(*) AS articles
    FROM (UNPIVOT catalogue
          ON product_type_name, product_group_name, colour_group_name, index_group_name
          INTO NAME attribute VALUE value)
    GROUP BY attribute, value QUALIFY rank <= 10)
SELECT *, 100 * articles / sum(articles) OVER (PARTITION BY attribute) AS share_pct FROM listed"""

PRICE_BY_GENERATION = f"""{_WITH_LABELS}
SELECT age_group, {_MEAN_PRICE} FROM labelled WHERE age_group IS NOT NULL GROUP BY age_group"""

PRICE_BY_SEASON = f"""{_WITH_LABELS}
SELECT year_no, season, {_MEAN_PRICE} FROM labelled GROUP BY year_no, season"""

CORRELATION_MATRIX = f"""{_WITH_LABELS},
points AS (
    SELECT [price, age, sales_channel_id,
        list_position(['Summer', 'Autumn', 'Winter', 'Spring'], season)] AS point
    FROM labelled),
variables (place, name) AS (
    VALUES (1, 'price'), (2, 'age'), (3, 'sales_channel_id'), (4, 'season_code'))
SELECT a.name AS variable_a, b.name AS variable_b,
    CASE WHEN count(DISTINCT point[a.place]) > 1 AND count(DISTINCT point[b.place]) > 1
        THEN corr(point[a.place], point[b.place]) END AS correlation
FROM variables AS a CROSS JOIN variables AS b LEFT JOIN points ON true GROUP BY ALL"""

_OUTLIERS = f"""{WITH_TABLES},
expensive AS (
    SELECT raw.*, prod_name, index_group_name FROM raw LEFT JOIN catalogue USING (article_id)
    WHERE price > 0.1)"""

PRICE_OUTLIERS = f"{_OUTLIERS} SELECT * FROM expensive"

PRICE_OUTLIERS_BY_CATEGORY = f"""{_OUTLIERS}
SELECT index_group_name, count(*) AS outliers, (SELECT count(*) FROM expensive) AS all_outliers
FROM expensive WHERE index_group_name IS NOT NULL GROUP BY index_group_name"""

MOST_EXPENSIVE_PRODUCTS = f"""{_OUTLIERS}
SELECT row_number() OVER (ORDER BY price DESC, prod_name NULLS LAST) AS rank, prod_name, price
FROM expensive GROUP BY prod_name, price QUALIFY rank <= 5"""

TOP_PRODUCTS = f"""{WITH_TABLES}
SELECT row_number() OVER (ORDER BY count(*) DESC, prod_name) AS rank, prod_name,
    count(*) AS purchases
FROM sales GROUP BY prod_name QUALIFY rank <= 10"""

TOP_PRODUCTS_BY_SEASON = f"""{_WITH_LABELS}
SELECT season, row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, prod_name) AS rank,
    prod_name, count(*) AS purchases
FROM labelled GROUP BY season, prod_name QUALIFY rank <= 10"""

TOP_PRODUCTS_BY_YEAR_SEASON = f"""{_WITH_LABELS}
SELECT year_no, season,
    row_number() OVER (PARTITION BY year_no, season ORDER BY count(*) DESC, prod_name) AS rank,
    prod_name, count(*) AS purchases,
    (sum(count(*)) OVER (PARTITION BY year_no, season))::BIGINT AS period_purchases
FROM labelled GROUP BY year_no, season, prod_name QUALIFY rank <= 10"""

TOP_PRODUCTS_BY_GENERATION = f"""{_WITH_LABELS}
SELECT age_group,
    row_number() OVER (PARTITION BY age_group ORDER BY count(*) DESC, prod_name) AS rank,
    prod_name, count(*) AS purchases
FROM labelled WHERE age_group IS NOT NULL GROUP BY age_group, prod_name QUALIFY rank <= 5"""

COLOUR_SHARE_BY_DEPARTMENT = f"""{WITH_TABLES},
worn AS (SELECT * FROM sales WHERE index_group_name IN ('ladieswear', 'menswear')),
colours AS (SELECT colour_group_name FROM worn GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
shares AS (
    SELECT index_group_name, colour_group_name, count(*) AS purchases,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY index_group_name) AS share_pct
    FROM worn GROUP BY index_group_name, colour_group_name)
SELECT shares.* FROM shares SEMI JOIN colours USING (colour_group_name)"""

COLOUR_SHARE_BY_GENERATION = f"""{WITH_TABLES},
worn AS (SELECT {generation(third="Adults")} AS age_group, colour_group_name AS colour FROM sales),
colours AS (
    SELECT colour AS colour_group_name FROM worn GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
groups (age_group) AS (VALUES ('Gen Z'), ('Millennials'), ('Adults'), ('Seniors'))
SELECT age_group, colour_group_name, count(*) FILTER (colour = colour_group_name) AS purchases,
    100 * purchases / nullif(count(colour), 0) AS share_pct
FROM groups CROSS JOIN colours LEFT JOIN worn USING (age_group)
GROUP BY age_group, colour_group_name"""

CROSS_SELL_LIFT = f"""{WITH_TABLES},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS baskets
    FROM (SELECT DISTINCT customer_id, t_dat, product_type_name AS kind FROM sales))
SELECT a.kind AS type_a, b.kind AS type_b, count(*) AS baskets_both, a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_id, t_dat)) FROM clean) / (a.baskets * b.baskets)
        AS lift
FROM contents AS a JOIN contents AS b USING (customer_id, t_dat) WHERE a.kind < b.kind
GROUP BY a.kind, b.kind, a.baskets, b.baskets"""

_REPORT_TABLES = {
    "channel_share": CHANNEL_SHARE,
    "ticket_and_frequency": TICKET_AND_FREQUENCY,
    "daily_sales": DAILY_SALES,
    "peak_days": PEAK_DAYS,
    "category_sales": CATEGORY_SALES,
    "customer_value_counts": CUSTOMER_VALUE_COUNTS,
    "price_by_generation": PRICE_BY_GENERATION,
    "price_by_season": PRICE_BY_SEASON,
    "correlation_matrix": CORRELATION_MATRIX,
    "top_products": TOP_PRODUCTS,
    "top_products_by_season": TOP_PRODUCTS_BY_SEASON,
    "top_products_by_year_season": TOP_PRODUCTS_BY_YEAR_SEASON,
    "top_products_by_generation": TOP_PRODUCTS_BY_GENERATION,
    "colour_share_by_department": COLOUR_SHARE_BY_DEPARTMENT,
    "colour_share_by_generation": COLOUR_SHARE_BY_GENERATION,
}

SALES_ANALYSIS_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _REPORT_TABLES.items()
)

CATALOGUE_TURNOVER = f"""{WITH_TABLES},
lifetimes AS (
    SELECT article_id, count(*) AS purchases, min(t_dat) AS first_date, max(t_dat) AS last_date,
        (list(t_dat ORDER BY t_dat)[(count(*) + 1) // 2] - min(t_dat))::INT AS days_to_half
    FROM clean GROUP BY article_id)
SELECT *, row_number() OVER best_first AS sales_rank,
    100 * sum(purchases) OVER best_first / sum(purchases) OVER () AS cumulative_pct,
    5 * (sum(purchases) OVER best_first - purchases) < 4 * sum(purchases) OVER () AS is_core
FROM lifetimes WINDOW best_first AS (ORDER BY purchases DESC, article_id)"""
