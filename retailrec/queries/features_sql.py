"""DuckDB SQL equivalents of the feature and similarity queries."""

from retailrec.queries.common_sql import WITH_TABLES, generation, nan_to_null

GENERATION_NAMES = (
    "(VALUES ('Gen Z'), ('Millennials'), ('Gen X'), ('Seniors')) names (age_group)"
)


def activity(source: str) -> str:
    """Build SQL that aggregates a purchases table into per-customer activity features."""
    return f"""
    SELECT customer_id, count(*) AS total_purchases, count(DISTINCT article_id) AS unique_articles,
        avg(price) AS avg_price, min(t_dat) AS first_date, max(t_dat) AS last_date,
        first(sales_channel_id ORDER BY uses DESC, sales_channel_id) AS preferred_channel,
        count(*) / greatest((max(t_dat) - min(t_dat)) / 7, 1) AS purchase_frequency
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, sales_channel_id) AS uses
          FROM {source})
    GROUP BY customer_id"""


def neighbours(count: int, targets: str = "test") -> str:
    """Build SQL for each target customer's nearest neighbours among all who share an article."""
    return f"""
    WITH vectors AS (
        SELECT *, sum(interaction_count ** 2) OVER (PARTITION BY customer_id) AS squares
        FROM cells),
    pairs AS (
        SELECT a.customer_id, b.customer_id AS neighbour_id,
            floor(sum(a.interaction_count * b.interaction_count) * 1e9
                / sqrt(a.squares * b.squares) + 0.5)::BIGINT AS billionths
        FROM vectors AS a JOIN vectors AS b USING (article_id)
        WHERE a.customer_id IN (SELECT customer_id FROM {targets})
            AND a.customer_id <> b.customer_id
        GROUP BY a.customer_id, b.customer_id, a.squares, b.squares)
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY billionths DESC, neighbour_id) AS rank
    FROM pairs WHERE billionths > 0 QUALIFY rank <= {count}"""


CUSTOMER_FEATURES = f"""{WITH_TABLES}
SELECT customer_id, age, {generation()} AS age_group,
    coalesce(total_purchases, 0) AS total_purchases,
    coalesce(unique_articles, 0) AS unique_articles, coalesce(avg_price, 0) AS avg_price,
    coalesce(preferred_channel, 1)::TINYINT AS preferred_channel,
    coalesce((SELECT max(t_dat) FROM train) - last_date, 999)::INT AS recency_days,
    coalesce(purchase_frequency, 0) AS purchase_frequency
FROM people SEMI JOIN clean USING (customer_id)
LEFT JOIN ({activity("train")}) USING (customer_id)"""

ARTICLE_FEATURES = f"""{WITH_TABLES},
sold AS (
    SELECT article_id, prod_name, count(price) AS global_popularity,
        count(DISTINCT customer_id) AS unique_buyers, avg(price) AS avg_price_sold
    FROM catalogue SEMI JOIN clean USING (article_id) LEFT JOIN recent USING (article_id)
    GROUP BY ALL)
SELECT *, least(row_number() OVER (ORDER BY global_popularity DESC, article_id),
    count(*) FILTER (global_popularity > 0) OVER () + 1) AS global_rank
FROM sold"""

GENERATION_POPULARITY = f"""{WITH_TABLES}
SELECT age_group, article_id, count(*) FILTER (age_group = {generation()}) AS purchase_count,
    row_number() OVER (PARTITION BY age_group ORDER BY purchase_count DESC, article_id)
        AS rank_in_generation
FROM recent JOIN people USING (customer_id) CROSS JOIN {GENERATION_NAMES}
GROUP BY age_group, article_id"""

INTERACTION_MATRIX = f"{WITH_TABLES} SELECT * FROM cells"

INTERACTION_DENSITY = f"""{WITH_TABLES}
SELECT (SELECT count(DISTINCT customer_id) FROM train) AS train_customers,
    count(DISTINCT customer_id) AS n_users, count(DISTINCT article_id) AS n_items,
    count(*) AS n_pairs, 100 * n_pairs / greatest(n_users * n_items, 1) AS density_pct
FROM cells"""

FEATURE_STORE_BUILD = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS row_count,
        coalesce(sum({count_column}), 0)::BIGINT AS purchase_total
    FROM ({query})"""
    for table_name, count_column, query in (
        ("features_customers", "total_purchases", CUSTOMER_FEATURES),
        ("features_articles", "global_popularity", ARTICLE_FEATURES),
        ("gen_popularity", "purchase_count", GENERATION_POPULARITY),
        ("features_interactions", "interaction_count", INTERACTION_MATRIX),
    )
)

PROFILE_FEATURE_STORE = f"""{WITH_TABLES}
SELECT * EXCLUDE (detail_desc)
FROM cells JOIN people USING (customer_id)
JOIN (SELECT * EXCLUDE (age) FROM ({CUSTOMER_FEATURES})) USING (customer_id)
JOIN catalogue USING (article_id)
JOIN (SELECT * EXCLUDE (prod_name) FROM ({ARTICLE_FEATURES})) USING (article_id)"""

CUSTOMER_NEIGHBOURS = f"""{WITH_TABLES}
SELECT customer_id, rank, neighbour_id, billionths / 1e9 AS similarity FROM ({neighbours(200)})"""

_WITH_OVERLAPS = f"""{WITH_TABLES},
owned AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS buyers
    FROM (SELECT DISTINCT customer_id, article_id FROM clean)),
overlap AS (
    SELECT a.article_id, b.article_id AS similar_id, a.buyers * b.buyers AS buyer_product,
        count(*) AS shared_buyers
    FROM owned AS a JOIN owned AS b USING (customer_id) WHERE a.article_id <> b.article_id
    GROUP BY ALL)"""

SIMILAR_ARTICLES = f"""{_WITH_OVERLAPS}
SELECT article_id,
    row_number() OVER (PARTITION BY article_id ORDER BY similarity DESC, similar_id) AS rank,
    similar_id, shared_buyers, similarity
FROM (SELECT *, floor(shared_buyers * 1e9 / sqrt(buyer_product) + 0.5) / 1e9 AS similarity
      FROM overlap WHERE shared_buyers >= 2)
QUALIFY rank <= 12"""

ARTICLE_FAMILIES = f"""{_WITH_OVERLAPS},
links AS MATERIALIZED (
    SELECT * FROM overlap WHERE shared_buyers >= 3 AND 9 * shared_buyers ** 2 >= buyer_product),
reached (article_id, relative) AS (
    SELECT DISTINCT article_id, article_id FROM clean
    UNION
    SELECT similar_id, relative FROM reached JOIN links USING (article_id)
    WHERE relative < similar_id)
SELECT article_id, min(relative) AS family_id,
    count(*) OVER (PARTITION BY family_id) AS family_size
FROM reached GROUP BY article_id"""

_PROPAGATION_STEPS = ",".join(
    f"""
    weights_{step} AS MATERIALIZED (
        WITH tastes AS (
            SELECT article_id, age_group, avg(weight) AS taste
            FROM owned JOIN weights_{step - 1} USING (customer_id) GROUP BY ALL)
        SELECT customer_id, age_group, coalesce((own = age_group)::DOUBLE, avg(taste)) AS weight
        FROM owned JOIN tastes USING (article_id) GROUP BY customer_id, age_group, own)"""
    for step in range(1, 11)
)

INFER_MISSING_GENERATION = f"""{WITH_TABLES},
owned AS MATERIALIZED (
    SELECT DISTINCT customer_id, article_id, {generation()} AS own
    FROM clean JOIN (SELECT customer_id, trunc({nan_to_null("age")}) AS age FROM customers)
        USING (customer_id)),
weights_0 AS (
    SELECT DISTINCT customer_id, age_group, coalesce((own = age_group)::DOUBLE, 0.25) AS weight
    FROM owned CROSS JOIN {GENERATION_NAMES}),
{_PROPAGATION_STEPS}
SELECT * FROM weights_10 WHERE customer_id IN (SELECT customer_id FROM owned WHERE own IS NULL)"""
