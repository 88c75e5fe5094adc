"""DuckDB SQL equivalents of the recommendation queries."""

from retailrec.queries.common_sql import (
    METRIC_AGGREGATES,
    WITH_TABLES,
    generation,
    scores,
)
from retailrec.queries.features_sql import activity, neighbours


def popular(cutoff_days: int = 7, window_days: int = 90, targets: str = "test") -> str:
    """Build SQL for popularity-based recommendations.

    The training period ends ``cutoff_days`` before the latest clean purchase date.
    """
    return f"""
    WITH cutoff AS (SELECT max(t_dat) - {cutoff_days} AS day FROM clean),
    past AS (SELECT * FROM sales WHERE t_dat <= (SELECT day FROM cutoff)),
    lately AS (
        SELECT article_id, {generation()} AS buyer FROM past
        WHERE t_dat >= (SELECT max(t_dat) - {window_days} FROM past)),
    offered AS (
        SELECT DISTINCT article_id, prod_name FROM sales
        WHERE t_dat <= (SELECT day + 7 FROM cutoff)),
    segments (segment) AS (VALUES ('Gen Z'), ('Millennials'), ('Gen X'), ('Seniors'), ('all')),
    ordered AS (
        SELECT segment, article_id, prod_name,
            count(lately.article_id) FILTER (segment IN (buyer, 'all')) AS sold,
            row_number() OVER (PARTITION BY segment
                ORDER BY count(lately.article_id) = 0, sold DESC, article_id) AS place
        FROM segments CROSS JOIN offered LEFT JOIN lately USING (article_id)
        GROUP BY segment, article_id, prod_name),
    firsts AS (
        SELECT * FROM ordered QUALIFY place = min(place) OVER (PARTITION BY segment, prod_name)),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY segment ORDER BY place) AS rank FROM firsts
        QUALIFY rank <= 12)
    SELECT customer_id, rank, article_id
    FROM people SEMI JOIN {targets} USING (customer_id)
    JOIN ranked ON segment = coalesce({generation()}, 'all')"""


def collaborative(n_neighbours: int = 200, targets: str = "test") -> str:
    """Build SQL for collaborative filtering recommendations with the given neighbour count."""
    return f"""
    WITH totals AS (
        SELECT near.customer_id, article_id, sum(billionths * interaction_count) AS total
        FROM ({neighbours(n_neighbours, targets)}) AS near JOIN cells ON cells.customer_id = neighbour_id
        GROUP BY ALL)
    SELECT customer_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, article_id) AS rank,
        article_id, total / 1e9 AS score
    FROM totals ANTI JOIN cells USING (customer_id, article_id) QUALIFY rank <= 12"""


def build_blend_sql(candidates_sql: str) -> str:
    """Build SQL that blends candidates into one ranked list per customer.

    Candidates must have ``tier``, ``rank`` and ``source`` columns.
    """
    return f"""
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY tier, place) AS rank,
        article_id, source
    FROM (SELECT customer_id, article_id, source, tier, rank AS place FROM ({candidates_sql})
          QUALIFY tier = min(tier) OVER (PARTITION BY customer_id, article_id))
    QUALIFY rank <= 12"""


_BOTH_MODELS = """
    SELECT customer_id, rank, article_id, 1 AS tier, 'collaborative' AS source FROM collaborative
    UNION ALL SELECT *, 2, 'popular' FROM popular"""

_WITH_MODELS = f"""{WITH_TABLES},
popular AS ({popular()}),
collaborative AS ({collaborative()}),
hybrid AS ({build_blend_sql(_BOTH_MODELS)})"""

RECOMMEND_POPULAR = f"{_WITH_MODELS} SELECT * FROM popular"

RECOMMEND_COLLABORATIVE = f"{_WITH_MODELS} SELECT * FROM collaborative"

RECOMMEND_HYBRID = f"{_WITH_MODELS} SELECT * FROM hybrid"

RAW_TO_METRICS_RUN = f"""{_WITH_MODELS}
SELECT model, {METRIC_AGGREGATES} FROM (
    SELECT 'Modelo 1 (Popularidad)' AS model, * FROM ({scores("popular")})
    UNION ALL SELECT 'Modelo 2 (Colaborativo)', * FROM ({scores("collaborative")})
    UNION ALL SELECT 'Modelo Híbrido', * FROM ({scores("hybrid")}))
GROUP BY model"""

GLOBAL_BESTSELLERS = f"""{WITH_TABLES},
leaders AS (
    SELECT article_id, prod_name, count(price) AS global_popularity
    FROM catalogue SEMI JOIN clean USING (article_id) LEFT JOIN recent USING (article_id)
    GROUP BY article_id, prod_name
    QUALIFY row_number() OVER (PARTITION BY prod_name ORDER BY count(price) DESC, article_id) = 1)
SELECT row_number() OVER (ORDER BY global_popularity DESC, article_id) AS rank, *
FROM leaders QUALIFY rank <= 12"""

RECOMMEND_ALL_CUSTOMERS = f"""{WITH_TABLES}
SELECT customer_id, coalesce(string_agg(article_id, ' ' ORDER BY rank), '') AS predictions
FROM customers LEFT JOIN ({popular(cutoff_days=0, targets="customers")}) USING (customer_id)
GROUP BY customer_id"""

PUBLISHED_PREDICTION_ROWS = f"""{WITH_TABLES}
SELECT * FROM ({popular(cutoff_days=0, targets="customers")})"""

RELOAD_PUBLISHED_LISTS = PUBLISHED_PREDICTION_ROWS

_HYBRID_FOR_ALL_CUSTOMERS = f"""
    WITH cells AS (
        SELECT customer_id, article_id, count(*) AS interaction_count FROM clean
        GROUP BY customer_id, article_id
        QUALIFY sum(count(*)) OVER (PARTITION BY customer_id) >= 2),
    collaborative AS ({collaborative(targets="customers")}),
    popular AS (FROM popular_for_everyone)
    {build_blend_sql(_BOTH_MODELS)}"""

HYBRID_ON_WHOLE_HISTORY = f"""{WITH_TABLES},
popular_for_everyone AS ({popular(cutoff_days=0, targets="customers")})
SELECT *, 'hybrid' AS model FROM ({_HYBRID_FOR_ALL_CUSTOMERS})"""

PUBLISH_WINNING_MODEL = f"""{_WITH_MODELS},
popular_for_everyone AS ({popular(cutoff_days=0, targets="customers")}),
choice AS (
    SELECT CASE WHEN (SELECT round(avg(average_precision), 9) FROM ({scores("hybrid")}))
        > (SELECT round(avg(average_precision), 9) FROM ({scores("popular")}))
        THEN 'hybrid' ELSE 'popular' END AS model)
SELECT * FROM (
    SELECT *, 'hybrid' AS model FROM ({_HYBRID_FOR_ALL_CUSTOMERS})
    UNION ALL SELECT *, 'popular', 'popular' FROM popular_for_everyone)
SEMI JOIN choice USING (model)"""

_POPULAR_AFTER_DELIVERIES = f"""
    WITH clean AS (FROM history),
    sales AS (FROM history JOIN people USING (customer_id) JOIN catalogue USING (article_id))
    FROM ({popular(cutoff_days=0, targets="customers")})"""

NIGHTLY_REFRESH_RUN = f"""{WITH_TABLES},
history AS (FROM (FROM clean UNION ALL BY NAME FROM clean_delivered)),
first_lists AS ({popular(cutoff_days=0, targets="customers")}),
lines AS (
    SELECT customer_id, string_agg(article_id, ' ' ORDER BY latest.rank) AS predictions,
        count(*) - count(first_lists.rank) AS new_articles
    FROM ({_POPULAR_AFTER_DELIVERIES}) AS latest
    LEFT JOIN first_lists USING (customer_id, article_id) GROUP BY customer_id)
SELECT customer_id, coalesce(total_purchases, 0) AS total_purchases,
    coalesce(unique_articles, 0) AS unique_articles, coalesce(avg_price, 0) AS avg_price,
    coalesce(preferred_channel, 1)::TINYINT AS preferred_channel,
    coalesce((SELECT max(t_dat) FROM history) - last_date, 999)::INT AS recency_days,
    coalesce(purchase_frequency, 0) AS purchase_frequency,
    coalesce(predictions, '') AS predictions, coalesce(new_articles, 0) AS new_articles
FROM people LEFT JOIN ({activity("history")}) USING (customer_id)
LEFT JOIN lines USING (customer_id)"""
