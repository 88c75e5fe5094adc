"""DuckDB reference SQL for the serving queries."""

from retailrec.queries.common_sql import WITH_TABLES
from retailrec.queries.recommendations_sql import RECOMMEND_HYBRID, build_blend_sql

_WITH_ITEMS = f"""{WITH_TABLES},
items AS (
    SELECT lists.*, coalesce(prod_name, 'Producto desconocido') AS name,
        coalesce(product_type_name, 'N/A') AS category, coalesce(colour_group_name, 'N/A') AS color
    FROM lists LEFT JOIN catalogue USING (article_id))"""

RECOMMENDATION_LOOKUP = f"""{_WITH_ITEMS}
SELECT DISTINCT request_id, rank, customer_id, article_id, name, category, color
FROM lookup_requests JOIN items USING (customer_id) WHERE model_name = 'stylist'"""

HYBRID_LOOKUP = f"""{WITH_TABLES}
SELECT DISTINCT request_id, rank, customer_id, article_id, prod_name AS name,
    product_type_name AS category, colour_group_name AS color
FROM lookup_requests JOIN ({RECOMMEND_HYBRID}) USING (customer_id)
    JOIN catalogue USING (article_id)"""

SERVE_HYBRID_LOOKUPS = f"""{WITH_TABLES}
SELECT DISTINCT request_id, coalesce(served.rank, 0) AS rank, customer_id,
    served.rank IS NOT NULL AS found, article_id, prod_name AS name,
    product_type_name AS category, colour_group_name AS color
FROM lookup_requests LEFT JOIN ({RECOMMEND_HYBRID}) AS served USING (customer_id)
    LEFT JOIN catalogue USING (article_id)"""

RECOMMENDATION_DOCUMENTS = f"""{_WITH_ITEMS}
SELECT model_name, customer_id, count(*) AS item_count,
    to_json(struct_pack(customer_id, recommendations :=
        list(struct_pack(article_id, name, category, color) ORDER BY rank)))::VARCHAR AS document
FROM items GROUP BY model_name, customer_id"""

_STYLIST_WITH_TREND_FALLBACK = """
    SELECT *, model_name AS source, list_position(['stylist', 'trend'], model_name) AS tier
    FROM lists WHERE model_name IN ('stylist', 'trend')"""

BLEND_RANKED_LISTS = f"{WITH_TABLES} {build_blend_sql(_STYLIST_WITH_TREND_FALLBACK)}"

EXCLUDE_PURCHASED = f"""{WITH_TABLES}
SELECT model_name, customer_id,
    row_number() OVER (PARTITION BY model_name, customer_id ORDER BY lists.rank) AS rank,
    article_id, lists.rank AS original_rank
FROM lists ANTI JOIN train USING (customer_id, article_id)"""
