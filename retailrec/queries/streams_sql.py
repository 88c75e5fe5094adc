"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from retailrec.queries.common_sql import WITH_TABLES, generation
from retailrec.queries.features_sql import activity

STREAM_CLEAN_BATCHES = f"{WITH_TABLES} SELECT * FROM clean_delivered"

STREAM_DAILY_SALES = f"""{WITH_TABLES}
SELECT t_dat, sales_channel_id, count(*) AS purchases, avg(price) AS avg_price
FROM raw WHERE price > 0 GROUP BY ALL"""

STREAM_CUSTOMER_FEATURES = f"{WITH_TABLES} {activity('clean')}"

STREAM_GENERATION_BESTSELLERS = f"""{WITH_TABLES}
SELECT {generation()} AS age_group,
    row_number() OVER (PARTITION BY age_group ORDER BY count(*) DESC, article_id) AS rank,
    article_id, count(*) AS purchase_count
FROM sales WHERE t_dat >= (SELECT max(t_dat) - 90 FROM clean) AND age_group IS NOT NULL
GROUP BY age_group, article_id QUALIFY rank <= 12"""

STREAM_LOOKUP_ANSWERS = f"""{WITH_TABLES},
outcomes AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS moment,
        customer_id IN (SELECT customer_id FROM lists WHERE model_name = 'stylist') AS found
    FROM lookup_requests)
SELECT moment::DATE AS request_date, hour(moment)::INT AS hour_no, count(*) AS requests,
    count(*) FILTER (found) AS answered, requests - answered AS unanswered
FROM outcomes GROUP BY request_date, hour_no"""

STREAM_LIST_HITS = f"""{WITH_TABLES}
SELECT model_name, t_dat, count(*) AS served_purchases, count(rank) AS hit_purchases,
    100 * hit_purchases / served_purchases AS hit_pct
FROM delivered JOIN (SELECT DISTINCT model_name, customer_id FROM lists) USING (customer_id)
LEFT JOIN lists USING (model_name, customer_id, article_id)
WHERE price > 0 AND article_id IS NOT NULL GROUP BY model_name, t_dat"""
