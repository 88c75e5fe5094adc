"""DuckDB SQL equivalents of the evaluation queries."""

from collections.abc import Mapping

from retailrec.queries.common_sql import (
    METRIC_AGGREGATES,
    WITH_TABLES,
    generation,
    scores,
)
from retailrec.queries.recommendations_sql import collaborative, popular

GROUND_TRUTH = f"""{WITH_TABLES}
SELECT customer_id, count(*) AS test_rows, count(DISTINCT article_id) AS unique_articles,
    string_agg(article_id, ' ' ORDER BY article_id) AS article_ids
FROM test GROUP BY customer_id"""

GROUND_TRUTH_COUNTS = f"""{WITH_TABLES}
SELECT customer_id, article_id, count(*) AS units FROM test GROUP BY ALL"""

RECOMMENDATION_HITS = f"""{WITH_TABLES}
SELECT lists.* FROM lists SEMI JOIN test USING (customer_id, article_id)"""

_WITH_SCORES = f"{WITH_TABLES}, scored AS ({scores('lists', models='ranked_lists')})"

CUSTOMER_RANKING_METRICS = f"{_WITH_SCORES} SELECT * FROM scored"

EVALUATE_MODELS = f"{_WITH_SCORES} SELECT model_name, {METRIC_AGGREGATES} FROM scored GROUP BY model_name"

PAIRED_MODEL_COMPARISON = f"""{_WITH_SCORES},
differences AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b,
        a.average_precision - b.average_precision AS difference
    FROM scored AS a JOIN scored AS b USING (customer_id) WHERE a.model_name < b.model_name)
SELECT model_a, model_b, count(*) AS n_evaluated,
    count(*) FILTER (difference > 1e-12) AS a_better,
    count(*) FILTER (difference < -1e-12) AS b_better, avg(difference) AS map_difference,
    map_difference - 1.96 * stddev_samp(difference) / sqrt(n_evaluated) AS ci_low,
    map_difference + 1.96 * stddev_samp(difference) / sqrt(n_evaluated) AS ci_high,
    CASE WHEN ci_low > 1e-12 THEN model_a WHEN ci_high < -1e-12 THEN model_b END AS winner
FROM differences GROUP BY model_a, model_b"""

METRICS_BY_GENERATION = f"""{_WITH_SCORES}
SELECT model_name, coalesce({generation()}, 'none') AS age_group, {METRIC_AGGREGATES}
FROM scored JOIN people USING (customer_id) GROUP BY model_name, age_group"""

CATALOGUE_REACH = f"""{WITH_TABLES}
SELECT model_name, index_group_name, count(DISTINCT catalogue.article_id) AS catalogue_articles,
    count(DISTINCT lists.article_id) AS recommended_articles, count(rank) AS placements,
    100 * recommended_articles / catalogue_articles AS reach_pct
FROM (SELECT DISTINCT model_name FROM ranked_lists) CROSS JOIN catalogue
LEFT JOIN lists USING (model_name, article_id) GROUP BY model_name, index_group_name"""


def _grid_search_sql(param_name: str, queries_by_value: Mapping[int, str]) -> str:
    """Build SQL that computes metrics for each hyperparameter value and flags the best one."""
    scores_sql = " UNION ALL ".join(
        f"SELECT {value} AS {param_name}, * FROM ({scores(f'({query})')})"
        for value, query in queries_by_value.items()
    )
    return f"""{WITH_TABLES}
    SELECT *, row_number() OVER (ORDER BY round(map_at_12, 9) DESC, {param_name}) = 1 AS is_best
    FROM (SELECT {param_name}, {METRIC_AGGREGATES} FROM ({scores_sql}) GROUP BY {param_name})"""


TUNE_NEIGHBOURS = _grid_search_sql(
    "n_neighbours", {count: collaborative(count) for count in (20, 50, 100, 200, 300)}
)

TUNE_POPULARITY_WINDOW = _grid_search_sql(
    "window_days", {days: popular(window_days=days) for days in (7, 30, 90, 180)}
)


def _fold_scores_sql(fold: int) -> str:
    cutoff_sql = f"(SELECT max(t_dat) - {7 * fold} FROM clean)"
    holdout_sql = f"(SELECT * FROM clean WHERE t_dat - {cutoff_sql} BETWEEN 1 AND 7)"
    scores_sql = scores(f"({popular(7 * fold, targets=holdout_sql)})", holdout_sql)
    return f"SELECT {fold} AS fold, {cutoff_sql} AS cutoff, * FROM ({scores_sql})"


POPULARITY_BACKTEST = f"""{WITH_TABLES}
SELECT fold, cutoff, {METRIC_AGGREGATES} FROM ({" UNION ALL ".join(map(_fold_scores_sql, range(1, 9)))})
GROUP BY fold, cutoff"""
