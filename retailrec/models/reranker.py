"""Rerank popular, collaborative and repeat-purchase candidates with logistic regression."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    log1p,
)

from retailrec.functions.dates import date_literal
from retailrec.models import logistic
from retailrec.operators.evaluation import mark_hits
from retailrec.operators.joins import (
    aggregate_by_key,
    join_dimension,
    join_dimensions,
    union_all,
)
from retailrec.operators.ranking import top_k
from retailrec.runtime import stage
from retailrec.settings import LIST_LENGTH

PAIR_KEY_COLUMNS = ["customer_id", "article_id"]
SALES_WINDOW_DAYS = (7, 28)


def build_candidates(
    popular: DataFrame,
    collaborative: DataFrame,
    targets: DataFrame,
    recent: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Combine each target's recommendations and recent purchases, with features up to ``as_of``."""
    days_ago = datediff(date_literal(as_of), "t_dat")
    agg_exprs = [
        count("*").alias("own_units"),
        F.min(days_ago).alias("own_recency"),
        *(
            count_if(days_ago < days).alias(f"units_{days}")
            for days in SALES_WINDOW_DAYS
        ),
    ]
    pairs = aggregate_by_key(
        recent, "customer_id", lambda df: df.groupBy(PAIR_KEY_COLUMNS).agg(*agg_exprs)
    )
    pairs = stage(pairs, "zstd")
    article_features = pairs.groupBy("article_id").agg(
        count("*").alias("buyers"),
        *(
            count_if(col(f"units_{days}") > 0).alias(f"buyers_{days}")
            for days in SALES_WINDOW_DAYS
        ),
    )
    repeat_candidates = pairs.select(*PAIR_KEY_COLUMNS, "own_units", "own_recency")
    repeat_candidates = join_dimension(
        repeat_candidates,
        stage(targets.select("customer_id").distinct()),
        "customer_id",
    )
    customer_features = pairs.groupBy("customer_id").agg(
        count("*").alias("own_articles")
    )
    candidates = (
        popular.select(*PAIR_KEY_COLUMNS, col("rank").alias("popular_rank"))
        .join(
            collaborative.select(
                *PAIR_KEY_COLUMNS, col("score").alias("neighbour_score")
            ),
            PAIR_KEY_COLUMNS,
            "full",
        )
        .join(repeat_candidates, PAIR_KEY_COLUMNS, "full")
    )
    dimensions = {
        "customer_id": stage(customer_features),
        "article_id": stage(article_features),
    }
    return join_dimensions(stage(candidates), dimensions, "left")


def train(weekly_data: Iterable[tuple[DataFrame, DataFrame]], path: str) -> None:
    """Train on pairs of ``build_candidates`` output and next-week purchases, and save the model."""
    examples = union_all(
        *(mark_hits(candidates, purchases) for candidates, purchases in weekly_data)
    )
    logistic.train(examples, _feature_columns(), "is_hit", path)


def rerank(candidates: DataFrame, path: str, k: int = LIST_LENGTH) -> DataFrame:
    """Score ``candidates`` with a saved model and return the top ``k`` per customer."""
    scored = candidates.select(
        *PAIR_KEY_COLUMNS,
        logistic.predict_probability(_feature_columns(), path).alias("score"),
    )
    ranked = top_k(scored, ["customer_id"], [desc("score"), "article_id"], k)
    return ranked.select("customer_id", "rank", "article_id", "score")


def _feature_columns() -> list[Column]:
    """Return the feature expressions, defaulting to 0 where they do not apply to a candidate."""
    is_repeat = isnotnull("own_units").cast("double")
    features = [
        1 / col("popular_rank"),
        isnotnull("neighbour_score").cast("double"),
        log1p("neighbour_score"),
        is_repeat,
        is_repeat * log1p("own_articles"),
        log1p("own_units"),
        log1p("own_recency"),
        log1p("own_articles"),
        log1p("buyers"),
        *(log1p(f"buyers_{days}") for days in SALES_WINDOW_DAYS),
    ]
    return [coalesce(feature, lit(0.0)) for feature in features]
