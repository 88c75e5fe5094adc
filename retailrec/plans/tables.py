"""Output table definitions for the batch jobs."""

from retailrec.sources import schemas
from retailrec.sources.schemas import schema
from retailrec.sources.warehouse import Table

MONTH_SCHEMA = schema(year_month=schemas.STRING)
MONTH_PARTITION_COLUMNS = ("year_month",)

CUSTOMERS = Table("customers", schemas.CLEAN_CUSTOMERS, free_text=True)
ARTICLES = Table("articles", schemas.ARTICLES, free_text=True)
PURCHASES = Table("purchases", schemas.PURCHASES)
STAR_TABLES = (CUSTOMERS, ARTICLES, PURCHASES)

TRAIN = Table(
    "train",
    schema(schemas.PURCHASES, MONTH_SCHEMA),
    MONTH_PARTITION_COLUMNS,
    rebalanced=False,
)
TEST = Table("test", schemas.PURCHASES)

CUSTOMER_FEATURES = Table("features_customers", schemas.CUSTOMER_FEATURES)
ARTICLE_FEATURES = Table("features_articles", schemas.ARTICLE_FEATURES, free_text=True)
GENERATION_POPULARITY = Table("gen_popularity", schemas.GENERATION_POPULARITY)
INTERACTIONS = Table("features_interactions", schemas.INTERACTIONS)

# Maps each feature table to its purchase count column.
FEATURE_TOTALS = {
    CUSTOMER_FEATURES: "total_purchases",
    ARTICLE_FEATURES: "global_popularity",
    GENERATION_POPULARITY: "purchase_count",
    INTERACTIONS: "interaction_count",
}
FEATURES = tuple(FEATURE_TOTALS)
POPULARITY_FEATURES = (CUSTOMER_FEATURES, ARTICLE_FEATURES, GENERATION_POPULARITY)

POPULAR_LISTS = Table("lists_popular", schemas.RECOMMENDATIONS)
COLLABORATIVE_LISTS = Table(
    "lists_collaborative", schema(schemas.RECOMMENDATIONS, score=schemas.DOUBLE)
)
HYBRID_LISTS = Table(
    "lists_hybrid", schema(schemas.RECOMMENDATIONS, source=schemas.STRING)
)
PUBLISHED_ROWS = Table("lists_published", schemas.RECOMMENDATIONS)

# Recommendation tables, keyed by the model's display name in the published comparison.
MODEL_LISTS = {
    "Modelo 1 (Popularidad)": POPULAR_LISTS,
    "Modelo 2 (Colaborativo)": COLLABORATIVE_LISTS,
    "Modelo Híbrido": HYBRID_LISTS,
}

ACCEPTED_LINES = Table(
    "accepted_purchases", schema(schemas.PURCHASES, line_id=schemas.LONG)
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    schema(schemas.PURCHASE_LINES, reason=schemas.STRING),
    free_text=True,
)
MONTHLY_PURCHASES = Table(
    "purchases_by_month",
    schema(schemas.PURCHASES, MONTH_SCHEMA),
    MONTH_PARTITION_COLUMNS,
)
BUYER_SKETCHES = Table(
    "buyer_sketches",
    schema(
        MONTH_SCHEMA,
        article_id=schemas.STRING,
        purchases=schemas.LONG,
        buyers=schemas.BINARY,
    ),
    MONTH_PARTITION_COLUMNS,
)
