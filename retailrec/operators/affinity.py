"""Article similarity, article families and label propagation on the purchase graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnull, lit

from retailrec.functions.numbers import BILLION
from retailrec.functions.segments import GENERATIONS
from retailrec.operators.features import count_purchases
from retailrec.operators.graph import connected_components
from retailrec.operators.joins import KeySkewEstimator, join_dimension, join_dimensions
from retailrec.operators.search.index import Index
from retailrec.operators.search.matrix import SparseMatrix
from retailrec.runtime import stage
from retailrec.settings import LIST_LENGTH

SIMILAR_MIN_BUYERS = 2
FAMILY_MIN_BUYERS = 3
FAMILY_INVERSE_MIN_COSINE = 3
PROPAGATION_STEPS = 10


def build_article_matrix(purchases: DataFrame) -> SparseMatrix:
    """Build a binary article-by-customer purchase matrix. Short customer IDs are sufficient."""
    pairs = stage(
        count_purchases(purchases).select("customer_id", "article_id"), "zstd"
    )
    entries = pairs.withColumn("bought", lit(1))
    return SparseMatrix.of(entries, "article_id", "customer_id", "bought")


def find_similar_articles(
    matrix: SparseMatrix,
    k: int = LIST_LENGTH,
    min_buyers: int = SIMILAR_MIN_BUYERS,
    **index_options: int,
) -> DataFrame:
    """Return each article's ``k`` nearest neighbours by cosine similarity of buyer vectors."""
    vectors = matrix.row_vectors().filter(col("scale") >= min_buyers)
    neighbours = Index(vectors, k, min_shared=min_buyers, **index_options).search(
        vectors
    )
    with_ids = matrix.with_row(
        matrix.with_row(neighbours, "query", "article_id"), "item", "similar_id"
    )
    return with_ids.select(
        "article_id",
        "rank",
        "similar_id",
        col("dot").cast("long").alias("shared_buyers"),
        (col("billionths") / BILLION).alias("similarity"),
    )


def find_article_families(
    matrix: SparseMatrix,
    min_buyers: int = FAMILY_MIN_BUYERS,
    inverse_min_cosine: int = FAMILY_INVERSE_MIN_COSINE,
    **index_options: int,
) -> DataFrame:
    """Group articles into families, the connected components of the similarity graph.

    An edge requires at least ``min_buyers`` shared buyers and a cosine similarity of at least
    ``1 / inverse_min_cosine``. A family is identified by its lowest article ID.
    """
    vectors = matrix.row_vectors().filter(col("scale") >= min_buyers)
    index = Index(
        vectors,
        None,
        min_score=BILLION // inverse_min_cosine,
        min_shared=min_buyers,
        **index_options,
    )
    edges = index.search(vectors).filter(
        F.pow(col("dot") * inverse_min_cosine, 2) >= col("scale")
    )
    components = connected_components(edges.select("query", "item")).toDF("row", "root")
    sizes = components.groupBy("root").agg((count("*") + 1).alias("family_size"))
    families = stage(matrix.with_row(sizes, "root", "family_id"))
    articles = matrix.rows.join(components, "row", "left")
    articles = articles.withColumn("root", coalesce("root", "row"))
    return join_dimension(
        articles, families, "root", "left", counts="family_size"
    ).select(
        col("row_key").alias("article_id"),
        coalesce("family_id", "row_key").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def infer_generations(
    purchases: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Infer a ``weight`` per generation for buyers with a null ``age_group`` by label propagation.

    Labelled buyers have a fixed weight of 1 for their generation; unlabelled buyers start with
    uniform weights. Each step sets an article to the mean of its buyers, then each unlabelled
    buyer to the mean of their articles. The labelled buyers' contribution is constant, so it is
    aggregated once and the steps run only on the few unlabelled customer-article pairs. Weights
    are never broadcast, as every step's weights would pass through the driver.
    """
    labels = GENERATIONS.labels
    weight_columns = [f"weight_{i}" for i in range(len(labels))]
    pairs = stage(purchases.select("customer_id", "age_group", "article_id").distinct())
    fixed_shares = (
        (count_if(col("age_group") == label) / count("*")).alias(f"fixed_{column}")
        for label, column in zip(labels, weight_columns, strict=True)
    )
    articles = pairs.groupBy("article_id").agg(
        count("*").alias("buyers"), *fixed_shares
    )
    unlabelled_pairs = stage(
        join_dimension(pairs.filter(isnull("age_group")), stage(articles), "article_id")
    )
    skew_estimator = KeySkewEstimator(unlabelled_pairs)

    def propagate(
        weights: DataFrame, join_key: str, group_key: str, agg_exprs: list[Column]
    ) -> DataFrame:
        joined = join_dimensions(
            unlabelled_pairs,
            {join_key: stage(weights)},
            census=skew_estimator,
            broadcast=False,
        )
        return joined.groupBy(group_key).agg(*agg_exprs)

    uniform_weights = dict.fromkeys(weight_columns, lit(1 / len(labels)))
    buyer_weights = (
        unlabelled_pairs.select("customer_id").distinct().withColumns(uniform_weights)
    )
    article_means = [
        (F.max(f"fixed_{w}") + F.sum(col(w) / col("buyers"))).alias(w)
        for w in weight_columns
    ]
    buyer_means = [avg(column).alias(column) for column in weight_columns]
    for _ in range(steps):
        article_weights = propagate(
            buyer_weights, "customer_id", "article_id", article_means
        )
        buyer_weights = propagate(
            article_weights, "article_id", "customer_id", buyer_means
        )
    return buyer_weights.toDF("customer_id", *labels).unpivot(
        "customer_id", None, "age_group", "weight"
    )
