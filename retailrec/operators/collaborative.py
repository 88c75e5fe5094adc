"""User-based collaborative filtering: recommend what the most similar customers bought.

Runs two top-k searches. The first finds nearest neighbours by comparing customers' purchase
vectors. The second scores articles by matching the resulting similarities with their buyers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from retailrec.functions.numbers import BILLION
from retailrec.operators.search.cells import CELL_COLUMNS, EXCLUSION_MARKER
from retailrec.operators.search.index import Index
from retailrec.operators.search.matrix import SparseMatrix
from retailrec.runtime import run_concurrently, stage
from retailrec.settings import LIST_LENGTH, MIN_PURCHASES, NUM_NEIGHBOURS

NEIGHBOUR_GRID = (20, 50, 100, 200, 300)
CLOSEST_NEIGHBOURS = 20


def build_customer_matrix(
    counts: DataFrame, min_purchases: int = MIN_PURCHASES
) -> SparseMatrix:
    """Build the user-item matrix of active customers from stored or materialised counts."""
    return build_customer_matrices(counts, ["interaction_count"], min_purchases)[0]


def build_customer_matrices(
    counts: DataFrame,
    value_cols: Sequence[str],
    min_purchases: int = MIN_PURCHASES,
    id_mapping: DataFrame | None = None,
) -> list[SparseMatrix]:
    """Build one matrix per column in ``value_cols``, as in ``build_customer_matrix``.

    If the counts use short customer IDs, ``id_mapping`` maps each short ID to its full ID.
    """
    return SparseMatrix.several(
        counts, "customer_id", "article_id", value_cols, min_purchases, id_mapping
    )


def neighbours(
    matrix: SparseMatrix,
    targets: DataFrame,
    count: int = NUM_NEIGHBOURS,
    **index_options: int,
) -> DataFrame:
    """Find each target's ``count`` nearest neighbours, passing ``index_options`` to ``Index``."""
    return _join_customer_ids(
        matrix, *_find_nearest_neighbours(matrix, targets, count, index_options)
    )


def find_all_neighbours(
    matrix: SparseMatrix, count: int = CLOSEST_NEIGHBOURS, **index_options: int
) -> DataFrame:
    """Find the ``count`` most similar other customers for every customer in the matrix."""
    vectors = matrix.row_vectors()
    return _join_customer_ids(
        matrix, Index(vectors, count, **index_options).search(vectors), matrix
    )


def recommend(
    matrix: SparseMatrix,
    targets: DataFrame,
    count: int = NUM_NEIGHBOURS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the top ``k`` articles that each target customer has not already bought.

    An article's ``score`` is the sum, over ``count`` neighbours, of similarity times units bought.
    A customer may get fewer than ``k`` articles, and gets none if absent from the matrix.
    """
    return recommend_for_grid(matrix, targets, [count], k).drop("n_neighbours")


def recommend_for_grid(
    matrix: SparseMatrix,
    targets: DataFrame,
    grid: Sequence[int] = NEIGHBOUR_GRID,
    k: int = LIST_LENGTH,
    **index_options: int,
) -> DataFrame:
    """Return ``recommend`` results for each ``n_neighbours`` in the grid, sharing one search."""

    def build_queries() -> tuple[DataFrame, SparseMatrix]:
        nearest, target_matrix = _find_nearest_neighbours(
            matrix, targets, max(grid), index_options
        )
        return _build_scoring_queries(nearest, target_matrix, grid), target_matrix

    (queries, target_matrix), article_index = run_concurrently(
        targets.sparkSession,
        build_queries,
        lambda: Index(matrix.column_vectors(), k, self_search=False, **index_options),
    )
    recs = article_index.search(queries).withColumn(
        "target", expr(f"query DIV {len(grid)}")
    )
    # Join the long customer IDs last to avoid shuffling them with every recommendation.
    recs = matrix.with_column(recs, "item", "article_id")
    recs = target_matrix.with_row(recs, "target", "customer_id")
    return recs.select(
        lit(list(grid))[col("query") % len(grid)].alias("n_neighbours"),
        "customer_id",
        "rank",
        "article_id",
        (col("dot") / BILLION).alias("score"),
    )


def _find_nearest_neighbours(
    matrix: SparseMatrix, targets: DataFrame, count: int, index_options: dict
) -> tuple[DataFrame, SparseMatrix]:
    """Return the targets' nearest neighbours and the matrix filtered to the target rows."""
    customer_index, target_matrix = run_concurrently(
        targets.sparkSession,
        lambda: Index(matrix.rows_with_widths(), count, **index_options),
        lambda: matrix.only_rows(targets.select("customer_id")),
    )
    return customer_index.search(target_matrix.row_vectors()), target_matrix


def _join_customer_ids(
    matrix: SparseMatrix, nearest: DataFrame, target_matrix: SparseMatrix
) -> DataFrame:
    """Join customer IDs, target IDs last so that no IDs are shuffled if those can be broadcast."""
    with_ids = matrix.with_row(nearest, "item", "neighbour_id")
    with_ids = target_matrix.with_row(with_ids, "query", "customer_id")
    similarity = (col("billionths") / BILLION).alias("similarity")
    return with_ids.select("customer_id", "rank", "neighbour_id", similarity)


def _build_scoring_queries(
    nearest: DataFrame, target_matrix: SparseMatrix, grid: Sequence[int]
) -> DataFrame:
    """Build a query vector of similarities, keyed by customer, per target and neighbour count.

    The target's own key holds an exclusion marker, which filters out articles they already bought.
    Each similarity is staged once, however many neighbour counts use it.
    """
    similarities = nearest.select("query", "rank", "item", "billionths", "width")
    exclusions = target_matrix.rows.select(
        "row", lit(1), "row", lit(EXCLUSION_MARKER), "width"
    )
    entries = stage(similarities.union(exclusions), compression="zstd")
    entries = entries.select("*", posexplode(lit(list(grid))).alias("setting", "count"))
    query_id = col("query") * len(grid) + col("setting")
    queries = entries.filter(col("rank") <= col("count")).select(
        query_id, "item", "billionths", lit(float(BILLION**2)), "width"
    )
    return queries.toDF(*CELL_COLUMNS)
