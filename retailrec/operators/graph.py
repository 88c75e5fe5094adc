"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from retailrec.operators.joins import join_dimension
from retailrec.runtime import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the minimum node in its component.

    ``edge_list`` has two columns, one per endpoint. Large-star and small-star steps (Kiveris et
    al., 2014) alternate until every component is a star centred on its minimum node. A path graph
    converges in a logarithmic number of steps. To avoid skew, a high-degree node's neighbours are
    aggregated or salted, never collected in one task.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = stage(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each source node's minimum neighbour. Edges always point from larger to smaller."""
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_dimension(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    other_edges = join_dimension(edges, min_neighbours, "node").filter(
        col("root") != col("lowest")
    )
    return (
        min_neighbours.union(other_edges.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()
