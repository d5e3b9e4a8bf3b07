"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from starcast.operators.joins import Dimension, attach
from starcast.runtime import stored


def _min_neighbours(edges: DataFrame) -> Dimension:
    min_neighbours = stored(edges.groupBy("node").agg(F.min("root").alias("least")))
    return Dimension.stored(min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = attach(edges.toDF("larger", "node"), _min_neighbours(edges))
    return joined.select("larger", coalesce("least", "node")).toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = attach(edges, _min_neighbours(edges))
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node id in its component.

    `edge_list` has two columns of node ids. The iteration count is logarithmic in practice.
    Neighbours are only aggregated with `min`, so no task holds a high-degree node's adjacency list.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges))))
    return edges
