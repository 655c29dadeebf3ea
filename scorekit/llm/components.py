"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.runtime.workspace import Checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` has two id columns. The number of iterations is logarithmic in the component size. To handle
    skew, the edges of a high-degree node are only combined in partial aggregates and joins Spark can split.
    """
    non_loop_edges = edges.toDF("a", "b").where("a != b")
    links = Checkpoint(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(links.rows):
        links = _rewire(_rewire(links, _large_star), _small_star)
    return links.rows


def _rewire(
    links: Checkpoint, step: Callable[[DataFrame, DataFrame], DataFrame]
) -> Checkpoint:
    # Checkpoint the aggregate: Spark only splits a skewed join if both sides come directly from a shuffle.
    lowest = Checkpoint(links.rows.groupBy("node").agg(F.min("root").alias("lowest")))
    rewired = Checkpoint(step(links.rows, lowest.rows))
    lowest.drop()
    links.drop()
    return rewired


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined = links.join(lowest.withColumnRenamed("node", "root"), "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = links.join(lowest, "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.where("has_root AND degree > 1").count() == 0
