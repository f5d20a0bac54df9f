"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain converges
in a number of iterations logarithmic in its length, and the edge count never increases.
"""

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
    when,
)

from tunemart.operators.joins import lookup_join
from tunemart.storage.scratch import materialize, materialize_and_release


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node of its component as ``root``.

    ``links`` has two columns of node IDs. Edge direction is ignored.
    """
    src, dst = links.columns
    oriented = links.filter(col(src) != col(dst)).select(
        greatest(src, dst), least(src, dst)
    )
    edges = materialize(oriented.toDF("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize_and_release(edges, _small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return (
        lookup_join(edges, min_roots, ["root"])
        .select("node", coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees.filter((col("side") == 0) & (col("uses") > 1)).isEmpty()
