"""Weighted PageRank, iterated until every score is within a guaranteed error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tunemart.functions.numbers import sum_if
from tunemart.operators.joins import lookup_join
from tunemart.storage.scratch import materialize, materialize_with_metrics, release

_CONVERGENCE_CHECK_INTERVAL = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its ``score``, ``in_weight`` and ``out_weight``. Scores sum to 1.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``. A row with a null target and
    weight 0 only declares its source node. Dangling nodes (no outgoing edges) teleport to a random node.

    Scores are proportional to the fixed point of ``rank = 1 + damping * inflow``. If a batch of
    iterations changes no rank by more than ``e``, the relative error of every rank is at most ``e``.
    The loop uses this bound as its convergence criterion.
    """
    edges = materialize(edges)
    nodes, graph_metrics = materialize_with_metrics(
        _compute_node_weights(edges), nodes=count("*")
    )
    transitions = materialize(_build_transitions(edges, nodes, damping))

    ranks = nodes.withColumn("rank", lit(1.0))
    scale = 1 / (1 - damping)
    total_rank = 1.0
    while graph_metrics["nodes"]:
        previous_ranks = ranks
        scaled_ranks = ranks.withColumn("rank", col("rank") * scale)
        new_ranks = scaled_ranks.select("node", "rank")
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            new_ranks = _update_ranks(new_ranks, transitions)
        ranks, metrics = materialize_with_metrics(
            new_ranks.join(
                scaled_ranks.select(*nodes.columns, col("rank").alias("earlier")),
                "node",
            ),
            change=F.max(F.abs(col("rank") - col("earlier"))),
            total=F.sum("rank"),
            at_dead_ends=sum_if(col("out_weight") == 0, "rank"),
        )
        release(previous_ranks)
        total_rank = metrics["total"]
        # Use a tighter threshold because normalizing by the total can double a rank's error.
        if metrics["change"] <= tolerance / (2 + tolerance):
            break
        # At convergence, teleported mass equals the node count. Rescaling to that removes the slowest-decaying error.
        scale = graph_metrics["nodes"] / (
            (1 - damping) * total_rank + damping * metrics["at_dead_ends"]
        )
    release(edges, transitions)
    return ranks.select(
        "node", (col("rank") / total_rank).alias("score"), "in_weight", "out_weight"
    )


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.select(
        col("source").alias("node"),
        lit(0).alias("arriving"),
        col("weight").alias("leaving"),
    )
    incoming = edges.filter(isnotnull("target")).select("target", "weight", lit(0))
    return (
        outgoing.union(incoming)
        .groupBy("node")
        .agg(F.sum("arriving").alias("in_weight"), F.sum("leaving").alias("out_weight"))
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition probabilities as ``share``. Zero-weight self-loops keep every node in the output."""
    outgoing = lookup_join(
        edges.filter(col("weight") > 0).withColumnRenamed("source", "node"),
        nodes,
        ["node"],
    )
    transitions = outgoing.select(
        "node", "target", (damping * col("weight") / col("out_weight")).alias("share")
    )
    return transitions.union(nodes.select("node", "node", lit(0.0)))


def _update_ranks(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    # A shuffle hash join reuses one shuffle of the transitions for all iterations in a plan, with no sort or broadcast.
    contributions = lookup_join(
        transitions, ranks.hint("shuffle_hash"), ["node"], "inner"
    )
    inflow = F.sum(col("rank") * col("share"))
    return contributions.groupBy(col("target").alias("node")).agg(
        (1 + inflow).alias("rank")
    )
