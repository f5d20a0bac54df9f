"""Communities of high modularity in a weighted graph, by a parallel form of the Louvain method.

In a sweep, nodes move to the neighbouring community that gains them most. When sweeps stop paying,
each community becomes one node and the smaller graph is swept in turn (Blondel et al., 2008).

Nodes that all move at once can undo each other's gains. So only a share of them, chosen by hash,
moves in a sweep, and a sweep that does not raise the modularity is tried again with half as many.
Weights are integers and nothing is random, so the same graph always gives the same communities.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, stack, struct, when, xxhash64

from tunemart.operators.joins import lookup
from tunemart.storage.scratch import (
    materialize,
    materialize_and_measure,
    release,
    supersede,
)

_MOVING_SHARE = 0.75
_MAX_SETBACKS = 4
_NOISE = 1e-12


@dataclass(frozen=True)
class _Division:
    """Each node's ``community`` and ``best`` move; the modularity; and the gains of all moves, taken singly."""

    nodes: DataFrame
    modularity: float
    promised: float
    top_gain: float


def communities(links: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Each ``node`` with its ``strength``, its ``community``, named by its smallest node, and ``community_size``.

    ``links`` holds each undirected link once, as ``source``, ``target`` and an integer ``weight``.
    The search ends when no moves promise ``min_gain`` more modularity.
    """
    both_ways = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    edges, graph = materialize_and_measure(
        links.select(both_ways, "weight"), weight=F.sum("weight")
    )
    # The search runs on hashes, which are narrower than names. Nodes that shared one would only share a community.
    members = _singletons(edges).withColumn("community", xxhash64("node"))
    edges = edges.withColumns({end: xxhash64(end) for end in ("source", "target")})
    while (
        graph["weight"]
        and (merged := _improve(edges, graph["weight"], min_gain)) is not None
    ):
        members = _relabel(members, "community", merged)
        contracted = _relabel(_relabel(edges, "source", merged), "target", merged)
        edges = supersede(
            edges,
            contracted.groupBy("source", "target").agg(F.sum("weight").alias("weight")),
        )

    named = members.groupBy("community").agg(
        F.min("node").alias("name"), F.count("*").alias("community_size")
    )
    return lookup(members, named, ["community"]).select(
        "node", "strength", col("name").alias("community"), "community_size"
    )


def _improve(edges: DataFrame, total_weight: int, min_gain: float) -> DataFrame | None:
    """Sweep one graph, starting from singletons. Returns the division found, or None if none was better."""
    singletons = _singletons(edges)
    # A node's loops add the same wherever it is, so they are left out of its worth and of the modularity.
    outward = edges.filter(col("source") != col("target")).withColumnRenamed(
        "source", "node"
    )
    ties = materialize(lookup(outward, singletons.drop("community"), ["node"], "inner"))
    start = best = _assess(ties, singletons, total_weight)
    share, setbacks = _MOVING_SHARE, 0
    for sweep in count():
        if best.promised < min_gain or setbacks > _MAX_SETBACKS:
            break
        moves = _drawn(sweep, share)
        if best is start:
            # Two singletons that choose each other would only swap, so at first the lighter one moves.
            moves = col("uphill") if not setbacks else col("uphill") & moves
        if setbacks == _MAX_SETBACKS:
            moves = (
                col("node")
                == best.nodes.filter(col("gain") == best.top_gain)
                .agg(F.min("node"))
                .scalar()
            )
        moved = best.nodes.withColumn(
            "community", when(moves, col("best")).otherwise(col("community"))
        )
        trial = _assess(
            ties, moved.select("node", "strength", "community"), total_weight
        )
        if trial.modularity > best.modularity + _NOISE:
            stalled = trial.modularity - best.modularity < min_gain / 10
            release(best.nodes)
            best, setbacks = trial, 0
            if stalled:
                break
        else:
            release(trial.nodes)
            share, setbacks = share / 2, setbacks + 1
    release(ties)
    return best.nodes if best.modularity - start.modularity >= min_gain / 10 else None


def _assess(ties: DataFrame, nodes: DataFrame, total_weight: int) -> _Division:
    """Weigh each node's own community against those that it has ties to."""
    volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    placed = lookup(nodes, volumes, ["community"], "inner").withColumnRenamed(
        "community", "option"
    )
    offered = lookup(
        ties,
        placed.select(col("node").alias("target"), "option", "volume"),
        ["target"],
        "inner",
    )
    options = (
        offered.select(*placed.columns, "weight", lit(False).alias("stays"))
        .union(placed.select("*", lit(0), lit(True)))
        .groupBy(*placed.columns)
        .agg(F.sum("weight").alias("weight"), bool_or("stays").alias("stays"))
    )

    stays = col("stays")
    others = col("volume") - when(stays, col("strength")).otherwise(0)
    worth = (col("weight") - col("strength") / total_weight * others) / total_weight
    choice = F.max(struct(worth.alias("worth"), stays, "volume", "option"))
    current = F.max(when(stays, worth))
    is_heavier = struct(choice["volume"], choice["option"]) > struct("strength", "node")
    assessed, totals = materialize_and_measure(
        options.groupBy("node", "strength").agg(
            F.max(when(stays, col("option"))).alias("community"),
            current.alias("worth"),
            (2 * (choice["worth"] - current)).alias("gain"),
            choice["option"].alias("best"),
            is_heavier.alias("uphill"),
        ),
        modularity=F.sum("worth"),
        promised=F.sum("gain"),
        top_gain=F.max("gain"),
    )
    return _Division(assessed, **totals)


def _drawn(sweep: int, share: float) -> Column:
    return pmod(xxhash64(lit(sweep), "node"), lit(1 << 20)) < share * (1 << 20)


def _singletons(edges: DataFrame) -> DataFrame:
    nodes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    return nodes.withColumn("community", col("node"))


def _relabel(rows: DataFrame, column: str, division: DataFrame) -> DataFrame:
    mapping = division.select("node", "community").toDF(column, "_merged")
    return (
        lookup(rows, mapping, [column], "inner")
        .withColumn(column, col("_merged"))
        .select(*rows.columns)
    )
