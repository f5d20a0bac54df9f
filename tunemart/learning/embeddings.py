"""Song embeddings in which songs played in similar contexts have high cosine similarity.

Each song starts with a pseudo-random vector, which is iteratively updated with the weighted mean
of the songs played right before and after it (Chen et al., "Fast and Accurate Network Embeddings via
Very Sparse Random Projection", 2019). Every step is a shuffle and a sum, so unlike word2vec the method
needs no vocabulary or model in one machine's memory, and it covers songs that were played only once.

Vectors are far larger than edges, so the edges are partitioned once into blocks of bounded size. Each step
sends a vector once to each block that needs it, regardless of how many edges it has there.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sort_array,
    stack,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tunemart.analytics.sequences import get_consecutive_plays
from tunemart.operators.joins import size_aware_lookup_join
from tunemart.operators.records import TRACK_KEY, filter_plays
from tunemart.session import run_concurrently, ship_module_to_executors
from tunemart.storage.scratch import materialize, release, materialize_and_release

ship_module_to_executors(__name__)

LINKS_PER_BLOCK = 4_000_000

# Weight of a song's own vector in each step, relative to a total of 1 for its neighbours.
_SELF_WEIGHT = 0.25
# A song averaging more neighbours per block than this is a hub (``is_hit``), with a partial sum in each block.
_HIT_LINKS_PER_BLOCK = 32
_ROUTING_COLUMNS = ("track", "degree", "blocks")
_ADJACENCY_SCHEMA = "block int, track bigint, is_hit boolean, moves bigint, sources array<int>, counts array<bigint>"
_SUMS_SCHEMA = (
    "track bigint, degree bigint, blocks array<int>, is_hit boolean, sums array<double>"
)


def compute_song_embeddings(
    log: DataFrame, dimensions: int = 32, steps: int = 6
) -> DataFrame:
    """Compute a unit-length ``embedding`` per played ``artist`` and ``song``; dot products are cosine similarities."""
    # Songs are shuffled as a 64-bit hash. A collision would only make two songs share a vector.
    plays = filter_plays(log, *TRACK_KEY).withColumn("track", xxhash64(*TRACK_KEY))
    tracks, edges = run_concurrently(
        log.sparkSession,
        lambda: materialize(
            plays.select(*TRACK_KEY)
            .distinct()
            .withColumn("track", xxhash64(*TRACK_KEY))
        ),
        lambda: materialize(_build_edges(plays)),
    )
    min_blocks = math.ceil((2 * edges.count() + tracks.count()) / LINKS_PER_BLOCK)
    num_blocks = max(log.sparkSession.sparkContext.defaultParallelism, min_blocks)
    neighbours, routes = _partition_graph(edges, tracks, num_blocks)

    initial = (
        tracks.join(routes, "track")
        .dropDuplicates(["track"])
        .withColumn("sums", _initial_vector(dimensions))
    )
    materialized = vectors = _with_embedding(initial, dimensions)
    # Cache the adjacency lists partitioned by block, so they are shuffled once instead of in every step.
    adjacency = neighbours.repartitionById(num_blocks, "block").persist()
    try:
        adjacency.count()
        for _ in range(steps):
            messages = vectors.select(
                explode("blocks").alias("block"), "track", "degree", "embedding"
            )
            cogrouped = adjacency.groupBy("block").cogroup(
                messages.repartitionById(num_blocks, "block").groupBy("block")
            )
            summed = _with_embedding(
                cogrouped.applyInArrow(_sum_neighbour_vectors, _SUMS_SCHEMA), dimensions
            )
            materialized = materialize_and_release(
                materialized,
                summed.withColumn("sums", when(col("is_hit"), col("sums"))),
            )
            vectors = _merge_hub_partial_sums(materialized, dimensions)
    finally:
        adjacency.unpersist()
    return tracks.join(vectors.select("track", "embedding"), "track").select(
        *TRACK_KEY, "embedding"
    )


def find_similar_songs(
    vectors: DataFrame, artist: str, song: str, size: int = 10
) -> DataFrame:
    """Return the ``size`` nearest neighbours of the given song, ranked by cosine ``similarity``."""
    is_seed = (col("artist") == artist) & (col("song") == song)
    seed = vectors.filter(is_seed).first()
    if seed is None:
        raise KeyError(f"no vector for {song!r} by {artist!r}")
    products = zip_with("embedding", lit(seed.embedding), lambda x, y: x * y)
    similarity = aggregate(products, lit(0.0), lambda acc, x: acc + x).alias(
        "similarity"
    )
    return (
        vectors.filter(~is_seed)
        .select(*TRACK_KEY, similarity)
        .orderBy(desc("similarity"), *TRACK_KEY)
        .limit(size)
    )


def _build_edges(plays: DataFrame) -> DataFrame:
    """Build undirected edges weighted by how often two songs are played consecutively."""
    transitions = get_consecutive_plays(plays, "track").filter(
        col("next.track") != col("track")
    )
    endpoints = ("track", "next.track")
    return transitions.groupBy(
        least(*endpoints).alias("one"), greatest(*endpoints).alias("other")
    ).count()


def _partition_graph(
    links: DataFrame, tracks: DataFrame, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return adjacency lists per ``block`` and ``track``, and a routing table.

    The routing table holds each track's ``degree`` and the ``blocks`` that need its vector.
    A list's ``sources`` are indices into the block's vectors and include a self-loop with a count of 0.
    """
    directed_edges = links.select(
        stack(lit(2), "one", "other", "other", "one").alias("track", "neighbour"),
        "count",
    )
    high_degree = (
        directed_edges.groupBy("track")
        .count()
        .filter(col("count") > _HIT_LINKS_PER_BLOCK * num_blocks)
    )
    hubs = materialize(high_degree.select("track", lit(True).alias("is_hit")))
    flagged = size_aware_lookup_join(
        directed_edges.union(tracks.select("track", "track", lit(0))), hubs, ["track"]
    )
    partition_key = when(col("is_hit"), col("neighbour")).otherwise(col("track"))
    hub_blocks = when(
        col("is_hit") & (col("count") == 0), sequence(lit(0), lit(num_blocks - 1))
    )
    assigned = flagged.withColumn(
        "block",
        explode(
            hub_blocks.otherwise(array(pmod(partition_key, num_blocks).cast("int")))
        ),
    )
    adjacency = materialize(
        assigned.fillna({"is_hit": False})
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(_build_adjacency_block, _ADJACENCY_SCHEMA)
    )
    routes = materialize(
        adjacency.repartition("track")
        .groupBy("track")
        .agg(
            F.sum("moves").alias("degree"),
            sort_array(collect_list("block")).alias("blocks"),
        )
    )
    neighbours = materialize(
        adjacency.filter(F.size("sources") > 0).drop("moves").join(routes, "track")
    )
    release(links, hubs, adjacency)
    return neighbours, routes


def _build_adjacency_block(links: pa.Table) -> pa.Table:
    """Build an adjacency list for each song whose vector the block needs; empty for songs aggregated elsewhere."""
    links = links.sort_by([("track", "ascending"), ("neighbour", "ascending")])
    track_ids, sources = np.unique(links["neighbour"].to_numpy(), return_inverse=True)
    offsets = np.append(
        np.searchsorted(links["track"].to_numpy(), track_ids), len(links)
    ).astype(np.int32)
    counts = links["count"].to_numpy()
    return pa.table(
        {
            "block": links["block"][: len(track_ids)],
            "track": track_ids,
            "is_hit": links["is_hit"].to_numpy().take(offsets[:-1], mode="clip")
            & (np.diff(offsets) > 0),
            "moves": np.diff(np.append(0, counts.cumsum())[offsets]),
            "sources": pa.ListArray.from_arrays(offsets, sources.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def _sum_neighbour_vectors(lists: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compute the weighted sum of vectors for each adjacency list, down-weighting high-degree neighbours."""
    order = np.argsort(vectors["track"].to_numpy())
    components = (
        vectors["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .T
    )
    source_indices = lists["sources"].combine_chunks()
    sources = order[source_indices.flatten().to_numpy()]
    targets = source_indices.value_parent_indices().to_numpy()
    counts = lists["counts"].combine_chunks().flatten().to_numpy()
    weights = counts / np.sqrt(vectors["degree"].to_numpy().clip(1))[sources]
    self_weights = np.where(
        lists["degree"].to_numpy() > 0,
        _SELF_WEIGHT * np.bincount(targets, weights),
        1.0,
    )
    weights[counts == 0] = self_weights[targets[counts == 0]]
    sums = np.column_stack(
        [
            np.bincount(targets, weights * component.copy()[sources])
            for component in components
        ]
    )
    offsets = np.arange(len(lists) + 1, dtype=np.int32) * len(components)
    return lists.select([*_ROUTING_COLUMNS, "is_hit"]).append_column(
        "sums", pa.ListArray.from_arrays(offsets, sums.ravel())
    )


def _merge_hub_partial_sums(summed: DataFrame, dimensions: int) -> DataFrame:
    totals_sql = ", ".join(f"sum(sums[{dim}])" for dim in range(dimensions))
    hubs = (
        summed.filter("is_hit")
        .groupBy(*_ROUTING_COLUMNS)
        .agg(expr(f"array({totals_sql}) AS sums"))
    )
    non_hubs = summed.filter("NOT is_hit").select(*_ROUTING_COLUMNS, "embedding")
    return non_hubs.unionByName(_with_embedding(hubs, dimensions).drop("sums"))


def _initial_vector(dimensions: int) -> Column:
    """Build a vector from song and artist hash signs, weighted so even isolated songs lie near their artist."""
    return transform(
        sequence(lit(1), lit(dimensions)),
        lambda dim: signum(xxhash64(dim, *TRACK_KEY))
        + 2 * signum(xxhash64(dim, "artist")),
    )


def _with_embedding(df: DataFrame, dimensions: int) -> DataFrame:
    """L2-normalize ``sums`` into ``embedding``. Unrolled per dimension because higher-order functions lack codegen."""
    squared_norm_sql = " + ".join(
        f"sums[{dim}] * sums[{dim}]" for dim in range(dimensions)
    )
    components_sql = ", ".join(
        f"float(sums[{dim}] * scale)" for dim in range(dimensions)
    )
    scaled = df.withColumn(
        "scale", expr(f"1 / greatest(sqrt({squared_norm_sql}), 1e-12)")
    )
    return scaled.withColumn("embedding", expr(f"array({components_sql})")).drop(
        "scale"
    )
