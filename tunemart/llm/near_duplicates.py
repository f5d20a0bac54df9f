"""Group near-duplicate documents using similarity sketches, LSH banding and exact verification.

1. Sketch every document and deduplicate identical shingle sets to one representative.
2. Bucket representatives that match in a band. Overlapping buckets form candidate clusters.
3. Compare each cluster's documents on their full shingle sets, in tiles of bounded size. A cluster too
   large for one tile is first compared with a tile-sized sample of its members, which connects large groups
   of near duplicates in linear time. Members left unresolved (``loose``) are then compared with every
   document that shares a bucket with them. If they overfill a bucket, as templated pages do, prefix
   filtering on their rarest shingles selects the candidates instead.
4. Emit spanning trees from each tile instead of all pairs. Their connected components are the groups.

Bucket sizes are never capped, so two similar documents that share a bucket always end up in the same group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tunemart.llm.arrays import GOLDEN_RATIO_64, mix64
from tunemart.llm.expressions import null_to_empty
from tunemart.llm.shingle_sets import (
    label_components,
    hash_shingle_sets,
    build_adjacency_matrix,
    similarity_sketch,
)
from tunemart.operators.components import find_component_roots
from tunemart.operators.joins import lookup_join, size_aware_lookup_join
from tunemart.storage.scratch import materialize, release

_MAX_BANDS = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket; more similar pairs are
    missed far less often. A tile holds about ``tile_documents`` documents or ``tile_bytes`` of text. A bucket is
    skewed when its unresolved members fill more than ``crowded_tiles`` tiles. These three settings only control
    how the work is partitioned and never drop a match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    tile_documents: int = 1024
    tile_bytes: int = 4 << 20
    crowded_tiles: int = 4

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.threshold < 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold and miss rate must lie between 0 and 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, avoiding rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator()

    def banding(self) -> tuple[int, int]:
        """Return the band count and width, choosing the largest width that meets the miss rate with a few dozen bands."""

        def required_bands(width: int) -> int:
            return math.ceil(
                math.log(self.miss_rate) / math.log1p(-(self.threshold**width))
            )

        width = max(
            (width for width in range(1, 17) if required_bands(width) <= _MAX_BANDS),
            default=1,
        )
        return required_bands(width), width


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Text that is null or has no words never matches. Rows with a null id never match either, and get a null
    ``component_id``. Rows with the same id belong to the same group. Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    eligible = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    digest_groups = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("rows")
    )
    with_roots = size_aware_lookup_join(
        eligible, materialize(digest_groups.filter(col("rows") > 1)), ["digest"]
    )
    edges = with_roots.filter(col("doc_id") != col("root")).select("doc_id", "root")

    buckets = _find_shared_buckets(
        with_roots.filter(coalesce("root", "doc_id") == col("doc_id"))
    )
    if not buckets.isEmpty():
        edges = edges.union(_find_verified_edges(texts, buckets, similarity))
    grouped = lookup_join(
        sketches.select("doc_id", "n_shingles"),
        find_component_roots(edges).toDF("doc_id", "root"),
        ["doc_id"],
    )
    component_id = coalesce("root", "doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each group, breaking ties by smallest text. All columns are preserved."""
    groups = group_near_duplicates(documents, similarity).filter(isnotnull("doc_id"))
    duplicates = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    keyed = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = size_aware_lookup_join(
        keyed, duplicates.select("doc_id"), ["doc_id"], "anti"
    )
    tied_ids = duplicates.filter("kept").select("doc_id")
    if not tied_ids.isEmpty():
        tied_rows = size_aware_lookup_join(keyed, tied_ids, ["doc_id"], "semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("doc_id").agg(
                min_by("row", struct("row.text", to_json("row")))
            )
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_bands, width = similarity.banding()
    salts = np.arange(n_bands * width, dtype=np.uint64) * GOLDEN_RATIO_64

    def sketch_document(
        shingles: np.ndarray,
    ) -> tuple[int, bytes | None, np.ndarray | None]:
        if not len(shingles):
            return 0, None, None
        buckets = (
            mix64(similarity_sketch(shingles, n_bands * width) + salts)
            .reshape(n_bands, width)
            .sum(axis=1)
        )
        return (
            len(shingles),
            shingles.sum().tobytes() + mix64(shingles).sum().tobytes(),
            buckets.view(np.int64),
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes, digests, buckets = zip(
                *map(
                    sketch_document,
                    hash_shingle_sets(batch["text"], similarity.shingle_words),
                )
            )
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(digests, pa.binary()),
                pa.array(buckets, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "digest", "buckets"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``first`` (the bucket's smallest id) for buckets with multiple documents."""
    postings = representatives.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("members")
    )
    shared_buckets = materialize(
        bucket_stats.filter(col("members") > 1).drop("members")
    )
    return materialize(
        size_aware_lookup_join(postings, shared_buckets, ["bucket"], "inner")
    )


def _find_verified_edges(
    texts: DataFrame, buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges connecting all similar documents that share a bucket."""
    roots = find_component_roots(buckets.select("doc_id", "first"))
    clusters = roots.union(
        roots.select("root", col("root").alias("own")).distinct()
    ).toDF("doc_id", "cluster")
    tile_fraction = greatest(
        octet_length("text") / similarity.tile_bytes, lit(1 / similarity.tile_documents)
    )
    members = materialize(
        size_aware_lookup_join(texts, clusters, ["doc_id"], "inner").withColumn(
            "room", tile_fraction.cast("decimal(20, 10)")
        )
    )

    with_hosts = _with_salt_count(members, "cluster").withColumns(
        {"group": col("cluster"), "host": _salt("host") == 0}
    )
    spanning_trees = materialize(_meet_hosts(with_hosts, similarity))
    edges = spanning_trees.select("doc_id", "root")
    unresolved_ids = spanning_trees.filter("loose").select("doc_id")
    if not unresolved_ids.isEmpty():
        unresolved_members = materialize(
            lookup_join(members.drop("text"), unresolved_ids, ["doc_id"], "semi")
        )
        candidate_groups = materialize(
            _build_candidate_groups(unresolved_members, members, buckets, similarity)
        )
        candidates = lookup_join(candidate_groups, members, ["doc_id"], "inner")
        edges = edges.union(
            materialize(
                _meet_hosts(_with_salt_count(candidates, "group"), similarity).drop(
                    "loose"
                )
            )
        )
    release(members)
    return edges


def _with_salt_count(rows: DataFrame, key: str) -> DataFrame:
    """Add ``tiles``, the number of tiles needed to hold each key's rows."""
    tile_counts = materialize(
        rows.groupBy(key)
        .agg(ceil(F.sum("room")).cast("int").alias("tiles"))
        .filter("tiles > 1")
    )
    return size_aware_lookup_join(rows, tile_counts, [key]).fillna({"tiles": 1})


def _salt(namespace: str) -> Column:
    return pmod(xxhash64("doc_id", lit(namespace)), col("tiles")).cast("int")


def _build_candidate_groups(
    loose: DataFrame,
    members: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Group each unresolved document with all of its candidate matches in the same cluster."""
    bucket_sizes = (
        lookup_join(buckets, loose, ["doc_id"], "inner")
        .groupBy("cluster", "bucket")
        .agg(F.sum("room").alias("tiles"))
    )
    skewed_clusters = materialize(
        bucket_sizes.filter(col("tiles") > similarity.crowded_tiles)
        .select("cluster")
        .distinct()
    )
    if skewed_clusters.isEmpty():
        return _group_by_shared_bucket(loose, buckets, buckets)

    prefixes = materialize(
        _select_prefix_shingles(
            size_aware_lookup_join(members, skewed_clusters, ["cluster"], "semi"),
            similarity,
        )
    )
    probe_buckets = prefixes.select(
        "doc_id", xxhash64("shingle", ~col("short")).alias("bucket")
    )
    index_buckets = prefixes.select(
        "doc_id", xxhash64("shingle", "short").alias("bucket")
    )
    prefix_groups = _group_by_shared_bucket(
        lookup_join(loose, skewed_clusters, ["cluster"], "semi"),
        probe_buckets,
        index_buckets,
    )
    return prefix_groups.union(
        _group_by_shared_bucket(
            lookup_join(loose, skewed_clusters, ["cluster"], "anti"), buckets, buckets
        )
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and each ``shingle`` in its long and ``short`` prefixes, omitting shingles unique to one text.

    Sets that match at threshold t share at least t of the larger set and 2t / (1 + t) of the smaller. Ranked by
    descending frequency, their rarest common shingle falls at least that far into each, so it is in the long
    prefix of one and the short prefix of the other (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Boilerplate too small to make its pages match never reaches their short prefixes.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = list(
                hash_shingle_sets(batch["text"], similarity.shingle_words)
            )
            digests = np.array([hashes.sum() for hashes in shingle_sets]).view(np.int64)
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                [batch["doc_id"], digests, shingles],
                names=["doc_id", "digest", "shingles"],
            )

    shingle_sets = texts.select("doc_id", "text").mapInArrow(
        extract_shingles, "doc_id bigint, digest bigint, shingles array<bigint>"
    )
    postings = shingle_sets.select(
        "doc_id",
        "digest",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    by_frequency = Window.partitionBy("doc_id", "digest").orderBy(
        desc("count"), "shingle"
    )

    numerator, denominator = similarity.exact_threshold.as_integer_ratio()
    rank = col("place").cast("long")
    size = col("size").cast("long")
    short_flags = when(
        rank * (numerator + denominator) >= size * 2 * numerator, lit([False, True])
    ).otherwise(lit([False]))
    return (
        size_aware_lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .withColumn("place", dense_rank().over(by_frequency))
        .filter(rank * denominator >= size * numerator)
        .select("doc_id", "shingle", explode(short_flags).alias("short"))
    )


def _group_by_shared_bucket(
    loose: DataFrame, probe_buckets: DataFrame, index_buckets: DataFrame
) -> DataFrame:
    """Build a ``group`` per tile of unresolved documents (flagged ``host``), adding those indexed in the buckets they probe."""
    hosts = _with_salt_count(loose, "cluster").select(
        "doc_id", xxhash64("cluster", _salt("loose")).alias("group")
    )
    group_buckets = (
        lookup_join(probe_buckets, hosts, ["doc_id"], "inner")
        .select("group", "bucket")
        .distinct()
    )
    candidates = lookup_join(index_buckets, group_buckets, ["bucket"], "inner").select(
        "doc_id", "group", lit(False).alias("host")
    )
    group_members = candidates.unionByName(hosts.withColumn("host", lit(True)))
    return group_members.groupBy("doc_id", "group").agg(F.max("host").alias("host"))


def _meet_hosts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare documents within tiles, replicating a group's ``host`` rows to all its tiles and salting the rest.

    A non-host row is flagged ``loose`` unless it is connected to the largest component among the hosts. That
    component is the same in every tile, so rows connected to it never need to be compared with each other.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = tile["doc_id"].to_numpy()
        is_host = tile["host"].to_numpy()
        adjacency = build_adjacency_matrix(
            tile["text"].combine_chunks(),
            similarity.shingle_words,
            similarity.exact_threshold,
        )
        root_indices = label_components(adjacency)
        is_unresolved = ~is_host
        if is_host.any() and is_unresolved.any():
            host_components = label_components(adjacency[np.ix_(is_host, is_host)])
            is_unresolved &= (
                root_indices
                != root_indices[is_host][np.bincount(host_components).argmax()]
            )
        edges = pa.table(
            {"doc_id": ids, "root": ids[root_indices], "loose": is_unresolved}
        )
        return edges.filter(
            pc.or_(edges["loose"], pc.not_equal(edges["doc_id"], edges["root"]))
        )

    tile_ids = when(col("host"), sequence(lit(0), col("tiles") - 1)).otherwise(
        array(_salt("guest"))
    )
    salted = rows.select(
        "group", explode(tile_ids).alias("tile"), "doc_id", "host", "text"
    )
    return salted.groupBy("group", "tile").applyInArrow(
        compare_tile, "doc_id bigint, root bigint, loose boolean"
    )
