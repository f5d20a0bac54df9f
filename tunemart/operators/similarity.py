"""Find pairs of similar sets using MinHash LSH banding followed by exact Jaccard verification."""

import math
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tunemart.operators.cooccurrence import generate_tiled_pairs
from tunemart.operators.joins import lookup_join
from tunemart.session import get_parallelism
from tunemart.storage.scratch import materialize

# Assumed Jaccard similarity of two unrelated sets, used to size the bands.
_BACKGROUND_SIMILARITY = 0.05
_ITEMS_PER_SLICE = 10_000

# Number of MinHash values per set. The signature is computed once and every band samples from it.
SIGNATURE_SIZE = 128
_MINHASHES_PER_ROW = 16


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int = 1, miss_rate: float = 0.01
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with their ``shared`` item count and ``jaccard`` similarity.

    ``members`` contains (``owner``, ``item``) rows. All returned pairs and metrics are exact. The false
    negative rate is ``miss_rate`` for pairs exactly at ``min_jaccard``, and far lower for more similar pairs.
    """
    members = materialize(members.distinct())
    sizes = materialize(
        members.groupBy("owner")
        .agg(count("*").alias("items"))
        .filter(col("items") >= min_size)
    )
    band_size, num_bands = choose_lsh_bands(sizes.count(), min_jaccard, miss_rate)
    candidates = _find_candidate_pairs(
        lookup_join(members, sizes, ["owner"], "inner"),
        band_size,
        num_bands,
        min_jaccard,
    )

    items_a = lookup_join(
        candidates, members.withColumnRenamed("owner", "owner_a"), ["owner_a"], "inner"
    )
    intersection = lookup_join(
        items_a,
        members.withColumnRenamed("owner", "owner_b"),
        ["owner_b", "item"],
        "left_semi",
    )
    jaccard = col("shared") / (col("items_together") - col("shared"))
    return (
        intersection.groupBy("owner_a", "owner_b", "items_together")
        .agg(count("*").alias("shared"))
        .select("owner_a", "owner_b", "shared", jaccard.alias("jaccard"))
        .filter(col("jaccard") >= min_jaccard)
    )


def choose_lsh_bands(
    num_sets: int, min_jaccard: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    Band size grows logarithmically with the number of sets, so a set collides with at most about one
    unrelated set per band. With a fixed band size, the number of candidate pairs would grow quadratically.
    """
    band_size = max(
        2, math.ceil(math.log(max(num_sets, 1), 1 / _BACKGROUND_SIMILARITY))
    )

    def estimate_miss_rate(num_bands: int) -> float:
        size = SIGNATURE_SIZE
        probs = (
            math.comb(size, n) * min_jaccard**n * (1 - min_jaccard) ** (size - n)
            for n in range(size + 1)
        )
        return sum(
            prob * (1 - (num_matches / size) ** band_size) ** num_bands
            for num_matches, prob in enumerate(probs)
        )

    return band_size, bisect_left(
        range(1 << 30),
        True,
        key=lambda num_bands: estimate_miss_rate(num_bands) <= miss_rate,
    )


def _compute_minhash_signatures(members: DataFrame) -> DataFrame:
    # Co-locate each set's items so its MinHashes are aggregated before the next shuffle. Very large sets are salted.
    hashed = members.select("owner", "items", xxhash64("item").alias("hash"))
    num_slices = ceil(col("items") / _ITEMS_PER_SLICE)
    partitioned = hashed.repartition(
        get_parallelism(members.sparkSession), "owner", pmod("hash", num_slices)
    )
    minhashes = (
        F.min(xxhash64(col("first") + offset, "hash"))
        for offset in range(_MINHASHES_PER_ROW)
    )
    return (
        partitioned.withColumn(
            "first", explode(lit(list(range(0, SIGNATURE_SIZE, _MINHASHES_PER_ROW))))
        )
        .groupBy("owner", "items", "first")
        .agg(array(*minhashes).alias("minima"))
        .groupBy("owner", "items")
        .agg(
            flatten(
                sort_array(collect_list(struct("first", "minima")))["minima"]
            ).alias("signature")
        )
    )


def _find_candidate_pairs(
    members: DataFrame, band_size: int, num_bands: int, min_jaccard: float
) -> DataFrame:
    band_hashes = (
        col("signature")[pmod(F.hash("band", lit(i)), SIGNATURE_SIZE)]
        for i in range(band_size)
    )
    buckets = materialize(
        _compute_minhash_signatures(members)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select(
            xxhash64("band", *band_hashes).alias("basket"),
            struct("owner", "items").alias("item"),
        )
    )
    shared_buckets = (
        buckets.groupBy("basket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    size_a = col("item_a.items")
    size_b = col("item_b.items")
    return (
        generate_tiled_pairs(lookup_join(buckets, shared_buckets, ["basket"], "inner"))
        .filter(least(size_a, size_b) / greatest(size_a, size_b) >= min_jaccard)
        .select(
            col("item_a.owner").alias("owner_a"),
            col("item_b.owner").alias("owner_b"),
            (size_a + size_b).alias("items_together"),
        )
        .distinct()
    )
