"""Exact item co-occurrence counts for baskets of any size.

``basket_items`` is a DataFrame of distinct (``basket``, ``item``) rows. It is read several times, so
materialize it first. Three optimizations keep the work from growing quadratically with basket size:

* Items below the minimum support are pruned first.
* Large baskets verify candidate pairs instead of generating them. Two items that share ``n`` baskets
  co-occur in one that is not among the ``n - 1`` largest of either. Each item therefore skips that many
  of its large baskets, which are only probed for candidates found elsewhere. The counts stay exact.
* The remaining pair generation is split into independent tiles of bounded size.

Pairs far outnumber items, so items are encoded as integers and only the frequent itemsets are decoded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tunemart.operators.joins import lookup_join
from tunemart.operators.ordered import top_n_per_group, with_global_row_number
from tunemart.storage.scratch import materialize, materialize_and_release

TILE_SIZE = 128

_PAIR_COLUMNS = ("item_a", "item_b")
_MEMBER_COLUMNS = ("basket", "item")


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets``, with their count as ``baskets``."""
    encoded, item_ids = _encode_frequent_items(basket_items, min_baskets)
    return _decode_items(
        _count_frequent_pairs(
            _find_cooccurrences(encoded, min_baskets, tile_size), min_baskets
        ),
        item_ids,
    )


def find_frequent_pairs_and_triples(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the frequent pairs and triples. Pairs have a null ``item_c``.

    A triple (a, b, c) is a co-occurrence of the frequent pairs (a, b) and (a, c), so triples are
    mined as pairs of pairs, and only from pairs that are frequent themselves.
    """
    encoded, item_ids = _encode_frequent_items(basket_items, min_baskets)
    cooccurrences = materialize(_find_cooccurrences(encoded, min_baskets, tile_size))
    pairs = materialize(_count_frequent_pairs(cooccurrences, min_baskets))
    pairs_as_items = lookup_join(
        cooccurrences, pairs, _PAIR_COLUMNS, "left_semi"
    ).select(
        struct("basket", "item_a").alias("basket"), struct(*_PAIR_COLUMNS).alias("item")
    )
    triples = find_frequent_pairs(
        materialize_and_release(cooccurrences, pairs_as_items), min_baskets, tile_size
    ).select("item_a.*", col("item_b.item_b").alias("item_c"), "baskets")
    return _decode_items(triples.unionByName(pairs, allowMissingColumns=True), item_ids)


def generate_tiled_pairs(df: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Generate (``basket``, ``item_a`` < ``item_b``) rows from basket items with their basket's ``size`` (null if small).

    Each basket is hashed into tiles of about ``tile_size`` items. Each pair of tiles is a separate
    join key, so no task has to hold an entire large basket.
    """
    num_tiles = coalesce(ceil(col("size") / tile_size), lit(1))
    tile = pmod(xxhash64("item"), num_tiles)
    left = df.select(
        *_MEMBER_COLUMNS, tile, explode(sequence(tile, num_tiles - 1))
    ).toDF("basket", "one", "low", "high")
    right = df.select(*_MEMBER_COLUMNS, explode(sequence(lit(0), tile)), tile).toDF(
        "basket", "other", "low", "high"
    )
    joined = lookup_join(left, right.hint("merge"), ["basket", "low", "high"], "inner")
    unique_pairs = joined.filter(
        (col("low") < col("high")) | (col("one") < col("other"))
    )
    return unique_pairs.select(
        "basket", least("one", "other"), greatest("one", "other")
    ).toDF("basket", *_PAIR_COLUMNS)


def _count_frequent_pairs(cooccurrences: DataFrame, min_baskets: int) -> DataFrame:
    return (
        cooccurrences.groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _encode_frequent_items(
    df: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Drop infrequent items and encode the rest as order-preserving integers.

    Return the encoded rows and the mapping from ``number`` to ``item``.
    """
    frequent_items = (
        df.groupBy("item").count().filter(col("count") >= min_baskets).select("item")
    )
    item_ids = materialize(with_global_row_number(frequent_items, ["item"], "number"))
    return (
        materialize(
            lookup_join(df, item_ids, ["item"], "inner").select(
                "basket", col("number").alias("item")
            )
        ),
        item_ids,
    )


def _decode_items(itemsets: DataFrame, item_ids: DataFrame) -> DataFrame:
    for column in itemsets.drop("baskets").columns:
        joined = lookup_join(
            itemsets.withColumnRenamed(column, "number"),
            item_ids.withColumnRenamed("item", column),
            ["number"],
        )
        itemsets = joined.select(itemsets.columns)
    return itemsets


def _find_cooccurrences(
    basket_items: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return one row per basket and item pair. The result is complete for every pair that can be frequent."""
    large_baskets = materialize(_find_large_baskets(basket_items, tile_size))
    null_size = lit(None).cast("bigint")
    if large_baskets.isEmpty():
        return generate_tiled_pairs(
            basket_items.withColumn("size", null_size), tile_size
        )

    large_rows = materialize(
        lookup_join(basket_items, large_baskets, ["basket"], "inner")
    )
    largest_first = [desc("size"), "basket"]
    skipped = materialize(
        top_n_per_group(
            large_rows, ["item"], largest_first, min_baskets - 1, "place"
        ).select(*_MEMBER_COLUMNS)
    )
    retained = large_rows.join(skipped, list(_MEMBER_COLUMNS), "left_anti").drop("size")
    small_rows = lookup_join(
        basket_items, large_baskets, ["basket"], "left_anti"
    ).withColumn("size", null_size)
    pair_input = materialize(
        small_rows.unionByName(
            lookup_join(retained, _find_large_baskets(retained, tile_size), ["basket"])
        )
    )
    generated_pairs = generate_tiled_pairs(pair_input, tile_size)

    # A probe can only match if both items appear in large baskets.
    probe_input = lookup_join(
        pair_input, large_rows.select("item").distinct(), ["item"], "left_semi"
    )
    candidates = materialize(
        generate_tiled_pairs(probe_input, tile_size).select(*_PAIR_COLUMNS).distinct()
    )
    matches_a = _probe_skipped_baskets(
        candidates, skipped, large_rows, "item_a", "item_b"
    )
    # The first probe covers baskets that both items skipped, so exclude them here to avoid double counting.
    matches_b = _probe_skipped_baskets(
        candidates, skipped, retained, "item_b", "item_a"
    )
    return generated_pairs.unionByName(matches_a).unionByName(matches_b)


def _find_large_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_size)
    )


def _probe_skipped_baskets(
    pairs: DataFrame,
    skipped: DataFrame,
    members: DataFrame,
    item_col: str,
    other_col: str,
) -> DataFrame:
    """For each candidate pair, find the baskets that one item skipped and that contain the other item in ``members``."""
    probes = lookup_join(
        pairs, skipped.withColumnRenamed("item", item_col), [item_col], "inner"
    )
    return lookup_join(
        probes,
        members.withColumnRenamed("item", other_col),
        ["basket", other_col],
        "left_semi",
    )
