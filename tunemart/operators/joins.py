"""Skew-tolerant joins and labelled unions for DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tunemart.session import get_parallelism

BROADCAST_BYTES = 32 << 20

# No key outside the 100 most frequent can account for more than 1% of the rows.
_SALTED_KEYS = 100
_SAMPLED_SHARE = 0.01
_SALTS_PER_TASK = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with arbitrarily skewed keys to a lookup table. Null keys never match.

    There is no broadcast hint: Spark broadcasts the table only if its size is under the session's
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed
    partitions to the advisory partition size.

    AQE can only split a join that reads both sides directly from a shuffle. Lookup tables are typically
    already grouped by the join keys and are not shuffled again, which silently leaves the hot key in
    one task. Adding a hash of the keys to the join forces a shuffle on each side and keeps downstream
    steps from depending on the join's partitioning. The hash also sorts faster than strings.
    """
    key_hash = _key_hash(df, on)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast the lookup table if it ``fits_broadcast``, to avoid shuffling wide rows. Otherwise use ``lookup_join``."""
    return (
        df.join(broadcast(lookup_df), list(on), how)
        if fits_broadcast(lookup_df)
        else lookup_join(df, lookup_df, on, how)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the session allows broadcasts and the DataFrame takes at most ``BROADCAST_BYTES`` in memory.

    Size is computed from the rows, not estimated from compressed files. This needs a full scan, so materialize ``df`` first.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    total_bytes = df.agg(
        F.sum(_estimate_size_bytes(struct(*df.columns), df.schema))
    ).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join``, salting hot keys before the shuffle to spread them across all tasks.

    A lookup table that ``fits_broadcast`` is broadcast instead. Otherwise hot keys are detected by
    sampling, their rows are salted by ``salt_by`` and the input partition ID (which also spreads exact
    duplicates), and their lookup rows are replicated for every salt. Sampling only affects partitioning,
    never the result. It costs an extra pass over the keys, so pass ``df`` directly from a scan,
    or provide its source scan as ``sample_source``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    is_hot_key = has_hot_key(df if sample_source is None else sample_source, on)
    num_salts = when(
        is_hot_key, _SALTS_PER_TASK * get_parallelism(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(salt_by, spark_partition_id()), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def has_hot_key(df: DataFrame, on: Sequence[str], min_rows: int = 0) -> Column:
    """Return a predicate matching the most frequent keys with at least ``min_rows`` rows, as estimated from a sample."""
    key_hash = _key_hash(df, on)
    sample_counts = (
        df.select(key_hash.alias("hash"))
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = sample_counts.filter(col("count") >= min_rows * _SAMPLED_SHARE).orderBy(
        desc("count")
    )
    return key_hash.isin([row.hash for row in hot_keys.head(_SALTED_KEYS)])


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each row's source name as ``label_col``. Missing columns are null."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys consistently on both sides, even if the fields of a struct key differ in nullability."""
    schema = df.schema.toNullable()
    return F.hash(*(col(name).cast(schema[name].dataType) for name in on))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on size: an 8-byte slot per value, plus a header or padding for variable-length types."""
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            2 * slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + 1 + _estimate_size_bytes(x, data_type.elementType),
        )
        return 2 * slot_bytes + coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, (StringType, BinaryType)):
        return 2 * slot_bytes + coalesce(octet_length(value), lit(0))
    return slot_bytes
