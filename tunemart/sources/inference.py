"""Profiling of the keys and types observed in a raw feed, for detecting schema drift."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    first,
    inline,
    isnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    substr,
    try_parse_json,
    when,
)
from pyspark.sql.types import MapType

from tunemart.functions.keys import fingerprint
from tunemart.functions.numbers import sum_if
from tunemart.schemas import TEXT
from tunemart.sources.json_records import with_json_object

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# One bit per JSON value type, so that the types observed for a key can be combined with a bitwise OR.
_TYPE_BITS = {
    "bigint": 1,
    "double": 2,
    "boolean": 4,
    "struct": 8,
    "array": 16,
    "string": 32,
}


def profile_json_keys(raw_df: DataFrame) -> DataFrame:
    """Return one row per top-level key across all records that are JSON objects, without sampling.

    Each row reports the key's object count, null count, first arrival time and the narrowest type
    that fits all its values. Keys with incompatible types or only null values are inferred as string.
    """
    type_mask = bit_or("kind")
    inferred_type = when(
        type_mask == _TYPE_BITS["bigint"] | _TYPE_BITS["double"], "double"
    )
    for type_name, bit in _TYPE_BITS.items():
        inferred_type = inferred_type.when(type_mask == bit, type_name)
    return (
        _extract_keys_and_types(_deduplicate_by_shape(raw_df))
        .groupBy("json_key")
        .agg(
            F.sum("texts").alias("objects"),
            sum_if(isnull("kind"), "texts").alias("null_values"),
            F.min("arrived_at").alias("first_arrived_at"),
            inferred_type.otherwise("string").alias("inferred_type"),
        )
    )


def _deduplicate_by_shape(raw_df: DataFrame) -> DataFrame:
    """Keep one example record per JSON shape (keys and value types), so that fewer records need to be exploded.

    Records that cannot be parsed as a variant, such as those with duplicate keys, are grouped by raw text.
    The parser only reaches the random sentinel key if the record does not close the wrapper object early.
    """
    wrapped_json = concat(lit('{"text":'), "raw_text", lit(f',"end_{uuid4().hex}":0}}'))
    return (
        raw_df.withColumn(
            "shape",
            coalesce(schema_of_variant(try_parse_json(wrapped_json)), "raw_text"),
        )
        .groupBy(*fingerprint(["shape"]))
        .agg(
            first("raw_text").alias("example"),
            count("*").alias("texts"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )


def _extract_keys_and_types(shapes: DataFrame) -> DataFrame:
    # Prefix every JSON string with 's', since "12" and 12 would be indistinguishable once parsed as strings.
    prefixed_json = regexp_replace("example", _JSON_STRING, '"s$1"')
    objects = with_json_object(
        shapes.withColumn("json", prefixed_json), col("json"), MapType(TEXT, TEXT)
    )

    keys = map_keys("object")
    entries = map_entries("object")
    last_entry_per_key = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    unique_entries = when(
        size(array_distinct(keys)) < size(keys), last_entry_per_key
    ).otherwise(entries)
    return objects.select("texts", "arrived_at", inline(unique_entries)).select(
        "texts",
        "arrived_at",
        substr("key", lit(2)).alias("json_key"),
        _type_bit(col("value")).alias("kind"),
    )


def _type_bit(value: Column) -> Column:
    return (
        when(value.startswith("s"), _TYPE_BITS["string"])
        .when(value.startswith("{"), _TYPE_BITS["struct"])
        .when(value.startswith("["), _TYPE_BITS["array"])
        .when(value.isin("true", "false"), _TYPE_BITS["boolean"])
        .when(
            ~value.contains(".") & value.try_cast("bigint").isNotNull(),
            _TYPE_BITS["bigint"],
        )
        .when(value.isNotNull(), _TYPE_BITS["double"])
    )
