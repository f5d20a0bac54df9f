"""Repair of rejected JSON objects, so that one invalid value does not discard the whole record."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length, struct, to_json, when
from pyspark.sql.types import StructField

from tunemart.schemas import DOUBLE, TEXT, columns
from tunemart.sources.feeds import Feed
from tunemart.sources.json_records import MAX_TEXT_BYTES, with_json_object


def repair_texts(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Rewrite the ``raw_text`` of each JSON object so that it passes staging validation.

    Quoted numbers are cast to numbers. Any other value that is invalid for its column is set to null,
    never imputed or truncated. Texts that are not JSON objects cannot be repaired and are dropped.
    """
    string_schema = columns(**dict.fromkeys(feed.keys.names, TEXT))
    objects_df = with_json_object(raw_df, col("raw_text"), string_schema).filter(
        isnotnull("object")
    )
    repaired_json = to_json(
        struct(*(_coerce_value(field).alias(field.name) for field in feed.keys))
    )
    return objects_df.withColumn("raw_text", repaired_json).select(*raw_df.columns)


def _coerce_value(field: StructField) -> Column:
    value = col("object")[field.name].try_cast(field.dataType)
    if field.dataType == TEXT:
        return when(octet_length(value) <= MAX_TEXT_BYTES, value)
    if field.dataType == DOUBLE:
        return when(F.abs(value) <= sys.float_info.max, value)
    return value
