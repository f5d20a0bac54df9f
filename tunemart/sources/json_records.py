"""Strict parsing of raw JSON text into typed records.

A text is valid if it is exactly one JSON object whose integer keys hold in-range integers and whose
number keys hold numbers (nulls are allowed). Keys are case-sensitive, missing keys are null, unknown
keys are ignored, and duplicate keys take the last value. Invalid texts get a rejection ``reason``:

``not_object``  truncated JSON, plain text, a bare value, or trailing content after the object;
``wrong_type``  an integer or number key holds another type, including a quoted number;
``too_long``    a text field exceeds the warehouse column width (see ``reject_long_texts``).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    greatest,
    inline,
    isnull,
    lit,
    ltrim,
    octet_length,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tunemart.functions.numbers import digits_as_id
from tunemart.schemas import BOOLEAN, DOUBLE, TEXT, columns
from tunemart.sources.feeds import Feed

MAX_TEXT_BYTES = 256

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop blank texts, then add the parsed fields and a rejection ``reason`` (null if valid)."""
    parsed_df = with_json_object(drop_blank_texts(raw_df), col("raw_text"), feed.keys)
    fields = []
    for key, field in zip(feed.keys, feed.record, strict=True):
        value = col("object")[key.name]
        fields.append(
            (value if key.dataType == field.dataType else digits_as_id(value)).alias(
                field.name
            )
        )
    reason = when(isnull("object"), "not_object").when(
        col("damaged") & _has_type_mismatch(feed), "wrong_type"
    )
    return parsed_df.select(*raw_df.columns, *fields, reason.alias("reason"))


def drop_blank_texts(raw_df: DataFrame) -> DataFrame:
    """Drop rows whose ``raw_text`` is null, empty, or only spaces and tabs."""
    return raw_df.filter(ltrim("raw_text", lit(" \t")) != "")


def reject_long_texts(df: DataFrame, feed: Feed) -> DataFrame:
    """Set ``reason`` to ``too_long`` on otherwise valid records with a text field over 256 UTF-8 bytes."""
    max_bytes = greatest(
        *(octet_length(field.name) for field in feed.record if field.dataType == TEXT)
    )
    return df.withColumn(
        "reason", coalesce("reason", when(max_bytes > MAX_TEXT_BYTES, "too_long"))
    )


def nullify_unless_rejected(df: DataFrame, *names: str) -> DataFrame:
    """Set the named columns, such as the large ``raw_text``, to null on rows with no ``reason``."""
    return df.withColumns(
        {name: when(col("reason").isNotNull(), col(name)) for name in names}
    )


def with_json_object(
    df: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add ``object`` (null unless the text is exactly one JSON object) and the corrupt-record flag ``damaged``.

    ``from_json`` ignores trailing content. To detect it, the text is parsed as the first element of an
    array, followed by a checksum that is only the second element if there is no trailing content.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"items":['), text, lit(',{"checksum":"'), checksum, lit('"}]}')
    )
    item_schema = (
        columns(*schema, checksum=TEXT) if isinstance(schema, StructType) else schema
    )
    envelope = from_json(
        wrapped, columns(items=ArrayType(item_schema), damage=TEXT), _STRICT_JSON
    )
    # Use a generator to parse the text once; in a projection, each pushed-down filter would parse it again.
    return df.select("*", inline(array(envelope))).select(
        *df.columns,
        when(get("items", 1)["checksum"] == checksum, get("items", 0)).alias("object"),
        col("damage").isNotNull().alias("damaged"),
    )


def holds(value: Column, data_type: DataType) -> Column:
    """Check whether a variant is null or its JSON type matches the given double, boolean or integer type."""
    actual_type = coalesce(schema_of_variant(value), lit("VOID"))
    if data_type == DOUBLE:
        return actual_type.rlike(r"\A(VOID|BIGINT|DECIMAL|DOUBLE)")
    expected_type = "BOOLEAN" if data_type == BOOLEAN else "BIGINT"
    return actual_type == when(value.try_cast(data_type).isNull(), "VOID").otherwise(
        expected_type
    )


def _has_type_mismatch(feed: Feed) -> Column:
    """Recheck the few corrupt records with a slower parse, since a duplicate key can override an invalid value.

    Numeric fields are parsed as variants, which preserve the original JSON type.
    """
    numeric_keys = [key for key in feed.keys if key.dataType != TEXT]
    schema = columns(**{key.name: VariantType() for key in numeric_keys}, damage=TEXT)

    def has_invalid_value(record: Column) -> Column:
        mismatches = (~holds(record[key.name], key.dataType) for key in numeric_keys)
        return reduce(or_, mismatches, record["damage"].isNotNull())

    return exists(array(from_json("raw_text", schema, _STRICT_JSON)), has_invalid_value)
