"""Helpers for splitting file contents into JSON objects, including multiline and concatenated objects."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from tunemart.functions.arrays import let, prefix_scan

_STRING = r'"(?:[^"\\\r\n]++|\\.?)*+"?'
# Matches a single brace or the text between braces. Braces inside string literals are treated as text.
_TOKEN = rf'[{{}}]|(?:[^"{{}}]++|{_STRING})++'


def split_top_level_values(body: Column) -> Column:
    """Split text into its top-level objects and any non-whitespace fragments around them, preserving order."""

    def split_tokens(tokens: Column) -> Column:
        def get_end_offset(depth: Column, index: Column) -> Column:
            return when((depth <= 0) | (index == size(tokens) - 1), index + 1)

        def extract_values(end_offsets: Column) -> Column:
            def join_tokens(end: Column, index: Column) -> Column:
                start = coalesce(get(end_offsets, index - 1), lit(0))
                return array_join(F.slice(tokens, start + 1, end - start), "")

            return transform(end_offsets, join_tokens)

        depth_deltas = transform(
            tokens,
            lambda token: (token == "{").cast("int") - (token == "}").cast("int"),
        )
        return let(
            array_compact(
                transform(prefix_scan(depth_deltas, operator.add), get_end_offset)
            ),
            extract_values,
        )

    return F.filter(
        let(regexp_extract_all(body, lit(_TOKEN), 0), split_tokens),
        lambda value: value.rlike(r"\S"),
    )


def split_file_texts(body: Column) -> Column:
    """Split a small file into raw records: by object if it is multiline with balanced braces, otherwise by line.

    This supports multiline objects while preventing a truncated line from consuming the lines after it.
    """
    braces = regexp_replace(body, rf'{_STRING}|[^"{{}}]++', "")
    is_balanced = (braces != "") & (
        length(braces) == 2 * length(replace(braces, lit("}")))
    )
    return when(
        body.rlike(r"[\r\n]\s*+\S") & is_balanced, split_top_level_values(body)
    ).otherwise(split(body, r"\r\n?|\n"))
