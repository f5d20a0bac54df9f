"""Column expressions shared by the text operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    translate,
    xxhash64,
    zip_with,
)

from tunemart.functions.arrays import let, prefix_scan
from tunemart.functions.numbers import ColumnOrName


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64(null_to_empty("text")).alias("version"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (``start``, ``end``) spans into a sorted array of disjoint spans."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span["start"] > get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            first_spans,
            ends,
            lambda span, end: struct(span["start"].alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
