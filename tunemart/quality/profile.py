"""Column profiling statistics for choosing quality checks, column widths and join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    octet_length,
    stack,
    when,
)
from pyspark.sql.types import StructField

from tunemart.functions.numbers import sum_if
from tunemart.schemas import BIGINT, DOUBLE, INT, TEXT
from tunemart.sources.json_records import MAX_TEXT_BYTES


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute one row of exact statistics per column in a single scan. An empty table yields no rows.

    ``top_value_rows`` is the count of the most frequent value, which indicates potential join skew.
    ``widest_bytes`` is null for numeric columns, and ``too_wide_rows`` counts rows that staging would reject.
    """
    unpivoted = stack(
        lit(len(df.columns)), *(expr for field in df.schema for expr in _cell(field))
    )
    unpivoted_columns = ("column_name", "text", "integer", "number")
    value_counts = (
        df.select(unpivoted.alias(*unpivoted_columns))
        .groupBy(*unpivoted_columns)
        .count()
    )
    is_not_null = isnotnull("text") | isnotnull("integer") | isnotnull("number")
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        sum_if(~is_not_null, "count").alias("null_rows"),
        count_if(is_not_null).alias("distinct_values"),
        F.max(when(is_not_null, col("count")).otherwise(0)).alias("top_value_rows"),
        F.max(octet_length("text")).alias("widest_bytes"),
        sum_if(octet_length("text") > MAX_TEXT_BYTES, "count").alias("too_wide_rows"),
    )


def _cell(field: StructField) -> list[Column]:
    """Return the field name and one value column per type, which avoids casting numbers to strings."""
    target_type = {INT: BIGINT, BIGINT: BIGINT, DOUBLE: DOUBLE}.get(
        field.dataType, TEXT
    )
    typed_values = (
        (col(field.name) if dtype == target_type else lit(None)).cast(dtype)
        for dtype in (TEXT, BIGINT, DOUBLE)
    )
    return [lit(field.name), *typed_values]
