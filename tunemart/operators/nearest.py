"""A nearest-value join that avoids comparing all pairs within a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    isnull,
    last,
    least,
    rint,
    struct,
    when,
)


def with_nearest(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    value_col: str,
    label_col: str,
    tolerance: float,
) -> DataFrame:
    """Add ``label_col`` from the candidate with equal keys and the nearest ``value_col`` within ``tolerance``.

    Ties go to the smallest label, and unmatched rows get null. Rows and candidates are bucketed by
    value and sorted together, so each row only checks the nearest candidate below and above it.
    """
    bucket = rint(col(value_col) / (2 * tolerance))
    bucketed_candidates = (
        candidates.groupBy(*keys, value_col)
        .agg(F.min(label_col).alias(label_col))
        .select(*keys, value_col, struct(value_col, label_col).alias("_offer"))
        .withColumn("_cell", explode(array(bucket - 1, bucket, bucket + 1)))
    )

    def find_nearest(sort_order: Column) -> Column:
        window = Window.partitionBy(*keys, "_cell").orderBy(sort_order)
        candidate = last("_offer", ignorenulls=True).over(window)
        distance = F.abs(candidate[value_col] - col(value_col))
        return when(
            distance <= tolerance,
            struct(distance.alias("distance"), candidate[label_col].alias(label_col)),
        )

    return (
        df.withColumn("_cell", bucket)
        .unionByName(bucketed_candidates, allowMissingColumns=True)
        .withColumn(
            label_col,
            least(find_nearest(asc(value_col)), find_nearest(desc(value_col)))[
                label_col
            ],
        )
        .filter(isnull("_offer"))
        .select(*df.columns, label_col)
    )
