"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from tunemart.functions.numbers import floor_to
from tunemart.operators.joins import lookup_join


def exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    cell_width: int,
) -> DataFrame:
    """Return each key's integer value at rank ``ceil(n * percentile / 100)``, with one column per percentile.

    A histogram with bins of width ``cell_width`` locates the bin containing each target rank. Only
    the distinct values in those bins, at most ``cell_width`` per bin, are then sorted.
    """
    binned = df.select(
        key_col, value_col, floor_to(value_col, cell_width).alias("cell")
    )
    histogram = (
        binned.groupBy(key_col, "cell")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(
                    Window.partitionBy(key_col).orderBy("cell")
                )
                - col("count"),
                "total": F.sum("count").over(Window.partitionBy(key_col)),
            }
        )
    )
    ranks = {
        name: call_function("div", col("total") * percentile + 99, lit(100))
        - col("before")
        for name, percentile in percentiles.items()
    }
    target_bins = histogram.select(
        key_col,
        "cell",
        *(
            when(rank.between(1, col("count")), rank).alias(name)
            for name, rank in ranks.items()
        )
    ).filter(coalesce(*percentiles).isNotNull())

    cumulative_count = F.sum("count").over(
        Window.partitionBy(key_col, "cell").orderBy(value_col)
    )
    return (
        lookup_join(binned, target_bins, [key_col, "cell"], "inner")
        .groupBy(key_col, "cell", value_col, *percentiles)
        .count()
        .withColumn("reached", cumulative_count)
        .groupBy(key_col)
        .agg(
            *(
                F.min(when(col("reached") >= col(name), col(value_col))).alias(name)
                for name in percentiles
            )
        )
    )
