"""Helpers for writing Parquet with correct types and well-sized files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql("VALUES (0)").selectExpr(*null_exprs).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Embed a few rows in the query plan as literals, avoiding the Python workers used by ``createDataFrame``."""
    if not rows:
        return empty_frame(spark, schema)
    structs = (struct(*map(lit, row)).cast(schema) for row in rows)
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match the schema, as ``INSERT INTO ... SELECT`` does."""
    if len(df.columns) != len(schema):
        raise ValueError(f"cannot fit the columns {df.columns} into {schema.names}")
    field_pairs = zip(df.schema, schema, strict=True)
    fields_to_cast = [
        target for source, target in field_pairs if source.dataType != target.dataType
    ]
    return df.toDF(*schema.names).withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in fields_to_cast}
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Shuffle rows into tasks of about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.

    A small output partition becomes one file, and a large one is split over as many tasks as it
    needs, which ``repartition`` on the same columns would not do.
    """
    return df.hint("rebalance", *partition_by)
