"""Tests that the small-partition writer produces the same output as Spark's native writer."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import collect_sorted_rows, settings
from tunemart.storage.small_partitions import write_small_partitions

PARTITION_COLUMNS = ["year", "key"]


def layout(root):
    return sorted(
        str(file.parent.relative_to(root)) for file in root.rglob("*.parquet")
    )


def test_matches_native_writer_for_special_partition_values(spark, tmp_path):
    keys = [
        None,
        "007",
        "a/b",
        "..",
        "50%41",
        "x=y",
        " sp ace ",
        "[*?]{^}",
        "\"'#:\\",
        "tab\t\x7f",
        "_x",
        "a+b",
    ]
    rows = [
        (text, year, key)
        for year in (None, -1, 0)
        for key in keys
        for text in ("one", "", None)
    ]
    df = spark.createDataFrame(
        [*rows, ("blank", 5, "")], "text string, year int, key string"
    )
    df = df.repartition(3, *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS)
    expected_dir = tmp_path / "plain"
    actual_dir = tmp_path / "small table"
    df.write.partitionBy(*PARTITION_COLUMNS).parquet(str(expected_dir))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_small_partitions(df, str(actual_dir), PARTITION_COLUMNS, "error")

    assert layout(actual_dir) == layout(expected_dir)
    reader = spark.read.schema(df.schema)
    assert collect_sorted_rows(reader.parquet(str(actual_dir))) == collect_sorted_rows(
        reader.parquet(str(expected_dir))
    )
    assert [path.name for path in actual_dir.glob("_*")] == ["_SUCCESS"]
    with pytest.raises(AnalysisException, match="already exists"):
        write_small_partitions(df, str(actual_dir), PARTITION_COLUMNS, "error")


def test_failed_write_commits_no_output(spark, tmp_path):
    failing_col = when(col("id") == 3, raise_error("made-up fault")).otherwise("fine")
    df = spark.range(0, 4, 1, 2).select(
        failing_col.alias("text"), col("id").alias("year"), lit("a").alias("key")
    )
    with pytest.raises(Exception, match="made-up fault"):
        write_small_partitions(df, str(tmp_path / "table"), PARTITION_COLUMNS, "error")
    assert not [*tmp_path.glob("table/year=*"), *tmp_path.glob("table/_SUCCESS")]
