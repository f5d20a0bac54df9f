"""Tests for atomic table loads and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from tests.compare import collect_sorted_rows
from tests.samples import local
from tunemart.schemas import BIGINT, INT, TEXT, columns
from tunemart.storage.parquet import conform_to_schema
from tunemart.storage.scratch import materialize, release, materialize_and_release
from tunemart.storage.table import Table

SCHEMA = columns(name=TEXT, part=INT)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ("part",)).create_if_missing()
    table.replace(local(spark, "name part", [("a", 1), ("b", 11), ("c", None)]))
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create_if_missing().read().dtypes == [
        ("name", "string"),
        ("part", "int"),
    ]
    assert table.read().count() == table.rejected().count() == 0


def test_existing_table_keeps_rows_and_rejects_schema_mismatch(spark, table):
    assert table.create_if_missing().read().count() == 3
    with pytest.raises(ValueError, match="holds"):
        Table(spark, table.path, columns(name=BIGINT)).read()


def test_partitions_lists_only_partitions_with_valid_rows(spark, table):
    df = local(
        spark,
        "name part reason raw_text",
        [("d", -2, None, None), ("e", 3, "unreadable", "e")],
    )
    table.replace_partitions(df, [(11,)])
    assert (
        table.partitions()
        == set(table.partitions_of(table.read()))
        == {(1,), (-2,), (None,)}
    )


def test_failed_load_leaves_table_unchanged(table):
    before = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "name", when(col("name") == "b", raise_error("lost")).otherwise("x")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "second")
    assert collect_sorted_rows(table.read()) == before
    assert not table.has_load("second")


def test_table_can_be_overwritten_from_its_own_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", upper("name")))
    assert collect_sorted_rows(table.read(), "name") == [("A",), ("B",), ("C",)]
    assert collect_sorted_rows(snapshot_df, "name") == [("a",), ("b",), ("c",)]


def test_append_is_idempotent_per_load_id(spark, table):
    for load_id in ("first", "second", "first"):
        table.append(local(spark, "name part", [(load_id, 1)]), load_id)
    assert collect_sorted_rows(table.read([(1,)]), "name") == [
        ("a",),
        ("first",),
        ("second",),
    ]
    assert collect_sorted_rows(table.read_load("first")) == [("first", 1)]


def test_replace_partitions_can_empty_a_partition_without_rewriting_others(
    spark, table
):
    untouched_files = table.read([(11,)]).inputFiles()
    table.replace_partitions(
        local(spark, "name part", [("d", 1)]), [(1,), (None,)], progress="mark"
    )
    assert collect_sorted_rows(table.read()) == [("b", 11), ("d", 1)]
    assert table.read([(11,)]).inputFiles() == untouched_files
    assert table.progress() == "mark"
    unused_folders = sorted(Path(folder).name for folder in table.unused_folders())
    assert unused_folders == ["part=1", "part=__HIVE_DEFAULT_PARTITION__"]


def test_reader_sees_commits_from_another_writer(spark, table):
    writer = Table(spark, table.path, SCHEMA, ("part",))
    for name in "de":
        writer.append(local(spark, "name part", [(name, 1)]), name)
    assert collect_sorted_rows(table.read([(1,)]), "name") == [("a",), ("d",), ("e",)]


def test_compaction_rewrites_fragmented_partitions_once_and_preserves_rejects(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tunemart.storage.table.CROWDED_FOLDERS", 2)
    for name in "de":
        table.append(
            local(
                spark, "name part reason", [(name, 1, None), (name.upper(), 1, "odd")]
            ),
            name,
        )
    before = (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.rejected()),
        table.read([(11,)]).inputFiles(),
    )

    table.compact()

    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.rejected()),
        table.read([(11,)]).inputFiles(),
    ) == before
    (compacted_file,) = table.read([(1,)]).inputFiles()
    for name in "efg":
        table.append(local(spark, "name part", [(name, 1)]), name)
        table.compact()
    assert compacted_file in table.read().inputFiles()
    assert (
        "".join(name for name, _ in collect_sorted_rows(table.read([(1,)]))) == "adefg"
    )


def test_load_ids_are_tracked_until_table_is_overwritten(spark, table):
    for name in "defd":
        Table(spark, table.path, SCHEMA, ("part",)).append(
            local(spark, "name part", [(name, 1)]), name
        )
    assert table.read().count() == 6
    assert collect_sorted_rows(table.read_load("d")) == [("d", 1)]
    assert '"d"' not in max(Path(table.path).glob("versions/*.json")).read_text()

    table.replace(table.read(), "whole")
    assert [table.has_load(load_id) for load_id in ("d", "f", "whole")] == [
        False,
        False,
        True,
    ]


def test_rows_with_a_reason_are_rejected(spark, table):
    table.replace(local(spark, "name part reason", [("a", 1, None), ("b", 2, "odd")]))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(table.rejected()) == [("b", 2, "odd", None)]


def test_conform_to_schema_matches_columns_by_position(spark):
    assert collect_sorted_rows(
        conform_to_schema(local(spark, "part name", [(11, "7")]), SCHEMA),
        "name",
        "part",
    ) == [("11", 7)]
    with pytest.raises(ValueError, match="cannot fit"):
        conform_to_schema(spark.range(1), SCHEMA)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_release_deletes_only_superseded_scratch_files(spark, table):
    first_df = materialize(table.read())
    files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    second_df = materialize_and_release(first_df, first_df.filter("part = 1"))
    release(first_df, table.read(), second_df.select("*"))
    assert not any(file.exists() for file in files)
    assert (second_df.count(), table.read().count()) == (1, 3)
