"""Tests for readers, writers, retention and the shared staging directory."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_multiset, get_executed_plan, create_df, collect_tuples
from tillhouse.sources.evolution import SchemaChangeError, VersionedTable
from tillhouse.sources.incremental import AppendTable, UpsertTable
from tillhouse.sources.objects import read_object_table
from tillhouse.sources.workspace import new_temp_folder, shared_folder, stage
from tillhouse.sources.writers import write_table

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 9, day) for day in (7, 8, 9))


def test_intermediate_tables_are_staged_in_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())
    assert new_temp_folder(spark, "run") != new_temp_folder(spark, "run")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_write_table_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    write_table(
        create_df(spark, "day date, x int", [(MONDAY, 1)]),
        str(tmp_path / "t"),
        partition_by=["day"],
    )
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError):
        write_table(spark.range(1), str(tmp_path / "t"), "upsert")


@pytest.mark.parametrize("mode", ["append", "ignore", "error"])
def test_retry_ignores_uncommitted_files_from_crashed_write(spark, tmp_path, mode):
    spark.range(100).write.parquet(
        str(tmp_path / "_temporary/0/task_202609100000_0001_m_000000")
    )
    assert write_table(spark.range(3), str(tmp_path), mode).count() == 3


def test_range_partitioned_write_produces_ordered_files_and_splits_hot_key(
    spark, tmp_path
):
    skewed_df = spark.range(60_000).selectExpr(
        "0 AS part", "if(id % 2 = 0, 500, id % 1000) AS key", "id"
    )
    write_table(
        skewed_df,
        str(tmp_path / "t"),
        partition_by=["part"],
        cluster_by=["key"],
        by_range=True,
    )
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(tmp_path.glob("t/*/*.parquet"))
    ]
    keys_in_file_order = [key for keys in keys_per_file for key in keys]
    assert keys_in_file_order == sorted(keys_in_file_order)
    assert sum(500 in keys for keys in keys_per_file) > 1


def test_schema_evolution_only_adds_nullable_columns_and_preserves_existing_files(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    v1_df = create_df(spark, "id int, name string", [(1, "a")])
    table.write(v1_df, 1)
    v1_files = set(table.read().inputFiles())
    for incompatible_df in (
        v1_df.drop("name"),
        v1_df.withColumn("id", col("id").cast("long")),
        v1_df.withColumn("sure", lit(1)),
    ):
        with pytest.raises(SchemaChangeError):
            table.write(incompatible_df, 2)

    table.write(
        create_df(spark, "id int, name string, channel string", [(2, "b", "web")]), 10
    )
    table.write(v1_df, 1)
    assert collect_multiset(table.read()) == {
        (1, "a", None, 1): 2,
        (2, "b", "web", 10): 1,
    }
    assert v1_files < set(table.read().inputFiles())


def test_upsert_table_can_be_read_as_of_any_batch(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path / "t"), schema, ["key"])
    assert table.read().isEmpty()
    table.upsert(
        create_df(spark, schema, [("kept", None), ("changed", 1), ("gone", 1)]), 9
    )
    for _ in range(2):
        table.replace(
            table.read(before=10),
            create_df(spark, schema, [("kept", None), ("changed", 2), ("new", 2)]),
            10,
        )
    assert dict(collect_tuples(table.read())) == {"kept": None, "changed": 2, "new": 2}
    assert dict(collect_tuples(table.read(before=10))) == {
        "kept": None,
        "changed": 1,
        "gone": 1,
    }
    assert spark.read.parquet(table.path).count() == 6


def test_append_table_deduplication_scans_only_matching_date_partitions(
    spark, tmp_path
):
    schema = "key string, day date"
    table = AppendTable(spark, str(tmp_path / "t"), schema, ["key"], ["day"])
    table.append(create_df(spark, schema, [("a", MONDAY), ("b", TUESDAY)]), 0)
    new_rows_df = table.unseen(
        create_df(spark, schema, [("b", TUESDAY), ("c", WEDNESDAY), ("c", WEDNESDAY)]),
        1,
    )
    assert collect_tuples(new_rows_df) == [("c", WEDNESDAY)]
    assert all(f"day={TUESDAY}" in file for file in new_rows_df.inputFiles())


def test_object_table_recursively_reads_files_matching_glob(spark, tmp_path):
    docs_dir = tmp_path / "my docs"
    for name in (
        "top.pdf",
        "year=1/a b+c%20é.pdf",
        "year=1/deep/UPPER.PDF",
        "notes.txt",
    ):
        (docs_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (docs_dir / name).write_bytes("é".encode())
    assert sorted(
        collect_tuples(read_object_table(spark, f"{docs_dir}/").drop("uri", "updated"))
    ) == [
        ("top.pdf", "top.pdf", "application/pdf", 2, True, "é".encode()),
        (
            "year=1/a b+c%20é.pdf",
            "a b+c%20é.pdf",
            "application/pdf",
            2,
            True,
            "é".encode(),
        ),
    ]
    assert collect_tuples(
        read_object_table(spark, str(docs_dir), "*.txt"), "content_type"
    ) == [("text/plain",)]
    assert read_object_table(spark, str(docs_dir), "*.doc").isEmpty()


def test_object_table_includes_files_spark_treats_as_hidden(spark, tmp_path):
    names = {"a.pdf", "_b.pdf", ".c.pdf", "_old/d.pdf", "12:00.pdf", "folder.pdf/e.pdf"}
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    files_df = read_object_table(spark, str(tmp_path))
    assert dict(collect_tuples(files_df, "relative_path", "content")) == {
        name: name.encode() for name in names
    }
    assert "Python" not in get_executed_plan(files_df.select("uri", "size", "updated"))
