"""Tests that batch and lookup reads stay bounded as streaming tables grow, and compaction and expiry are crash-safe."""

from datetime import date

import pytest
from pyspark.sql.functions import format_string, lit

from tests.support import collect_multiset, count_scanned_rows
from tillhouse.sources import incremental
from tillhouse.sources.incremental import FOLD_AT, UpsertTable

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 9, day) for day in (7, 8, 9))
SCHEMA = "key string, value bigint, day date"
BATCH_ROWS = 2000


def create_range_df(spark, start, count, value=0):
    columns = format_string("key-%07d", "id"), lit(value).cast("long"), lit(MONDAY)
    return (
        spark.range(start, start + count, numPartitions=1)
        .select(*columns)
        .toDF("key", "value", "day")
    )


def test_files_and_rows_scanned_stay_bounded_across_batches(spark, configure, tmp_path):
    configure(
        {"parquet.page.row.count.limit": "200", "spark.sql.shuffle.partitions": "2"}
    )
    table, scan_stats = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["day"]), []
    for batch_id in range(36):
        batch_df = create_range_df(
            spark, batch_id * BATCH_ROWS, BATCH_ROWS + 10, batch_id
        )
        if batch_id % 5 == 0 and batch_id:
            existing_df, lookup_df = table.with_keys_of(
                batch_df, batch_id
            ), table.read().filter("key LIKE 'key-000200%'")
            assert (
                collect_multiset(existing_df, "value"),
                collect_multiset(lookup_df, "value"),
            ) == ({(batch_id - 1,): 10}, {(1,): 10})
            scan_stats += [
                (len(df.inputFiles()), count_scanned_rows(df))
                for df in (existing_df, lookup_df)
            ]
        table.upsert(batch_df, batch_id)
    assert max(file_count for file_count, _ in scan_stats) <= FOLD_AT + 4
    assert 0 < max(row_count for _, row_count in scan_stats) <= 1000
    assert table.read().count() == 36 * BATCH_ROWS + 10


def test_compaction_is_crash_safe_and_preserves_deletes(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("crash staged by the test")

    def advance_key_window(batch_id):
        table.replace(
            table.read(batch_id).filter("value >= 0"),
            create_range_df(spark, batch_id, 2, batch_id),
            batch_id,
        )

    monkeypatch.setattr(incremental, "FOLD_AT", 3)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.overwrite(create_range_df(spark, 0, 50_000, -1))
    for batch_id in range(3):
        advance_key_window(batch_id)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(incremental, "write_file", simulate_crash)
        advance_key_window(3)
    # Corrupt the uncommitted compaction output to simulate a crash mid-write.
    next(tmp_path.glob("micro_batch=0..2/*.parquet")).write_text("damaged")
    assert collect_multiset(table.read(), "value") == {(-1,): 49_995, (3,): 2}

    advance_key_window(3)
    assert [segment.name for segment in table.segments()] == ["-1", "0..2", "3"]
    assert collect_multiset(table.read(), "value") == {(-1,): 49_995, (3,): 2}
    assert collect_multiset(table.read(before=2), "value") == {(-1,): 49_997, (1,): 2}
