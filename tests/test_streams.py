"""Stream jobs end with the same tables whatever the arrival order, the batch boundaries and the crashes."""

import json
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    make_checkout,
    append_to_table,
    records,
    run_sql,
    sample_dir,
    get_jobs_with_sql,
    collect_tuples,
    utc,
)
from tillhouse.plans import ingestion, inventory, risk, serving, supply
from tillhouse.sources.readers import stream_table
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.watermarked import dedup_replays, late_tolerant_stats

STREAMED_TABLES = (
    "pos_transactions",
    "pos_messages",
    "anomaly_alerts",
    "bronze_pos_events",
)
STATIC_TABLES = (
    "store_inventory",
    "store_nodes",
    "supplier_nodes",
    "batch_lot_nodes",
    "customer_nodes",
    "supply_edges",
)


def append_random_batch(data_dir, part, parts):
    """Deliver a random part of each streamed sample table, together with some repeats from anywhere in it."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")
        own = np.array_split(
            np.random.default_rng(0).permutation(table.num_rows), parts
        )[part]
        repeats = np.random.default_rng(part + 1).integers(
            table.num_rows, size=table.num_rows // 5
        )
        append_to_table(data_dir, name, table.take(np.concatenate([own, repeats])))
    for name in STATIC_TABLES if part == 0 else ():
        append_to_table(
            data_dir, name, pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")
        )


def inject_failure_before_commit(patch):
    """Make every stream job die between writing a batch and committing it."""
    for job_class in StreamJob.__subclasses__():

        def apply_then_crash(self, batch, batch_id, apply=job_class.apply):
            apply(self, batch, batch_id)
            raise RuntimeError("crash staged by the test")

        patch.setattr(job_class, "apply", apply_then_crash)


def make_message(
    message_id,
    published,
    transaction_id="TXN-20260910-0000001",
    at="2026-09-10T12:00:00Z",
    **fields,
):
    payload = {
        "transaction_id": transaction_id,
        "store_id": "S",
        "cashier_id": "C",
        "event_timestamp": at,
    }
    text = json.dumps(payload | {"subtotal_amount": 100} | fields)
    return {
        "message_id": message_id,
        "topic": "live",
        "publish_time": utc(published),
        "payload": text,
    }


@pytest.fixture
def feed(spark, tmp_path):
    """Deliver one batch of rows to a table, and let a job catch up with it."""

    def run(job, table, rows):
        append_to_table(tmp_path, table, rows)
        job.catch_up(stream_table(spark, str(tmp_path), table))

    return run


@pytest.mark.parametrize(
    "job",
    [
        ingestion.checkout_medallion_ingest,
        ingestion.checkout_contract_gate,
        ingestion.ingest_health_stream,
        inventory.ledger_refresh_stream,
        risk.cashier_abuse_scoring_stream,
        risk.override_window_stream,
        serving.enriched_transaction_export,
        serving.checkout_stream_to_serving,
        serving.available_to_promise_stream,
        serving.oversell_alert_stream,
        supply.recalled_serial_intercept_stream,
    ],
    ids=lambda job: job.__name__,
)
def test_disorder_repeats_and_a_crash_change_nothing(spark, tmp_path, monkeypatch, job):
    def run():
        return job(spark, str(tmp_path), output_dir=str(tmp_path / "out"))

    append_random_batch(tmp_path, 0, 3)
    run()
    append_random_batch(tmp_path, 1, 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged by the test"
    ):
        inject_failure_before_commit(patch)
        run()
    append_random_batch(tmp_path, 2, 3)
    assert_same_rows(run(), run_sql(dict(get_jobs_with_sql())[job], tmp_path))


def test_a_shipment_or_a_count_that_lands_after_the_sales_still_counts(spark, tmp_path):
    def resumed():
        settings = {
            "spark": spark,
            "data_dir": str(tmp_path),
            "output_dir": str(tmp_path / "out"),
        }
        [(available,)] = collect_tuples(
            serving.available_to_promise_stream(**settings), "available_to_promise"
        )
        return available, dict(
            collect_tuples(
                serving.oversell_alert_stream(**settings),
                "transaction_id",
                "available_after",
            )
        )

    position = {"store_id": "STORE_001", "item_id": "tea"}
    sold = {"a": 7, "b": 1, "c": -1, "d": 4}
    sales = [
        make_checkout(name, items=[{"item_id": "tea", "quantity": units}])
        for name, units in sold.items()
    ]
    append_to_table(tmp_path, "pos_transactions", sales)
    append_to_table(
        tmp_path, "store_inventory", [position | {"snapshot_id": 1, "shelf_qty": 10}]
    )
    append_to_table(
        tmp_path, "batch_lot_nodes", [{"batch_id": "lot", "item_id": "tea"}]
    )
    append_to_table(tmp_path, "supply_edges", [])
    assert resumed() == (-4, {"b": -1, "d": -4})

    shipment = {
        "label": "SHIPPED",
        "target_id": "STORE_001",
        "batch_id": "lot",
        "edge_date": sales[0]["business_date"],
    }
    append_to_table(
        tmp_path,
        "supply_edges",
        [shipment | {"edge_id": number, "quantity_shipped": 1} for number in range(2)],
    )
    assert resumed() == (-2, {"d": -2})
    append_to_table(
        tmp_path, "store_inventory", [position | {"snapshot_id": 2, "shelf_qty": 11}]
    )
    assert resumed() == (-1, {"d": -1})


def run_micro_batch(spark, tmp_path, operator, output_mode, rows):
    """What a stateful operator emits for one more delivery, when restarted from its checkpoint."""
    append_to_table(tmp_path, "pos_transactions", rows)
    output = []
    writer = operator(
        stream_table(spark, str(tmp_path), "pos_transactions")
    ).writeStream.outputMode(output_mode)
    writer = writer.foreachBatch(
        lambda batch, _: output.extend(records(batch))
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    return output


def test_watermarked_dedup_drops_replays_within_its_horizon(spark, tmp_path):
    def survivors(*rows):
        output = run_micro_batch(
            spark,
            tmp_path,
            lambda stream: dedup_replays(stream, timedelta(days=2)),
            "append",
            rows,
        )
        return sorted(row["transaction_id"] for row in output)

    assert survivors(make_checkout("a"), make_checkout("a")) == ["a"]
    assert survivors(make_checkout("a", "2026-09-11 12:00"), make_checkout("b")) == [
        "b"
    ]


def test_watermarked_windows_accumulate_until_the_watermark_passes(spark, tmp_path):
    def noon_counts(*rows):
        output = run_micro_batch(spark, tmp_path, late_tolerant_stats, "update", rows)
        return [
            row["txn_count"]
            for row in output
            if row["window_start"] == utc("2026-09-10 12:00")
        ]

    assert noon_counts(make_checkout("a", "2026-09-10 12:30")) == [1]
    assert noon_counts(
        make_checkout("a", "2026-09-10 12:30"), make_checkout("b", "2026-09-10 12:25")
    ) == [2]
    assert noon_counts(make_checkout("c", "2026-09-10 15:00")) == []
    assert noon_counts(make_checkout("d", "2026-09-10 12:40")) == []
