"""Tests for conforming raw checkouts, projecting inventory depletion and writing the ledger."""

import hashlib
import json
import math
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_same_rows,
    collect_multiset,
    append_to_table,
    create_df,
    run_sql,
    collect_tuples,
    utc,
)
from tillhouse.operators.checkouts import (
    RAW_LINE_FIELDS,
    conform_transactions,
    parse_items,
    with_basket_totals,
)
from tillhouse.operators.depletion import (
    DemandModel,
    build_depletion_curve,
    find_first_stockout_slot,
)
from tillhouse.operators.inventory import build_inventory_baseline
from tillhouse.operators.ledger import (
    COVER,
    CRITICAL,
    MONITOR,
    STATUS_NORMAL,
    REVENUE,
    STATUS,
)
from tillhouse.operators.quality import TableShapeError
from tillhouse.plans import inventory_sql, reconciliation
from tillhouse.plans.inventory import (
    ledger_refresh_stream,
    nightly_inventory_reconciliation,
    stockout_risk,
)
from tillhouse.plans.reconciliation import (
    IncrementalLedger,
    LedgerSources,
    run_reconciliation,
)


def make_bronze_event(
    message_id, transaction_id="t", day="2026-09-10", sold=None, **overrides
):
    items = json.dumps(
        [{"item_id": item, "quantity": units} for item, units in (sold or {}).items()]
    )
    row = {
        "message_id": message_id,
        "transaction_id": transaction_id,
        "store_id": "S",
        "business_date": day,
    }
    return row | {"total_amount_usd": 10.0, "items": items} | overrides


def write_inventory_snapshots(data_dir, **shelf_quantities):
    append_to_table(
        data_dir,
        "store_nodes",
        [{"store_id": "S", "store_name": "High Street", "city": "Zürich"}],
    )
    snapshots = [
        {"store_id": store, "item_id": item, "shelf_qty": units}
        for item, units in shelf_quantities.items()
        for store in "SX"
    ]
    append_to_table(
        data_dir,
        "store_inventory",
        [snapshot | {"snapshot_id": index} for index, snapshot in enumerate(snapshots)],
    )


@pytest.fixture
def shop(tmp_path):
    write_inventory_snapshots(tmp_path, tea=10, jam=2)
    append_to_table(
        tmp_path, "bronze_pos_events", [make_bronze_event(1, sold={"tea": 4})]
    )
    return LedgerSources.in_folder(str(tmp_path))


def test_deduplicates_to_latest_version_before_filtering(spark):
    early = utc("2026-09-10 10:00")
    late = utc("2026-09-10 11:00")
    rows = [
        *(
            make_bronze_event(9, "by time", ingested_at=None),
            make_bronze_event(2, "by time", ingested_at=early),
        ),
        *(
            make_bronze_event(3, "by id", ingested_at=early),
            make_bronze_event(4, "by id", ingested_at=early),
        ),
        *(
            make_bronze_event(5, "no store", ingested_at=early),
            make_bronze_event(6, "no store", ingested_at=late, store_id=None),
        ),
        *(
            make_bronze_event(7, "moved", ingested_at=early),
            make_bronze_event(8, "moved", "2026-09-11", ingested_at=late),
        ),
        make_bronze_event(10, None),
    ]
    raw = create_df(spark, "bronze_pos_events", rows * 2)
    assert sorted(
        collect_tuples(conform_transactions(raw, until=date(2026, 9, 10)), "message_id")
    ) == [(2,), (4,)]
    assert collect_tuples(
        conform_transactions(raw, start=date(2026, 9, 11)), "message_id"
    ) == [(8,)]


def test_invalid_business_date_falls_back_to_utc_event_date(spark):
    rows = [
        make_bronze_event(
            1, "plain", "2026-13-40", event_timestamp="2026-03-08 02:30:00"
        ),
        make_bronze_event(
            2, "offset", None, event_timestamp="2026-09-10T08:00:00+09:00"
        ),
        make_bronze_event(
            3, "own date", "2026-09-01", event_timestamp="10/09/2026 08:00"
        ),
        make_bronze_event(4, "undated", "unknown", event_timestamp=""),
    ]
    conformed = conform_transactions(
        create_df(spark, "bronze_pos_events", rows)
    ).orderBy("message_id")
    assert collect_tuples(conformed, "event_ts", "business_date") == [
        (utc("2026-03-08 02:30"), date(2026, 3, 8)),
        (utc("2026-09-09 23:00"), date(2026, 9, 9)),
        (None, date(2026, 9, 1)),
    ]


def test_parse_items_accepts_only_well_formed_json_arrays(spark):
    # The malformed baskets are synthetic test data.
    expected_totals = {
        '[{"quantity": 3}, {"quantity": -1}, {"quantity": null}, null]': (4, 2),
        '[7, {"quantity": 5}]': (2, 5),
        '[{"quantity": 3}, {"quant': (0, 0),
        '[{"quantity": 3}] and more': (0, 0),
        '[{"quantity": 3}]}': (0, 0),
        "[{'quantity': 3}]": (0, 0),
        '{"quantity": 3}': (0, 0),
        "": (0, 0),
        None: (0, 0),
    }
    parsed = parse_items(
        create_df(spark, "items string", [(text,) for text in expected_totals])
    )
    assert parsed.schema["items"].dataType.elementType.names == list(RAW_LINE_FIELDS)
    assert collect_tuples(
        with_basket_totals(parse_items(parsed)), "line_count", "units"
    ) == list(expected_totals.values())


@pytest.mark.parametrize(
    "model",
    [DemandModel(), DemandModel(60, 3), DemandModel(1, 2, peak_hour=9, safety_stock=0)],
)
def test_stockout_slot_and_depletion_curve_match_python_reference(spark, model):
    def compute_expected_slot(on_hand, units):
        hours = (slot // model.slots_per_hour for slot in range(model.slot_count))
        weights = (
            (1.85 * math.cos((hour - model.peak_hour) * math.pi / 12) ** 4 + 0.15)
            / 0.84375
            for hour in hours
        )
        cumulative_demand = accumulate(
            units * weight / (24 * model.slots_per_hour) for weight in weights
        )
        return next(
            (
                slot
                for slot, demand in enumerate(cumulative_demand)
                if on_hand - demand <= model.safety_stock + 1e-9
            ),
            None,
        )

    cases = list(product([*range(-1, 30), 103, 5003], [*range(25), 48, 200, 10_000]))
    cases_df = create_df(spark, "on_hand bigint, daily_units bigint", cases)
    expected = {(*case, compute_expected_slot(*case)): 1 for case in cases}
    assert collect_multiset(find_first_stockout_slot(cases_df, model)) == expected

    keyed_df = cases_df.withColumns(
        dict.fromkeys(["business_date", "store_id", "item_id"], lit(""))
    )
    first_stockout_slot = F.min(when(col("is_out"), col("slot")))
    assert (
        collect_multiset(
            build_depletion_curve(keyed_df, model)
            .groupBy(*cases_df.columns)
            .agg(first_stockout_slot)
        )
        == expected
    )


def test_slot_demand_sums_to_daily_units_and_audit_hashes_are_chained(spark):
    schema = "business_date date, store_id string, item_id string, on_hand bigint, daily_units bigint"
    curve = build_depletion_curve(
        create_df(spark, schema, [(date(2026, 9, 10), "S", "é", 9, 70)]),
        DemandModel(30),
        hash_passes=2,
    )
    demand, hashes = zip(
        *collect_tuples(curve.orderBy("slot"), "slot_demand", "audit_hash")
    )
    assert len(demand) == 48 and sum(demand) == pytest.approx(70)
    assert demand[10] == pytest.approx(max(demand)) == demand[34]
    first_pass = hashlib.sha256("2026-09-10~S~é|7#s0".encode()).hexdigest()
    assert hashes[7] == hashlib.sha256(f"{first_pass}#s1".encode()).hexdigest()


@pytest.mark.parametrize(
    "settings", [{"slot_minutes": 7}, {"slot_minutes": 0}, {"horizon_days": 0}]
)
def test_demand_model_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        DemandModel(**settings)


def test_cover_hours_and_status_at_threshold_boundaries(spark, tmp_path):
    write_inventory_snapshots(
        tmp_path, at_safety=3, idle=4, half_day=13, ample=101, returned=4
    )
    sold = {"half_day": 20, "ample": 96, "returned": -5, "unstocked": 1}
    append_to_table(
        tmp_path,
        "bronze_pos_events",
        [
            make_bronze_event(1, sold=sold),
            make_bronze_event(2, "u", total_amount_usd=None),
        ],
    )
    ledger = nightly_inventory_reconciliation(spark, str(tmp_path))
    assert collect_tuples(ledger, COVER, STATUS) == [
        (0.0, CRITICAL),
        (11.9, MONITOR),
        (25.3, STATUS_NORMAL),
        (None, STATUS_NORMAL),
        (None, STATUS_NORMAL),
    ]
    assert collect_multiset(ledger, REVENUE) == {(10.0,): 5}
    strict_ledger = nightly_inventory_reconciliation(
        spark, str(tmp_path), dry_run=True, critical_hours=11.9, monitor_hours=25.3
    )
    assert collect_multiset(strict_ledger, STATUS) == {
        (CRITICAL,): 2,
        (MONITOR,): 1,
        (STATUS_NORMAL,): 2,
    }


def test_baseline_uses_configured_city_column(spark, shop):
    stores = create_df(
        spark,
        "store_id string, store_name string, seat string",
        [("S", "High Street", "Thun")] * 2,
    )
    baseline = build_inventory_baseline(
        spark.read.parquet(shop.inventory), stores, city_column="seat"
    )
    assert collect_multiset(baseline, "item_id", "city") == {
        ("tea", "Thun"): 1,
        ("jam", "Thun"): 1,
    }


@pytest.mark.parametrize("amount", [float("nan"), float("inf"), 1e30])
def test_non_finite_or_out_of_range_amount_fails_job(spark, tmp_path, shop, amount):
    append_to_table(
        tmp_path,
        "bronze_pos_events",
        [make_bronze_event(2, "u", total_amount_usd=amount)],
    )
    with pytest.raises(Exception, match="outside the range"):
        stockout_risk(spark, str(tmp_path))


def test_streaming_refresh_matches_full_recompute(spark, tmp_path, shop):
    def refresh_and_verify(start=None, until=None):
        ledger = ledger_refresh_stream(
            spark,
            str(tmp_path),
            output_dir=str(tmp_path / "out"),
            start=start,
            until=until,
        )
        date_filter = (
            f"BETWEEN DATE '{start or date.min}' AND DATE '{until or date.max}'"
        )
        assert_same_rows(
            ledger,
            run_sql(
                inventory_sql.ledger_sql("bronze_pos_events", date_filter), tmp_path
            ),
        )
        return {
            day.day: status
            for day, status in collect_tuples(
                ledger.filter("item_id = 'tea'"), "business_date", STATUS
            )
        }

    append_to_table(
        tmp_path,
        "bronze_pos_events",
        [
            make_bronze_event(2, "u", "2026-09-11"),
            make_bronze_event(3, "v", "2024-01-01"),
        ],
    )
    assert refresh_and_verify(date(2026, 1, 1), date(2026, 9, 10)) == {
        10: STATUS_NORMAL
    }
    assert refresh_and_verify() == dict.fromkeys([1, 10, 11], STATUS_NORMAL)
    append_to_table(
        tmp_path,
        "store_inventory",
        [{"snapshot_id": 99, "store_id": "S", "item_id": "tea", "shelf_qty": 2}],
    )
    append_to_table(
        tmp_path, "bronze_pos_events", [make_bronze_event(4, "w", "2026-09-12")]
    )
    assert refresh_and_verify() == dict.fromkeys([1, 10, 11, 12], CRITICAL)


def test_incremental_update_does_not_read_unaffected_partitions(spark, tmp_path, shop):
    ledger = IncrementalLedger(str(tmp_path / "out"), shop.baseline(spark))
    sales = [
        make_bronze_event(day, f"TXN-2026090{day}-1", f"2026-09-0{day}")
        for day in (1, 2)
    ]
    ledger.load(create_df(spark, "bronze_pos_events", sales))
    unaffected_files = list(tmp_path.glob("out/transaction*/*=2026-09-01/*/*.parquet"))
    for file in unaffected_files:
        file.write_text("corrupted on purpose by the test")
    ledger.apply(
        create_df(
            spark,
            "bronze_pos_events",
            [sales[1] | {"message_id": 9, "total_amount_usd": 7.0}],
        )
    )
    assert len(unaffected_files) == 2 and collect_multiset(ledger.read(), REVENUE) == {
        (10.0,): 2,
        (7.0,): 2,
    }


def test_write_modes_and_retries(spark, tmp_path, shop):
    target = tmp_path / "ledger"
    assert run_reconciliation(
        spark, shop, str(target), dry_run=True
    ).rows_per_status == {CRITICAL: 1, STATUS_NORMAL: 1}
    assert not target.exists()
    assert (
        run_reconciliation(spark, shop, str(target), mode="error").ledger.count() == 2
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        run_reconciliation(spark, shop, str(target), mode="error")

    append_to_table(
        tmp_path, "bronze_pos_events", [make_bronze_event(2, "u", "2026-09-11")]
    )
    assert (
        run_reconciliation(spark, shop, str(target), mode="ignore").ledger.count() == 2
    )
    assert (
        run_reconciliation(spark, shop, str(target), mode="append").ledger.count() == 4
    )
    assert (
        run_reconciliation(
            spark, shop, str(target), start=date(2026, 9, 11)
        ).ledger.count()
        == 2
    )


def test_report_from_stored_ledger_matches_recomputed_report(spark, tmp_path, shop):
    target = str(tmp_path / "ledger")
    run_reconciliation(spark, shop, target)
    assert_same_rows(
        stockout_risk(spark, "unused", stored_ledger=target),
        stockout_risk(spark, str(tmp_path)),
    )


@pytest.mark.parametrize("n", [1, 3, 50])
def test_revenue_pruning_preserves_top_n_stockouts(spark, tmp_path, n):
    write_inventory_snapshots(tmp_path, tea=10, jam=2)
    revenue_by_day = {1: 50.0, 2: 30.0, 3: 30.0, 4: 30.0, 5: 20.0, 6: -5.0}
    sales = [
        make_bronze_event(
            day,
            f"t{day}",
            f"2026-09-0{day}",
            {"tea": 30},
            total_amount_usd=revenue_by_day[day],
        )
        for day in revenue_by_day
    ]
    correction = make_bronze_event(
        9, "t1", "2026-09-07", store_id="X", total_amount_usd=99.0
    )
    append_to_table(tmp_path, "bronze_pos_events", [*sales, correction])
    statement = inventory_sql.STOCKOUT_RISK.replace("LIMIT 20", f"LIMIT {n}")
    assert (
        stockout_risk(spark, str(tmp_path), n=n).toArrow().to_pylist()
        == run_sql(statement, tmp_path).to_pylist()
    )


def test_supports_catalog_tables_with_typed_items_and_no_ingestion_metadata(
    spark, shop
):
    parsed = parse_items(spark.read.parquet(shop.checkouts))
    parsed.drop("ingested_at", "message_id").write.saveAsTable("typed_checkouts")
    run_reconciliation(
        spark,
        LedgerSources("typed_checkouts", shop.inventory, shop.stores),
        "catalog_ledger",
    )
    assert collect_multiset(spark.table("catalog_ledger"), "item_id", COVER) == {
        ("tea", 60.0): 1,
        ("jam", 0.0): 1,
    }


@pytest.mark.parametrize(
    "damage",
    [
        lambda ledger: ledger.limit(1),
        lambda ledger: ledger.select(*sorted(ledger.columns)),
    ],
)
def test_row_count_or_schema_mismatch_prevents_ledger_write(
    spark, tmp_path, shop, monkeypatch, damage
):
    original_reconcile = reconciliation.reconcile_inventory
    monkeypatch.setattr(
        reconciliation,
        "reconcile_inventory",
        lambda *args: damage(original_reconcile(*args)),
    )
    with pytest.raises(TableShapeError):
        run_reconciliation(spark, shop, str(tmp_path / "ledger"))
    assert not (tmp_path / "ledger").exists()


def test_incremental_update_overwrites_only_affected_partitions(spark, tmp_path):
    write_inventory_snapshots(tmp_path, tea=10)
    initial_batch = [
        make_bronze_event(day, f"t{day}", f"2026-09-0{day}", {"tea": day})
        for day in range(1, 6)
    ]
    initial_batch.append(make_bronze_event(0, "t1", "2026-09-02", {"tea": 50}))
    incremental_batch = [
        make_bronze_event(11, "late", "2026-09-02", {"tea": 20}),
        make_bronze_event(12, "t3", "2026-09-06", {"tea": 3}),
        make_bronze_event(13, "t4", "2026-09-04", store_id=None),
        make_bronze_event(-1, "t5", "2026-09-05", {"tea": 99}),
    ]
    append_to_table(tmp_path, "bronze_pos_events", initial_batch + incremental_batch)
    ledger = IncrementalLedger(
        str(tmp_path / "out"), LedgerSources.in_folder(str(tmp_path)).baseline(spark)
    )
    ledger.load(create_df(spark, "bronze_pos_events", initial_batch))
    unaffected_partition = tmp_path / "out/inventory_ledger/business_date=2026-09-01"
    original_files = set(unaffected_partition.iterdir())
    expected = run_sql(inventory_sql.NIGHTLY_INVENTORY_RECONCILIATION, tmp_path)

    refreshed = ledger.apply(create_df(spark, "bronze_pos_events", incremental_batch))
    changes = {
        day.day: change
        for day, change in collect_tuples(refreshed, "business_date", "row_change")
    }
    assert changes == {1: "unchanged", 2: "updated", 5: "unchanged", 6: "inserted"}
    assert_same_rows(ledger.read(), expected)
    assert set(unaffected_partition.iterdir()) == original_files

    assert collect_multiset(
        ledger.apply(create_df(spark, "bronze_pos_events", incremental_batch)),
        "row_change",
    ) == {("unchanged",): 4}
    assert_same_rows(ledger.read(), expected)
    assert collect_multiset(
        ledger.transactions.read(), "transaction_id"
    ) == dict.fromkeys(zip(["t1", "t2", "t3", "t5", "late"]), 1)
