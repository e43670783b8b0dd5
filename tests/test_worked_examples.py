"""Tests that check report values and row order against hand-computed results on small tables."""

import json
from datetime import date

import pytest

from tests.support import (
    collect_multiset,
    make_checkout,
    append_to_table,
    collect_tuples,
    utc,
)
from tillhouse.operators.documents import URI, labelled_lines, with_value_aliases
from tillhouse.operators.embeddings import Embedder
from tillhouse.operators.ledger import CRITICAL, MONITOR, STATUS_NORMAL
from tillhouse.operators.supply_chain import FLAGGED, PASSED
from tillhouse.plans import (
    documents,
    ingestion,
    inventory,
    retail,
    retrieval,
    risk,
    serving,
    supply,
    telemetry,
)

WEDNESDAY = date(2026, 9, 9)
THURSDAY = date(2026, 9, 10)


def write_input_tables(data_dir, **tables):
    for name, rows in tables.items():
        append_to_table(data_dir, name, rows)
    return str(data_dir)


def add_row_numbers(column, rows):
    return [row | {column: row_number} for row_number, row in enumerate(rows)]


def count(store_id, item_id, shelf_qty, backroom_qty=0):
    return {
        "store_id": store_id,
        "item_id": item_id,
        "shelf_qty": shelf_qty,
        "backroom_qty": backroom_qty,
    }


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Write a supply chain dataset with three suppliers, a hub and two stores, and return its directory."""
    lots = {
        "bad": ("tea", FLAGGED),
        "awful": ("jam", FLAGGED),
        "good": ("tea", PASSED),
        "new": ("oil", None),
    }
    supplier_lots = {
        "acme": ["bad", "good", "new"],
        "best": ["good"],
        "core": ["awful", "awful", "good", "new", "new", "new"],
    }
    edges = [
        {"label": "PRODUCED", "source_id": supplier, "target_id": lot}
        for supplier in supplier_lots
        for lot in supplier_lots[supplier]
    ]
    shipments = [
        ("bad", "hub", 90, WEDNESDAY),
        ("hub", "east", 6, THURSDAY),
        ("hub", "west", 50, WEDNESDAY),
    ]
    for source, target, units, day in shipments:
        properties = {"batch_id": "bad", "quantity_shipped": units, "edge_date": day}
        edges.append(
            {"label": "SHIPPED", "source_id": source, "target_id": target} | properties
        )
    sales = [
        ("bad", "ann", None),
        ("bad", "ann", 1),
        ("good", "bob", 2),
        ("bad", "bob", 3),
        ("awful", "bob", 2),
    ]
    for serial, (lot, customer, day) in enumerate(sales):
        purchase = {
            "serial_number": f"unit {serial}",
            "purchase_timestamp": day and utc(f"2026-09-0{day}"),
        }
        edges.append(
            {
                "label": "SOLD",
                "source_id": lot,
                "target_id": customer,
                "store_id": "east",
            }
            | purchase
        )
    daily_units = {"2026-09-03": 99, "2026-09-04": 26, "2026-09-10": 2}
    return write_input_tables(
        tmp_path_factory.mktemp("chain"),
        supplier_nodes=[
            {"supplier_id": name, "risk_score": 0.9 if name == "acme" else 0.1}
            for name in supplier_lots
        ],
        batch_lot_nodes=[
            {"batch_id": lot, "item_id": item, "qa_inspection_status": status}
            for lot, (item, status) in lots.items()
        ],
        store_nodes=[
            {"store_id": name, "is_hub": name == "hub"}
            for name in ("hub", "east", "west")
        ],
        customer_nodes=[{"customer_id": "ann"}, {"customer_id": "bob"}],
        supply_edges=add_row_numbers(
            "edge_id",
            [*edges, {"label": "SOLD", "source_id": "bad", "target_id": "nobody"}],
        ),
        store_inventory=add_row_numbers(
            "snapshot_id", [count("east", "tea", 80), count("east", "tea", 4, 2)]
        ),
        pos_transactions=2
        * [
            make_checkout(
                day,
                day,
                store_id="east",
                items=[{"item_id": "tea", "quantity": daily_units[day]}],
            )
            for day in daily_units
        ],
    )


def test_supplier_scorecard_is_sorted_by_defect_rate_then_lot_count(spark, chain):
    metric_cols = [
        "total_lots_produced",
        "passed_clean_lots",
        "flagged_harmful_lots",
        "defect_rate_pct",
    ]
    scorecard = collect_tuples(
        supply.supplier_scorecard(spark, chain), "supplier_id", *metric_cols
    )
    assert scorecard == [
        ("core", 6, 1, 2, 33.33),
        ("acme", 3, 1, 1, 33.33),
        ("best", 1, 1, 0, 0.0),
    ]


def test_recall_contacts_and_dispatches_are_sorted_by_lot_then_latest_purchase(
    spark, chain
):
    contacts = [("unit 4",), ("unit 3",), ("unit 1",), ("unit 0",)]
    assert (
        collect_tuples(supply.recall_contact_ledger(spark, chain), "serial_number")
        == contacts
    )
    assert collect_tuples(
        supply.active_recall_dispatch(spark, chain), "serial_number"
    ) == [contacts[0], *contacts]
    assert collect_tuples(supply.lot_quarantine_list(spark, chain)) == [
        ("bad", "tea", None, 3, 2, 1, 0.9)
    ]


def test_supplier_disruption_flags_store_with_under_two_days_of_stock(spark, chain):
    # The east store has 7 available (6 in the snapshot + 6 received - 2 sold - 3 reserved) and sold 28 in seven days.
    assert sorted(collect_tuples(supply.supplier_disruption_impact(spark, chain))) == [
        ("acme", "east", "tea", 7, 4.0, 1.75, True, "best,core"),
        ("acme", "west", "tea", None, 0.0, None, False, "best,core"),
    ]
    assert collect_tuples(retail.store_snapshot(spark, chain)) == [
        ("east", "tea", None, 6, 100, 1)
    ]


def test_dangling_edge_is_included_in_table_counts_but_not_in_graph(spark, chain):
    row_counts = dict(collect_tuples(supply.table_census(spark, chain)))
    assert [row_counts[name] for name in sorted(row_counts)] == [4, 2, 10, 3, 6, 3, 3]
    assert collect_multiset(
        supply.supply_graph_load(spark, chain, name="worked_graph"),
        "source_kind",
        "target_kind",
    ) == {
        ("Supplier", "BatchLot"): 10,
        ("BatchLot", "Store"): 1,
        ("Store", "Store"): 2,
        ("BatchLot", "Customer"): 5,
    }


def test_inventory_metrics_from_bronze_to_status_summary(spark, tmp_path):
    def make_sale(transaction_id, business_date, amount, **quantities):
        items = json.dumps(
            [
                {"item_id": item, "quantity": quantity}
                for item, quantity in quantities.items()
            ]
        )
        row = {
            "transaction_id": transaction_id,
            "business_date": str(business_date),
            "total_amount_usd": amount,
            "items": items,
        }
        return row | {"store_id": "S"}

    sales = [
        make_sale("a", WEDNESDAY, 0.1, tea=25),
        make_sale("b", WEDNESDAY, 0.2, tea=-1),
        make_sale("c", THURSDAY, 5.0, oil=-2),
    ]
    snapshots = [
        count("S", "tea", 3, 9),
        count("S", "jam", 2, None),
        count("S", "oil", 50),
        count("gone", "tea", 1),
    ]
    data_dir = write_input_tables(
        tmp_path,
        bronze_pos_events=add_row_numbers("message_id", sales),
        store_inventory=add_row_numbers("snapshot_id", snapshots),
        store_nodes=[{"store_id": "S"}],
    )
    assert dict(
        collect_tuples(inventory.stock_baseline(spark, data_dir), "item_id", "on_hand")
    ) == dict(tea=12, jam=2, oil=50)
    assert sorted(collect_tuples(inventory.store_daily_revenue(spark, data_dir))) == [
        (WEDNESDAY, "S", 0.3),
        (THURSDAY, "S", 5.0),
    ]
    assert dict(
        collect_tuples(
            inventory.item_daily_units(spark, data_dir), "item_id", "daily_units"
        )
    ) == {"tea": 24, "oil": 0}
    metrics_df = inventory.inventory_glossary_metrics(
        spark, data_dir, until=WEDNESDAY
    ).drop("business_date", "store_id")
    assert sorted(collect_tuples(metrics_df)) == [
        ("jam", None, None, None, None),
        ("oil", 50, 100.0, None, None),
        ("tea", 12, 25.0, 6.0, "CRITICAL_BURN_SPIKE"),
    ]
    # The demand curve consumes 7.10 of the 24 tea units by 06:00. At 0.174 per slot, the ninth sells in the 06:50 slot.
    summary = collect_tuples(inventory.ledger_status_summary(spark, data_dir))
    assert summary == [
        (STATUS_NORMAL, 3, 10.3, None),
        (CRITICAL, 2, 5.3, 0.0),
        (MONITOR, 1, 0.3, 6.8),
    ]


def test_cashier_last_hour_activity_against_weekly_alert_baseline(spark, tmp_path):
    def make_alert(alert_type, alert_ts, transaction_id="last", risk_score=0.8):
        base_fields = {
            "store_id": "STORE_001",
            "cashier_id": "CASH_1001",
            "alert_id": "A",
            "alert_source": "desk",
        }
        details = {
            "alert_type": alert_type,
            "alert_ts": utc(alert_ts),
            "transaction_id": transaction_id,
            "risk_score": risk_score,
        }
        return base_fields | details

    abuse = "cashier_promo_abuse"
    anomaly = "order_anomaly"
    alerts = [
        make_alert(abuse, "2026-09-04"),
        make_alert(abuse, "2026-09-03 23:59", risk_score=1.0),
    ]
    checkouts = [
        make_checkout("too early", "2026-09-10 22:54", discount=5),
        make_checkout(
            "first", "2026-09-10 22:55", discount=5, manual_discount_flag=True
        ),
        make_checkout("second", "2026-09-10 23:00", discount=5),
        make_checkout("third", "2026-09-10 23:51", discount=None),
        # The card number is synthetic test data.
        make_checkout(
            "last", "2026-09-10 23:55", discount=5, card_number="0000-1111-2222-3333"
        ),
        make_checkout("other", "2026-09-01", cashier_id="CASH_1002"),
    ]
    alerts += [
        make_alert(anomaly, "2026-09-10", "first"),
        make_alert(anomaly, "2026-09-09", "second"),
    ]
    alerts.append(make_alert("other", "2026-09-05"))
    data_dir = write_input_tables(
        tmp_path, pos_transactions=checkouts * 2, anomaly_alerts=alerts * 2
    )
    assert sorted(
        collect_tuples(risk.live_vs_baseline(spark, data_dir).drop("store_id"))
    ) == [
        ("CASH_1001", utc("2026-09-10 23:55"), 0.75, 0.25, 0.25, 50.0),
        ("CASH_1002", utc("2026-09-01"), 0.0, 0.0, None, None),
    ]
    assert collect_tuples(retail.cashier_override_rate(spark, data_dir)) == [
        ("STORE_001", "CASH_1001", 4, 1, 0.25)
    ]
    alert_counts_df = retail.alert_counts(spark, data_dir).drop(
        "store_id", "alert_source"
    )
    assert sorted(collect_tuples(alert_counts_df)) == [
        (abuse, 2, 0),
        (anomaly, 2, 1),
        ("other", 1, 0),
    ]
    masked_cards = collect_multiset(
        retail.top_offender_audit(spark, data_dir), "masked_card_number"
    )
    assert masked_cards == {(None,): 4, ("XXXX-XXXX-XXXX-3333",): 1}
    flagged_df = serving.recent_flagged_transactions(spark, data_dir)
    assert collect_tuples(
        flagged_df, "transaction_id", "is_order_anomaly", f"{abuse}_risk_score"
    ) == [("last", None, 0.8)]


def test_telemetry_lists_slowest_tools_first_and_reports_tokens_and_errors(
    spark, tmp_path
):
    tool_calls = [
        ("quick", 1),
        ("untimed", None),
        ("quick", 1),
        ("slow", 90),
        ("quick", 3),
        (None, 5),
        ("slow", "90"),
    ]
    usage = [
        {"prompt_tokens": 5, "completion_tokens": 1, "total_tokens": 9},
        {"prompt_tokens": 2},
    ]
    events = [
        ("TOOL_COMPLETED", {"tool_name": name, "total_ms": latency_ms})
        for name, latency_ms in tool_calls
    ]
    events += [
        ("LLM_RESPONSE", {"model_version": "m", "usage": tokens}) for tokens in usage
    ]
    rows = [
        {"event_type": event_type, "content": json.dumps(content), "status": "OK"}
        for event_type, content in events
    ]
    rows += [
        {"event_type": "TOOL_ERROR", "status": "ERROR"},
        {"event_type": "LLM_REQUEST", "error_message": ""},
    ]
    data_dir = write_input_tables(
        tmp_path, agent_events=add_row_numbers("event_id", rows)
    )
    assert collect_tuples(telemetry.tool_latency(spark, data_dir)) == [
        ("slow", 2, 90.0, 90, 90),
        (None, 1, 5.0, 5, 5),
        ("quick", 3, 1.67, 3, 1),
        ("untimed", 1, None, None, None),
    ]
    shares = collect_tuples(telemetry.tool_share(spark, data_dir))
    assert shares == [("quick", 3, 42.86), ("slow", 2, 28.57), ("untimed", 1, 14.29)]
    assert collect_tuples(telemetry.token_usage(spark, data_dir)) == [("m", 2, 7, 1, 9)]
    assert collect_tuples(telemetry.error_events(spark, data_dir), "event_id") == [
        (9,),
        (10,),
    ]


def test_ingest_health_metrics_and_rejection_reasons(spark, tmp_path):
    valid_payload = {
        "transaction_id": "t",
        "store_id": "S",
        "cashier_id": "C",
        "event_timestamp": "2026-09-10T12:00:00Z",
    }
    payloads = {
        "12:00:15": valid_payload,
        "12:01:00": valid_payload,
        "12:01:30": valid_payload | {"total": "1"},
        "12:01:59": {},
        "12:02:00": valid_payload,
    }
    rows = [
        {
            "topic": "live",
            "publish_time": utc(f"2026-09-10 {ts}"),
            "payload": json.dumps(payloads[ts]),
        }
        for ts in payloads
    ]
    data_dir = write_input_tables(
        tmp_path, pos_messages=add_row_numbers("message_id", rows) * 2
    )
    assert sorted(
        collect_tuples(ingestion.ingest_health_stream(spark, data_dir).drop("topic"))
    ) == [
        (utc("2026-09-10 12:00"), 4, 2, 50.0, True, 60.0, "warning"),
        (utc("2026-09-10 12:02"), 1, 0, 0.0, False, 120.0, "critical"),
    ]
    reasons = dict(
        collect_tuples(
            ingestion.rejection_reasons(spark, data_dir), "reason", "message_count"
        )
    )
    assert reasons == dict.fromkeys([*valid_payload, "total"], 1)


def test_return_triage_and_lookup_use_stored_warranties_from_custom_extractor(
    spark, tmp_path
):
    def make_transaction(transaction_id, event_time, customer_id="ann", **quantities):
        items = [
            {"item_id": item, "quantity": quantity}
            for item, quantity in quantities.items()
        ]
        return make_checkout(
            transaction_id, event_time, customer_id=customer_id, items=items
        )

    certificate = {
        "uri": "obj://docs/warranties/k.pdf",
        "text": "Product ID: kettle\nWarranty Duration Months: one",
    }
    transactions = [
        make_transaction("old", "2026-01-01", kettle=1, cup=1),
        make_transaction("tie a", "2026-07-31", kettle=1),
        make_transaction("tie b", "2026-07-31", kettle=1),
        make_transaction("swap", "2026-08-01", kettle=-1, cup=-1, pan=-1),
        make_transaction("same instant", "2026-08-01", pan=1),
        make_transaction("too late", "2026-09-01", kettle=-1),
        make_transaction("walk-in", "2026-08-01", "GUEST", kettle=1),
        make_transaction("walk-in return", "2026-08-02", "GUEST", kettle=-1),
    ]
    documents_dir = write_input_tables(
        tmp_path / "documents", document_objects=[certificate]
    )
    extractor = with_value_aliases(
        labelled_lines, "warranty_duration_months", {"one": "1"}
    )
    documents.warranty_extraction_load(
        spark, documents_dir, output_dir=str(tmp_path / "out"), extractor=extractor
    )
    data_dir = write_input_tables(tmp_path, pos_transactions=transactions * 2)
    warranties_path = str(tmp_path / "out/warranties")
    triage_df = retail.return_warranty_triage(
        spark, data_dir, stored_warranties=warranties_path
    )
    assert sorted(
        collect_tuples(
            triage_df.drop("customer_id", "item_id", "warranty_duration_months", URI)
        )
    ) == [
        ("swap", 1, "tie b", 1, "COVERED"),
        ("swap", 2, "old", 7, "NO_CERTIFICATE"),
        ("swap", 3, None, None, "NO_PURCHASE"),
        ("too late", 1, "tie b", 2, "EXPIRED"),
        ("walk-in return", 1, None, None, "NO_PURCHASE"),
    ]
    lookup_df = retail.warranty_lookup(
        spark, data_dir, transaction_id="old", stored_warranties=warranties_path
    )
    assert collect_tuples(lookup_df, "product_id", "warranty_duration_months") == [
        ("kettle", 1)
    ]


def test_document_audits_and_searches(spark, tmp_path):
    def encode_keyword_counts(texts):
        return [[text.count("kettle"), text.count("camera")] for text in texts]

    def make_search_event(tool_name, **tool_args):
        return {
            "event_type": "TOOL_COMPLETED",
            "content": json.dumps({"tool_name": tool_name, "args": tool_args}),
        }

    texts = {
        "manuals/a": "Equipment Covered: Lane 1\nkettle",
        "manuals/b": "kettle " * 3 + "camera " * 4,
        "warranties/c": "Product ID: 1\nCategory: home\nCoverage Scope Details: DROPS too\nkettle",
        "warranties/d": "Product ID: 2\nCategory: photo\nOfficial Retailer Guarantee and SLA: a refund\ncamera",
    }
    searches = [
        make_search_event("search_manuals", query="kettle"),
        make_search_event("search_warranties", query="kettle"),
    ]
    data_dir = write_input_tables(
        tmp_path,
        document_objects=[
            {"uri": f"obj://docs/{name}.pdf", "text": text}
            for name, text in texts.items()
        ],
        agent_events=[
            *searches,
            make_search_event("search_warranties", query="a kettle", category="photo"),
        ],
    )
    assert sorted(
        collect_tuples(documents.warranty_policy_flags(spark, data_dir).drop(URI))
    ) == [
        ("c", True, False),
        ("d", False, True),
    ]
    audit_df = documents.manual_completeness_audit(spark, data_dir)
    audit_rows = collect_multiset(
        audit_df, "has_document_title", "has_equipment_covered", "equipment_preview"
    )
    assert audit_rows == {(False, True, "Lane 1"): 1, (False, False, None): 1}
    manuals_df = retrieval.manual_semantic_search(
        spark, data_dir, embedder=Embedder(2, encode_keyword_counts)
    )
    assert sorted(
        collect_tuples(manuals_df, "hit_rank", "distance", "equipment_covered")
    ) == [(1, 0.0, "Lane 1"), (2, 0.4, None)]
    warranties_df = retrieval.warranty_semantic_search(
        spark, data_dir, embedder=Embedder(2, encode_keyword_counts)
    )
    hits = sorted(
        collect_tuples(warranties_df, "query", "hit_rank", "distance", "product_id")
    )
    assert hits == [
        ("a kettle", 1, 1.0, "2"),
        ("kettle", 1, 0.0, "1"),
        ("kettle", 2, 1.0, "2"),
    ]


def test_cashier_checkout_log_order_and_salt_bucket_distribution(spark, tmp_path):
    event_times = {
        "untimed": None,
        "noon": "2026-09-10 12:00:00",
        "morning": "2026-09-10T13:00:00+05:00",
        "undated": "?",
    }
    bronze_rows = [
        {
            "transaction_id": txn_id,
            "store_id": "S",
            "cashier_id": "C",
            "event_timestamp": event_time,
        }
        | ({} if txn_id == "undated" else {"business_date": str(THURSDAY)})
        for txn_id, event_time in event_times.items()
    ]
    # The CRC-32 of a, b and c is odd, and that of d is even.
    checkouts = [
        make_checkout(str(i), store_id=store) for i, store in enumerate("abcdd")
    ]
    data_dir = write_input_tables(
        tmp_path,
        bronze_pos_events=add_row_numbers("message_id", bronze_rows),
        pos_transactions=checkouts * 2,
    )
    checkout_log = collect_tuples(
        retail.cashier_checkout_log(spark, data_dir), "log_position", "transaction_id"
    )
    assert sorted(checkout_log) == [(1, "morning"), (2, "noon"), (3, "untimed")]
    skew_stats = (2.0, 1.0, 1, 3, 1.0)
    assert collect_tuples(serving.salt_balance(spark, data_dir, buckets=2)) == [
        (0, 1, 2, *skew_stats),
        (1, 3, 3, *skew_stats),
    ]
