"""Edge case tests for sales reports and serving lookups."""

import zlib
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    collect_multiset,
    make_checkout,
    create_df,
    collect_tuples,
    utc,
)
from tillhouse.operators.alerts import top_offenders
from tillhouse.operators.relational import get_latest_rows
from tillhouse.operators.sales import (
    join_lines_to_warranty_terms,
    compute_gross_margin,
    compute_net_revenue,
    with_warranty_status,
)


def test_net_revenue_counts_incomplete_checkouts_but_excludes_their_amounts(spark):
    rows = [
        make_checkout("a", discount=10),
        make_checkout("a", discount=10),
        make_checkout("b", tax_amount=None),
    ]
    checkouts_df = create_df(
        spark,
        "pos_transactions",
        [*rows, make_checkout("c", subtotal_amount=-30, total=-30)],
    )
    assert collect_tuples(compute_net_revenue(checkouts_df, ["store_id"])) == [
        ("STORE_001", 3, 60, None)
    ]
    assert collect_tuples(
        compute_net_revenue(checkouts_df, ["store_id"], positive_only=True)
    ) == [("STORE_001", 2, 90, None)]


def test_gross_margin_uses_latest_cost_rounded_to_cents(spark):
    def make_line_item(item_id, quantity, unit_price, category=None):
        return {
            "item_id": item_id,
            "quantity": quantity,
            "unit_price": unit_price,
            "category": category,
        }

    line_items = [
        make_line_item("tea", 2, 1.005),
        make_line_item("tea", None, 9.0),
        make_line_item("jam", 1, 9.0),
        None,
    ]
    line_items += [
        make_line_item("tea", 1, 5.0, "even"),
        make_line_item("tea", -1, 5.0, "even"),
    ]
    costs = [(1, "tea", 9.0), (2, "tea", 0.505), (3, "jam", 1.0), (4, "jam", None)]
    snapshots = [
        {"snapshot_id": snapshot_id, "item_id": item, "cost_price_usd": cost}
        for snapshot_id, item, cost in costs
    ]
    inventory_df = create_df(
        spark,
        "store_inventory",
        [snapshot | {"store_id": "STORE_001"} for snapshot in snapshots],
    )
    rows = [make_checkout("a", items=line_items)] * 2 + [
        make_checkout("b"),
        make_checkout("c", items=[]),
    ]
    checkouts_df = create_df(spark, "pos_transactions", rows)
    assert collect_multiset(
        compute_gross_margin(checkouts_df, inventory_df, ["category"])
    ) == {
        (None, Decimal("2.02"), Decimal("1.02"), 100 / 202): 1,
        ("even", 0, 0, None): 1,
    }


def test_warranty_coverage_uses_calendar_months_and_includes_final_month(spark):
    items = [{"item_id": item} for item in ("none", "one", "zero", "unknown")]
    checkouts_df = create_df(
        spark, "pos_transactions", [make_checkout("a", "2026-01-31 12:00", items=items)]
    )
    terms_df = create_df(
        spark,
        "product_id string, warranty_duration_months bigint",
        [("one", 1), ("zero", 0), ("unknown", None)],
    )
    line_items_df = with_warranty_status(
        join_lines_to_warranty_terms(checkouts_df, terms_df, ["business_date"]),
        date(2026, 2, 1),
    )
    statuses = sorted(
        collect_tuples(line_items_df, "line_no", "elapsed_months", "warranty_status")
    )
    assert statuses == [(2, 1, "COVERED"), (3, 1, "EXPIRED"), (4, 1, "EXPIRED")]


def test_top_offenders_counts_colliding_alert_ids_but_not_exact_duplicates(spark):
    def make_alert(cashier_id, risk_score):
        base_alert = {
            "alert_id": "same",
            "alert_type": "cashier_promo_abuse",
            "alert_ts": utc("2026-09-04"),
        }
        return base_alert | {
            "store_id": "S",
            "cashier_id": cashier_id,
            "risk_score": risk_score,
        }

    rows = [
        make_alert(cashier, score)
        for cashier in (None, "b")
        for score in (0.7001, 0.7002)
    ] + [make_alert("a", 0.99)] * 3
    ranked_df = top_offenders(
        create_df(spark, "anomaly_alerts", rows), utc("2026-09-04"), 20
    )
    assert collect_tuples(
        ranked_df, "offender_rank", "cashier_id", "alert_count", "avg_risk_score"
    ) == [
        (1, "b", 2, 0.7002),
        (2, None, 2, 0.7002),
        (3, "a", 1, 0.99),
    ]


def test_get_latest_rows_deduplicates_before_applying_limit(spark):
    rows = [("b", utc("2026-09-10"))] * 9
    rows += [
        (None, utc("2026-09-10")),
        ("c", utc("2020-01-01")),
        ("d", utc("2019-01-01")),
    ]
    latest_df = get_latest_rows(
        create_df(spark, "id string, at timestamp", rows), "at", ["id"], 3, "recency"
    )
    assert collect_tuples(latest_df, "recency", "id") == [(1, "b"), (2, None), (3, "c")]
