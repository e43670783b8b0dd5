"""Tests for message bus payload parsing. All payloads, including card numbers, are synthetic."""

import json
from datetime import date
from decimal import Decimal

from tests.support import (
    collect_multiset,
    append_to_table,
    create_df,
    collect_tuples,
    utc,
)
from tillhouse.operators.checkouts import parse_items
from tillhouse.plans import governance, ingestion, telemetry

LINE = {
    "line_number": 1,
    "product_id": "prod_1000",
    "quantity": 2,
    "unit_price": 1.5,
    "discount_amount": 0,
}
PAYMENT = {"tender_type": "CASH", "amount": 3, "auth_status": "CAPTURED"}
STRICT_EVENT = {
    "transaction_id": "TXN-20260910-0000001",
    "store_id": "STORE_001",
    "pos_terminal_id": "TERM_01",
    "cashier_id": "CASH_1001",
    "transaction_timestamp": "2026-09-10T12:00:00Z",
    "basket": [LINE],
    "payment": PAYMENT,
}
LIVE_EVENT = {
    "transaction_id": "t",
    "store_id": "s",
    "cashier_id": "c",
    "event_timestamp": "2026-09-11T01:00:00+09:00",
}


def create_messages_df(spark, topic, payloads):
    return create_df(
        spark,
        "pos_messages",
        [{"topic": topic, "payload": payload} for payload in payloads],
    )


def strict(**overrides):
    return json.dumps(STRICT_EVENT | overrides)


def live(**overrides):
    return json.dumps(LIVE_EVENT | overrides)


def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_content_in_new_session(
    spark, tmp_path
):
    def make_variants(text):
        return [
            text[:-1] + ', "note": 1, "note": 2}',
            text + ',"end of JSON text"] junk',
            text + ',"x":1',
        ]

    new_session = spark.newSession()
    data_dir = str(tmp_path)
    messages = [
        {"topic": "live", "publish_time": utc("2026-09-10"), "payload": payload}
        for payload in make_variants(live())
    ]
    append_to_table(
        tmp_path,
        "pos_messages",
        [row | {"message_id": -i} for i, row in enumerate(messages)],
    )
    assert collect_tuples(
        ingestion.dedup_replayed_checkouts(new_session, data_dir), "message_id"
    ) == [(0,)]
    routes = collect_tuples(
        ingestion.checkout_medallion_ingest(spark.newSession(), data_dir),
        "message_id",
        "route",
    )
    assert dict(routes) == {0: "conformed", -1: "dead_letter", -2: "dead_letter"}

    contents = make_variants(
        json.dumps({"text": "drop table 0000-1111-2222-3333", "total_ms": 5})
    )
    event_types = ("USER_MESSAGE", "AGENT_COMPLETED")
    append_to_table(
        tmp_path,
        "agent_events",
        [
            {"event_type": event_type, "content": text}
            for event_type in event_types
            for text in contents
        ],
    )
    assert collect_tuples(
        governance.prompt_injection_screen(new_session, data_dir), "matched_pattern"
    ) == [("DROP_TABLE",)]
    assert collect_tuples(
        governance.response_pii_scan(new_session, data_dir), "card_count"
    ) == [(1,)]
    assert collect_multiset(
        telemetry.telemetry_typed_tables(new_session, data_dir), "total_ms"
    ) == {(5,): 1, (None,): 2}

    baskets = [
        '[{"quantity":1,"quantity":2}]',
        '[{"quantity":2}],"x":1',
        '[{"quantity":2}],[{"_mark":""}]] junk',
        "[]",
    ]
    parsed_df = parse_items(create_df(spark.newSession(), "items string", zip(baskets)))
    assert collect_tuples(parsed_df, "items.quantity") == [
        ([2],),
        (None,),
        (None,),
        ([],),
    ]


def test_sales_load_keeps_first_message_masks_card_number_and_nulls_overflows(
    spark, tmp_path
):
    basket = [
        LINE | {"unit_price": 1.005},
        LINE | {"quantity": 2**31},
        LINE | {"unit_price": 9e15},
    ]
    payloads = [
        strict(basket=basket, payment=PAYMENT | {"card_number": "0000-1111-2222-3333"}),
        strict(),
    ]
    messages = [
        {"topic": "strict", "publish_time": utc("2026-09-10"), "payload": payload}
        for payload in payloads
    ]
    append_to_table(
        tmp_path,
        "pos_messages",
        [row | {"message_id": i} for i, row in enumerate(messages)] * 2,
    )
    for _ in range(2):
        line_items_df = ingestion.sales_line_item_load(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
    assert sorted(
        collect_tuples(
            line_items_df, "line_item_id", "quantity", "unit_price", "line_total"
        )
    ) == [
        (1, 2, Decimal("1.01"), Decimal("2.02")),
        (2, None, 1.5, 1.5 * 2**31),
        (3, 2, 9e15, None),
    ]
    [stored_row] = collect_tuples(
        spark.read.parquet(
            str(tmp_path / "out/sales_transactions/transaction_date=2026-09-10")
        )
    )
    assert "XXXX-XXXX-XXXX-3333" in stored_row and "2222" not in str(stored_row)
