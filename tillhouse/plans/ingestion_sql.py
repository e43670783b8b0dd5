"""The message bus ingestion jobs as DuckDB SQL."""

from tillhouse.plans.shared_sql import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
    utc_date,
)

_MESSAGES = """(
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN payload END AS doc
    FROM (SELECT DISTINCT * FROM pos_messages))"""


def _is_absent(path: str, doc: str = "doc") -> str:
    return f"coalesce(json_type({doc}, '$.{path}'), 'NULL') = 'NULL'"


def _matches(path: str, pattern: str, doc: str = "doc") -> str:
    return f"regexp_full_match({json_string(path, doc)}, '{pattern}')"


def _json_timestamp(path: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN {_matches(path, pattern)} THEN try_cast({json_string(path)} AS TIMESTAMPTZ) END"


def _json_decimal(path: str) -> str:
    return json_number(path, sql_type="DECIMAL(18, 2)")


def _line_count(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') = 'ARRAY' THEN json_array_length(doc, '$.{path}')::INT END"


_REQUIRED = {
    "event_timestamp": _json_timestamp,
    **dict.fromkeys(["transaction_id", "store_id", "cashier_id"], json_string),
}
_OPTIONAL = {
    **dict.fromkeys(
        ["pos_terminal_id", "customer_id", "customer_loyalty_tier", "payment_method"],
        json_string,
    ),
    **dict.fromkeys(
        ["payment_network", "card_bin", "currency", "promo_code_applied"], json_string
    ),
    **dict.fromkeys(["item_count", "total_quantity"], json_integer),
    **dict.fromkeys(
        ["subtotal_amount", "discount", "tax_amount", "total"], _json_decimal
    ),
    **dict.fromkeys(["is_contactless", "manual_discount_flag"], json_boolean),
    "items": _line_count,
}
_LIVE_RULES = {
    name: f"{parse(name)} IS NOT NULL" for name, parse in _REQUIRED.items()
} | {
    name: f"{_is_absent(name)} OR {parse(name)} IS NOT NULL"
    for name, parse in _OPTIONAL.items()
}

_PRODUCT_ID = r"prod_\d{4,6}"
_CARD_NUMBER = r"\d{4}(-\d{4}){3}"
_VALID_LINE_CONDITION = f"""{json_integer("line_number", "line")} >= 1 AND {json_integer("quantity", "line")} >= 1
    AND {_matches("product_id", _PRODUCT_ID, "line")}
    AND {json_number("unit_price", "line")} >= 0 AND {json_number("discount_amount", "line")} >= 0
    AND coalesce(json_type(line, '$.is_override'), 'BOOLEAN') = 'BOOLEAN'"""
_STRICT_RULES = {
    "transaction_id": _matches("transaction_id", r"TXN-\d{8}-\d{7}"),
    "store_id": _matches("store_id", r"STORE_\d{3,4}"),
    "pos_terminal_id": _matches("pos_terminal_id", r"TERM_\d{2,3}"),
    "cashier_id": _matches("cashier_id", r"CASH_\d{4}"),
    "customer_id": _is_absent("customer_id")
    + " OR "
    + _matches("customer_id", r"CUST_\d{5}"),
    "loyalty_tier": _is_absent("loyalty_tier")
    + " OR "
    + _matches("loyalty_tier", "Bronze|Silver|Gold|Platinum"),
    "transaction_timestamp": f"{_json_timestamp('transaction_timestamp')} IS NOT NULL",
    "gross_total": f"NOT json_exists(doc, '$.gross_total') OR {json_number('gross_total')} >= 0",
    "total_discount": f"NOT json_exists(doc, '$.total_discount') OR {json_number('total_discount')} >= 0",
    "basket": f"""{_line_count("basket")} > 0
        AND len([line FOR line IN json_extract(doc, '$.basket[*]') IF {_VALID_LINE_CONDITION}]) = {_line_count("basket")}""",
    "payment": f"""{_matches("payment.tender_type", "CREDIT|DEBIT|GIFT_CARD|CASH|EMV_CONTACTLESS")}
        AND {json_number("payment.amount")} >= 0
        AND ({_is_absent("payment.card_number")} OR {_matches("payment.card_number", _CARD_NUMBER)})
        AND ({_is_absent("payment.auth_code")} OR {json_string("payment.auth_code")} IS NOT NULL)
        AND {_matches("payment.auth_status", "CAPTURED|PENDING|DECLINED|REVERSED")}""",
}


def _validated_messages_sql(
    topic: str, rules: dict[str, str], extra_violations: str, columns: str
) -> str:
    violations = ", ".join(
        f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
        for name, rule in rules.items()
    )
    reasons = f"coalesce(list_aggregate(list_sort([{violations}] || {extra_violations}), 'string_agg', ','), '')"
    return f"""(
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed_json' ELSE {reasons} END AS reasons, {columns}
    FROM {_MESSAGES} WHERE topic = '{topic}')"""


_LIVE_MESSAGES = _validated_messages_sql(
    "live",
    _LIVE_RULES,
    "[]",
    ", ".join(
        f"{parse(name)} AS {name}" for name, parse in (_REQUIRED | _OPTIONAL).items()
    ),
)
_STRICT_MESSAGES = _validated_messages_sql(
    "strict",
    _STRICT_RULES,
    f"[name FOR name IN json_keys(doc) IF name NOT IN {tuple(_STRICT_RULES)}]",
    f"{json_string('transaction_id')} AS transaction_id, {_json_timestamp('transaction_timestamp')} AS event_timestamp",
)
_ALL_TOPIC_MESSAGES = f"(SELECT * FROM {_LIVE_MESSAGES} UNION ALL BY NAME SELECT * FROM {_STRICT_MESSAGES})"
CONFORMED = f"(SELECT * FROM {_LIVE_MESSAGES} WHERE reasons = '')"

CHECKOUT_MEDALLION_INGEST = f"""
SELECT message_id, {utc_date("publish_time")} AS publish_date, 'conformed' AS route, transaction_id, store_id,
    event_timestamp, try_cast(({json_string("event_timestamp")})[:10] AS DATE) AS business_date, total,
    items AS line_count
FROM {CONFORMED}
UNION ALL BY NAME
SELECT message_id, {utc_date("publish_time")} AS publish_date, 'dead_letter' AS route
FROM {_LIVE_MESSAGES} WHERE reasons <> ''"""

CHECKOUT_CONTRACT_GATE = f"""
SELECT message_id, reasons = '' AS is_valid, reasons, CASE WHEN is_valid THEN transaction_id END AS transaction_id
FROM {_STRICT_MESSAGES}"""

REJECTION_REASONS = f"""
SELECT topic, reason, count(*) AS message_count, min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM (SELECT topic, publish_time, unnest(string_split(reasons, ',')) AS reason FROM {_ALL_TOPIC_MESSAGES} WHERE reasons <> '')
GROUP BY ALL"""

DEDUP_REPLAYED_CHECKOUTS = f"""
SELECT {json_string("store_id")} AS store_id, {json_string("transaction_id")} AS transaction_id, message_id,
    publish_time
FROM {_MESSAGES} WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, transaction_id ORDER BY publish_time, message_id) = 1"""

INGEST_HEALTH_STREAM = f"""
SELECT topic, to_timestamp(epoch_us(publish_time) // 120000000 * 120) AS window_start, count(*) AS message_count,
    count(*) FILTER (reasons <> '') AS dead_letter_count, 100 * dead_letter_count / message_count AS dead_letter_pct,
    dead_letter_pct > 0.1 AS drift_alert,
    max(epoch_us(publish_time) - epoch_us(event_timestamp)) FILTER (reasons = '') / 1e6 AS max_lag_seconds,
    CASE WHEN max_lag_seconds > 60 THEN 'critical' WHEN max_lag_seconds > 15 THEN 'warning' ELSE 'ok' END AS lag_level
FROM {_ALL_TOPIC_MESSAGES} GROUP BY 1, 2"""

MERGE_SCHEMA_VERSIONS = f"""
SELECT message_id, CASE WHEN is_new THEN 2 ELSE 1 END AS schema_version, transaction_id, store_id, event_timestamp,
    total, CASE WHEN is_new THEN {json_string("sales_channel")} END AS sales_channel,
    CASE WHEN is_new THEN {json_boolean("e_receipt")} END AS e_receipt
FROM (SELECT *, schema_version = 2 AS is_new FROM {CONFORMED})"""

SALES_LINE_ITEM_LOAD = f"""
WITH firsts AS (
    SELECT *, {json_string("store_id")} AS store_id, json_extract(doc, '$.basket[*]') AS basket
    FROM {_STRICT_MESSAGES} WHERE reasons = ''
    QUALIFY row_number() OVER (PARTITION BY store_id, transaction_id ORDER BY publish_time, message_id) = 1)
SELECT store_id, transaction_id, line_item_id, {json_string("product_id", "line")} AS product_id,
    {json_number("quantity", "line", "INT")} AS quantity,
    {json_number("unit_price", "line", "DECIMAL(18, 2)")} AS unit_price,
    try_cast(quantity * unit_price::DECIMAL(28, 2) AS DECIMAL(18, 2)) AS line_total,
    {json_string("cashier_id")} AS cashier_id, {json_string("customer_id")} AS customer_id,
    event_timestamp AS transaction_timestamp, {_json_decimal("gross_total")} AS gross_amount,
    {_json_decimal("total_discount")} AS discount_amount, {json_string("payment.tender_type")} AS payment_method,
    'XXXX-XXXX-XXXX-' || right({json_string("payment.card_number")}, 4) AS card_number_masked
FROM (SELECT *, unnest(basket) AS line, generate_subscripts(basket, 1)::INT AS line_item_id FROM firsts)"""
