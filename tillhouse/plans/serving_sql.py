"""DuckDB SQL equivalents of the serving jobs."""

from tillhouse.plans.ingestion_sql import CONFORMED
from tillhouse.plans.retail_sql import CHECKOUT_LINES
from tillhouse.plans.risk_sql import scored_checkouts_sql
from tillhouse.plans.shared_sql import CHECKOUTS, CURRENT_STOCK

_ROW_KEY = "store_id || '#' || transaction_id AS row_key"

# Salt bucket per store: the standard CRC-32 of its ID (bitwise, reflected polynomial 0xEDB88320), modulo 16.
_SALT_BUCKETS = """(
    SELECT store_id, (xor(list_reduce(
            [(('0x' || bytes[bit // 8 * 2 + 1:bit // 8 * 2 + 2])::BIGINT >> (bit % 8)) & 1
                FOR bit IN range(4 * length(bytes))],
            lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384), 4294967295), 4294967295) % 16)::INT
        AS bucket
    FROM (SELECT DISTINCT store_id, hex(encode(store_id)) AS bytes FROM pos_transactions))"""


def _latest_alert_sql(alert_type: str) -> str:
    return f"""(
    SELECT {_ROW_KEY}, 1 AS is_{alert_type}, alert_id AS {alert_type}_alert_id, risk_score AS {alert_type}_risk_score,
        alert_ts AS {alert_type}_alert_ts
    FROM anomaly_alerts WHERE alert_type = '{alert_type}'
    QUALIFY row_number() OVER (
        PARTITION BY store_id, transaction_id ORDER BY alert_ts DESC, risk_score DESC, alert_id DESC) = 1)"""


ENRICHED_TRANSACTION_EXPORT = f"""
SELECT row_key, present IS NOT NULL AS has_transaction, * EXCLUDE (row_key, present)
FROM (SELECT {_ROW_KEY}, true AS present, event_timestamp, cashier_id, total::DOUBLE AS total FROM {CHECKOUTS})
FULL JOIN {_latest_alert_sql("order_anomaly")} USING (row_key)
FULL JOIN {_latest_alert_sql("cashier_promo_abuse")} USING (row_key)"""

SERVING_PREFIX_LOOKUP = f"""
SELECT row_key, has_transaction, event_timestamp, cashier_id, total, is_order_anomaly, is_cashier_promo_abuse
FROM ({ENRICHED_TRANSACTION_EXPORT}) WHERE starts_with(row_key, 'STORE_017#TXN-20260910-') ORDER BY row_key LIMIT 20"""

RECENT_FLAGGED_TRANSACTIONS = f"""
SELECT row_key, transaction_id, event_timestamp, cashier_id, promo_code_applied, manual_discount_flag,
    is_order_anomaly, order_anomaly_risk_score, is_cashier_promo_abuse, cashier_promo_abuse_risk_score
FROM (SELECT {_ROW_KEY}, * FROM {CHECKOUTS} WHERE event_timestamp >= TIMESTAMPTZ '2026-09-10 23:50:00+00')
LEFT JOIN {_latest_alert_sql("order_anomaly")} USING (row_key)
LEFT JOIN {_latest_alert_sql("cashier_promo_abuse")} USING (row_key)
WHERE is_order_anomaly = 1 OR is_cashier_promo_abuse = 1"""

DEDUPLICATED_MESSAGES = f"""(
    SELECT * FROM {CONFORMED}
    QUALIFY row_number() OVER (PARTITION BY store_id, transaction_id ORDER BY publish_time, message_id) = 1)"""

CHECKOUT_STREAM_TO_SERVING = f"""
SELECT {_ROW_KEY}, event_timestamp, cashier_id,
    CASE WHEN order_risk >= 0.7 THEN 1 END AS is_order_anomaly,
    CASE WHEN order_risk >= 0.7 THEN order_risk END AS order_anomaly_risk_score,
    CASE WHEN risk_score >= 0.7 THEN 1 END AS is_cashier_promo_abuse,
    CASE WHEN risk_score >= 0.7 THEN risk_score END AS cashier_promo_abuse_risk_score
FROM {scored_checkouts_sql(DEDUPLICATED_MESSAGES)}"""


def units_sold_since(start_date: str) -> str:
    """Build a subquery of net ``units`` sold per store and item, from ``start_date`` through the reporting day."""
    return f"""(
    SELECT store_id, line.item_id, sum(line.quantity) AS units FROM {CHECKOUT_LINES}
    WHERE business_date BETWEEN DATE '{start_date}' AND DATE '2026-09-10' GROUP BY ALL)"""


AVAILABLE_TO_PROMISE_STREAM = f"""
SELECT store_id, item_id, on_hand AS base_on_hand, coalesce(shipped, 0)::BIGINT AS receipts,
    coalesce(units, 0)::BIGINT AS units_sold, base_on_hand + receipts - units_sold - 3 AS available_to_promise
FROM {CURRENT_STOCK}
LEFT JOIN (
    SELECT target_id AS store_id, item_id, sum(quantity_shipped) AS shipped
    FROM supply_edges JOIN batch_lot_nodes USING (batch_id)
    WHERE label = 'SHIPPED' AND edge_date = DATE '2026-09-10' GROUP BY 1, 2) USING (store_id, item_id)
LEFT JOIN {units_sold_since("2026-09-10")} USING (store_id, item_id)"""

OVERSELL_ALERT_STREAM = f"""
SELECT transaction_id, item_id, store_id, event_timestamp, units, base_on_hand, receipts,
    (base_on_hand + receipts - 3
        - sum(units) OVER (PARTITION BY store_id, item_id ORDER BY event_timestamp, transaction_id))::BIGINT
        AS available_after
FROM (
    SELECT transaction_id, line.item_id, store_id, event_timestamp, coalesce(sum(line.quantity), 0)::BIGINT AS units
    FROM {CHECKOUT_LINES} WHERE business_date = DATE '2026-09-10' GROUP BY ALL)
JOIN ({AVAILABLE_TO_PROMISE_STREAM}) USING (store_id, item_id)
QUALIFY units > 0 AND available_after < 0"""

SALTED_SERVING_ROWS = f"""
SELECT transaction_id, printf('%02x', bucket) AS salt,
    concat_ws('#', salt, 'STORE', store_id, 'CASHIER', cashier_id, 'TS',
        9223372036854775807 - epoch_us(event_timestamp)) AS row_key,
    total
FROM {CHECKOUTS} JOIN {_SALT_BUCKETS} USING (store_id)"""

SALT_BALANCE = f"""
WITH counts AS (
    SELECT bucket::INT AS bucket, count(DISTINCT store_id) AS store_count, count(transaction_id) AS transaction_count
    FROM range(16) AS every(bucket) LEFT JOIN ({CHECKOUTS} JOIN {_SALT_BUCKETS} USING (store_id)) USING (bucket) GROUP BY 1),
centred AS (SELECT *, avg(store_count) OVER () AS mean_stores FROM counts)
SELECT *, stddev_pop(store_count) OVER () AS stddev_stores, min(store_count) OVER () AS min_stores,
    max(store_count) OVER () AS max_stores,
    sum(pow(store_count - mean_stores, 2) / nullif(mean_stores, 0)) OVER () AS chi_square
FROM centred"""
