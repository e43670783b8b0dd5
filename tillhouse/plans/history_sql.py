"""DuckDB reference queries for the history jobs."""

from tillhouse.plans.shared_sql import CHECKOUTS, utc_date

TRANSACTION_HISTORY_LOAD = f"""
SELECT {utc_date("event_timestamp")} AS transaction_date, count(*) AS row_count,
    count(DISTINCT store_id) AS store_count, sum(subtotal_amount)::DECIMAL(18, 2) AS gross_amount,
    sum(discount)::DECIMAL(18, 2) AS discount_amount
FROM {CHECKOUTS} GROUP BY ALL"""

BOUNDED_HISTORY_SCAN = f"""
SELECT transaction_id, event_timestamp, store_id, cashier_id, payment_method, subtotal_amount, discount
FROM {CHECKOUTS} WHERE event_timestamp >= TIMESTAMPTZ '2026-08-12 00:00:00+00'"""

RETENTION_SWEEP = f"""
SELECT table_name, partition_day, count(*) AS row_count,
    CASE WHEN partition_day >= keep_from THEN 'kept' ELSE fate END AS action
FROM (
    SELECT 'pos_transactions', business_date, DATE '2026-09-04', 'deleted' FROM pos_transactions
    UNION ALL SELECT 'anomaly_alerts', {utc_date("alert_ts")}, DATE '2026-06-13', 'deleted' FROM anomaly_alerts
    UNION ALL SELECT 'pos_messages', {utc_date("publish_time")}, DATE '2026-06-13', 'archived' FROM pos_messages
) AS dated(table_name, partition_day, keep_from, fate)
GROUP BY ALL"""
