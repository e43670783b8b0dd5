"""DuckDB SQL equivalents of the risk jobs, using the built-in scoring formulas as models."""

from tillhouse.plans.retail_sql import CASHIER_OVERRIDE_RATE
from tillhouse.plans.shared_sql import CHECKOUTS

_FEATURE_COLUMNS = "COLUMNS('^cashier_1h_')"
_MICROS_PER_MINUTE = 60_000_000


def scored_checkouts_sql(checkouts: str) -> str:
    """Build a subquery that adds rolling one-hour features and both models' risk scores to deduplicated checkouts."""
    return f"""(
    SELECT *,
        discount::DOUBLE / nullif(subtotal_amount, 0)::DOUBLE AS discount_pct,
        1 / (1 + exp(-(8 * coalesce(discount_pct, 0) + coalesce(total_quantity, 0) / 10 - 6))) AS order_risk,
        1 / (1 + exp(-(coalesce(cashier_1h_avg_discount_pct, 0) / 10 + 2 * cashier_1h_promo_rate
            + coalesce(manual_discount_flag, false)::INT - 5))) AS risk_score,
        CASE WHEN risk_score >= 0.7 THEN 'review' ELSE 'clear' END AS audit_status,
        store_id || '#' || cashier_id || '#' || (9223372036854775807 - epoch_us(event_timestamp)) AS row_key
    FROM (
        SELECT *,
            count(*) OVER last_hour AS cashier_1h_txn_count,
            count(*) FILTER (discount > 0) OVER last_hour AS cashier_1h_promo_count,
            cashier_1h_promo_count / cashier_1h_txn_count AS cashier_1h_promo_rate,
            count(*) FILTER (manual_discount_flag) OVER last_hour AS cashier_1h_manual_override_count,
            (sum(coalesce(discount, 0)) OVER last_hour)::DOUBLE AS cashier_1h_total_discount_usd,
            100 * cashier_1h_total_discount_usd / nullif(sum(subtotal_amount) OVER last_hour, 0)::DOUBLE
                AS cashier_1h_avg_discount_pct
        FROM {checkouts}
        WINDOW last_hour AS (
            PARTITION BY store_id, cashier_id ORDER BY epoch_us(event_timestamp) RANGE {60 * _MICROS_PER_MINUTE} PRECEDING)))"""


def _model_alerts_sql(
    id_prefix: str,
    alert_type: str,
    alert_source: str,
    score_column: str,
    checkouts: str,
) -> str:
    return f"""
    SELECT '{id_prefix}-' || epoch_us(event_timestamp) // 1000 || '-' || transaction_id AS alert_id, store_id,
        '{alert_type}' AS alert_type, '{alert_source}' AS alert_source, transaction_id, cashier_id, discount_pct,
        {score_column} AS risk_score, event_timestamp AS alert_ts
    FROM {scored_checkouts_sql(checkouts)} WHERE {score_column} >= 0.7"""


def consolidated_alerts_sql(checkouts: str) -> str:
    """Build a query that unions both models' alerts for deduplicated checkouts."""
    return f"""{_model_alerts_sql("ALT-ANOMALY", "order_anomaly", "order_anomaly_model", "order_risk", checkouts)}
    UNION ALL {_model_alerts_sql("ALT-ABUSE", "cashier_promo_abuse", "cashier_abuse_model", "risk_score", checkouts)}"""


_WINDOWED_CHECKOUTS = f"""(
    SELECT *, to_timestamp(minute * 60) AS window_start, to_timestamp(minute * 60 + 3600) AS window_end
    FROM (
        SELECT * EXCLUDE (items), epoch_us(event_timestamp) // {_MICROS_PER_MINUTE} - unnest(range(60)) AS minute
        FROM {CHECKOUTS}))"""
_WINDOW_TOTALS = """count(*) FILTER (manual_discount_flag) AS override_count,
    sum(coalesce(discount, 0))::DECIMAL(18, 2) AS discount_total"""

CONSOLIDATED_ALERT_BACKFILL = consolidated_alerts_sql(CHECKOUTS)
ORDER_ANOMALY_ALERT_STREAM = (
    f"SELECT * FROM ({CONSOLIDATED_ALERT_BACKFILL}) WHERE alert_type = 'order_anomaly'"
)

ROLLING_CASHIER_FEATURES = f"""
SELECT transaction_id, store_id, cashier_id, event_timestamp, {_FEATURE_COLUMNS} FROM {scored_checkouts_sql(CHECKOUTS)}"""

CASHIER_ABUSE_SCORING_STREAM = f"""
SELECT transaction_id, row_key, store_id, cashier_id, event_timestamp, {_FEATURE_COLUMNS}, risk_score, audit_status
FROM {scored_checkouts_sql(CHECKOUTS)}"""

LATEST_CASHIER_STATE = f"""
SELECT store_id, cashier_id, row_key, event_timestamp AS last_event_ts, {_FEATURE_COLUMNS}, risk_score, audit_status
FROM {scored_checkouts_sql(CHECKOUTS)} WHERE event_timestamp <= TIMESTAMPTZ '2026-09-11 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY store_id, cashier_id ORDER BY event_timestamp DESC, transaction_id DESC) = 1"""

LIVE_VS_BASELINE = f"""
SELECT store_id, cashier_id, last_event_ts, cashier_1h_promo_rate AS live_promo_rate,
    cashier_1h_manual_override_count / cashier_1h_txn_count AS live_override_rate, override_rate AS baseline_rate,
    100 * (live_promo_rate - baseline_rate) AS gap_points
FROM ({LATEST_CASHIER_STATE}) LEFT JOIN ({CASHIER_OVERRIDE_RATE}) USING (store_id, cashier_id)"""

_WINDOW_AGGREGATES = f"""
SELECT window_start, window_end, store_id, cashier_id, count(*) AS txn_count, {_WINDOW_TOTALS},
    override_count::DOUBLE AS overrides_per_hour
FROM {_WINDOWED_CHECKOUTS}"""

SLIDING_OVERRIDE_BACKFILL = f"{_WINDOW_AGGREGATES} GROUP BY 1, 2, 3, 4"

OVERRIDE_WINDOW_STREAM = f"""{_WINDOW_AGGREGATES}
WHERE epoch_us(publish_time) <= epoch_us(window_end) + {6 * _MICROS_PER_MINUTE} GROUP BY 1, 2, 3, 4"""

GATED_WINDOW_SCORING = f"""
SELECT window_start, store_id, cashier_id, {_WINDOW_TOTALS},
    CASE WHEN count(discount + subtotal_amount) = count(*) AND sum(subtotal_amount) > 0
        THEN 1 / (1 + exp(-(10 * discount_total::DOUBLE / sum(subtotal_amount)::DOUBLE + override_count / 4 - 5))) END
        AS anomaly_score,
    CASE WHEN anomaly_score IS NULL THEN 'FLAG_UNSCORED_PENDING_AUDIT' ELSE 'SCORED' END AS status
FROM {_WINDOWED_CHECKOUTS} GROUP BY 1, 2, 3 HAVING override_count > 5 OR discount_total > 500"""

CASHIER_CACHE_LOOKUP = f"""
SELECT key_prefix, row_key IS NOT NULL AS found, row_key, event_timestamp AS last_event_ts, {_FEATURE_COLUMNS}, risk_score,
    audit_status
FROM (SELECT DISTINCT store_id || '#' || cashier_id || '#' AS key_prefix FROM anomaly_alerts)
LEFT JOIN (SELECT * FROM {scored_checkouts_sql(CHECKOUTS)} WHERE event_timestamp >= TIMESTAMPTZ '2026-09-04 00:00:00+00')
    ON starts_with(row_key, key_prefix)
WHERE key_prefix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key_prefix ORDER BY row_key, transaction_id DESC) = 1"""
