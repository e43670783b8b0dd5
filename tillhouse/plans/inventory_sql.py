"""The inventory reconciliation jobs as DuckDB SQL. The ledger is computed by brute force over every time slot."""

from tillhouse.plans.shared_sql import CURRENT_STOCK, divide_half_up, utc_date

_REPORTING_DATE_FILTER = "BETWEEN DATE '2025-01-01' AND DATE '2026-09-10'"


def _transactions_sql(source: str, date_filter: str = _REPORTING_DATE_FILTER) -> str:
    return rf"""(
    WITH newest AS (
        SELECT * FROM {source}
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST, message_id DESC) = 1),
    timed AS (
        SELECT *, try_cast(CASE
            WHEN regexp_full_match(event_timestamp, '\d{{4}}-\d\d-\d\d[T ][0-9:.]+') THEN event_timestamp || '+00'
            WHEN regexp_full_match(event_timestamp, '\d{{4}}-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)') THEN event_timestamp
            END AS TIMESTAMPTZ) AS event_ts
        FROM newest WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL),
    typed AS (
        SELECT * REPLACE (
            coalesce(try_strptime(business_date, '%Y-%m-%d')::DATE, {utc_date("event_ts")}) AS business_date,
            from_json(CASE WHEN json_valid(items) THEN items END, '[{{"item_id": "VARCHAR", "quantity": "INT"}}]')
                AS items)
        FROM timed)
    SELECT * FROM typed WHERE business_date {date_filter})"""


def _revenue_sql(source: str, date_filter: str = _REPORTING_DATE_FILTER) -> str:
    return f"""
    SELECT business_date, store_id,
        round(sum(coalesce(total_amount_usd, 0)::DECIMAL(28, 8)), 2)::DOUBLE AS intraday_gross_revenue_usd
    FROM {_transactions_sql(source, date_filter)} GROUP BY ALL"""


def _units(source: str, date_filter: str = _REPORTING_DATE_FILTER) -> str:
    return f"""
    SELECT business_date, store_id, line.item_id, greatest(sum(line.quantity), 0)::BIGINT AS daily_units
    FROM (SELECT business_date, store_id, unnest(items) AS line FROM {_transactions_sql(source, date_filter)})
    WHERE line.item_id IS NOT NULL GROUP BY ALL"""


STOCK_BASELINE = f"""
SELECT store_id, item_id, unit_price_usd, opening_qty, shelf_qty, backroom_qty, on_hand, store_name, city
FROM {CURRENT_STOCK} JOIN store_nodes USING (store_id)"""


def _grid_sql(source: str, date_filter: str = _REPORTING_DATE_FILTER) -> str:
    return f"""(
    WITH revenue AS ({_revenue_sql(source, date_filter)})
    SELECT * REPLACE (
        coalesce(intraday_gross_revenue_usd, 0) AS intraday_gross_revenue_usd, coalesce(daily_units, 0) AS daily_units)
    FROM (SELECT *, unnest((SELECT list(DISTINCT business_date) FROM revenue)) AS business_date FROM ({STOCK_BASELINE}))
    LEFT JOIN revenue USING (business_date, store_id)
    LEFT JOIN ({_units(source, date_filter)}) USING (business_date, store_id, item_id))"""


def _slots(relation: str, partition_by: str) -> str:
    return f"""(
    SELECT *, sum(slot_demand) OVER (PARTITION BY {partition_by} ORDER BY slot) AS burned
    FROM (
        SELECT *, slot // 12 AS hour,
            daily_units * ((1.85 * pow(cos((slot // 12 - 17) * pi() / 12), 4) + 0.15) / 0.84375) / 288 AS slot_demand
        FROM (SELECT *, unnest(range(288))::INT AS slot FROM {relation})))"""


def ledger_sql(source: str, date_filter: str = _REPORTING_DATE_FILTER) -> str:
    """Build the ledger query over ``source``, a relation with the landing table's schema."""
    return f"""
    WITH grid AS {_grid_sql(source, date_filter)},
    outs AS (
        SELECT on_hand, daily_units, min(slot) FILTER (on_hand - burned <= 3 + 1e-9) AS out_slot
        FROM {_slots("(SELECT DISTINCT on_hand, daily_units FROM grid)", "on_hand, daily_units")} GROUP BY ALL)
    SELECT business_date, store_id, store_name, city, item_id, unit_price_usd, opening_qty, shelf_qty, backroom_qty,
        intraday_gross_revenue_usd,
        coalesce({divide_half_up("out_slot", "12", 1)}, {divide_half_up("24 * on_hand", "daily_units", 1)})
            AS est_cover_hours_remaining,
        CASE WHEN est_cover_hours_remaining <= 6 THEN 'CRITICAL BURN SPIKE - STOCKOUT RISK'
            WHEN est_cover_hours_remaining <= 12 THEN 'MONITOR VELOCITY'
            ELSE 'RECONCILED NORMAL HEALTH' END AS reconciliation_status
    FROM grid JOIN outs USING (on_hand, daily_units)"""


def status_summary_sql(source: str) -> str:
    """Build the query that aggregates the output of ``ledger_sql`` by status."""
    cover_tenths_sum = "sum(round(10 * est_cover_hours_remaining)::BIGINT)"
    cover_count = "count(est_cover_hours_remaining)"
    return f"""
    SELECT reconciliation_status, count(*) AS record_count,
        sum(intraday_gross_revenue_usd::DECIMAL(18, 2))::DOUBLE AS total_revenue_usd,
        {divide_half_up(cover_tenths_sum, f"10 * {cover_count}", 1)} AS avg_cover_hours
    FROM ({ledger_sql(source)}) GROUP BY ALL"""


_LANDING_TABLE = "bronze_pos_events"

NIGHTLY_INVENTORY_RECONCILIATION = ledger_sql(_LANDING_TABLE)
LEDGER_REFRESH_STREAM = ledger_sql(_LANDING_TABLE, "IS NOT NULL")
LEDGER_STATUS_SUMMARY = status_summary_sql(_LANDING_TABLE)
STORE_DAILY_REVENUE = _revenue_sql(_LANDING_TABLE)
ITEM_DAILY_UNITS = _units(_LANDING_TABLE)

CONFORM_RAW_TRANSACTIONS = f"""
SELECT transaction_id, message_id, store_id, pos_terminal_id, cashier_id, payment_method, event_ts, business_date,
    total_amount_usd, coalesce(len(items), 0)::INT AS line_count,
    coalesce(list_sum([line.quantity FOR line IN items]), 0)::BIGINT AS units
FROM {_transactions_sql(_LANDING_TABLE)}"""

INVENTORY_POSITION_GRID = f"""
SELECT business_date, store_id, item_id, store_name, city, on_hand, intraday_gross_revenue_usd, daily_units
FROM {_grid_sql(_LANDING_TABLE)}"""

DEPLETION_AUDIT_TRAIL = f"""
SELECT business_date, store_id, item_id, slot, hour, slot_demand, burned,
    CASE WHEN on_hand - burned < 1e-9 THEN 0 ELSE on_hand - burned END AS projected_on_hand,
    projected_on_hand <= 3 + 1e-9 AS is_out,
    sha256(business_date || '~' || store_id || '~' || item_id || '|' || slot || '#s0') AS audit_hash
FROM {_slots(f"(SELECT * FROM {_grid_sql(_LANDING_TABLE)} WHERE business_date = DATE '2026-09-10')", "store_id, item_id")}"""

STOCKOUT_RISK = f"""
SELECT business_date, store_id, store_name, city, item_id, shelf_qty, backroom_qty,
    shelf_qty::BIGINT + backroom_qty AS total_on_hand_inventory, intraday_gross_revenue_usd, est_cover_hours_remaining,
    reconciliation_status
FROM ({NIGHTLY_INVENTORY_RECONCILIATION}) WHERE est_cover_hours_remaining < 20
ORDER BY intraday_gross_revenue_usd DESC, est_cover_hours_remaining, business_date DESC, store_id, item_id LIMIT 20"""

INVENTORY_GLOSSARY_METRICS = f"""
SELECT business_date, store_id, item_id, shelf_qty::BIGINT + backroom_qty AS total_on_hand,
    100 * shelf_qty::BIGINT / nullif(total_on_hand, 0) AS shelf_stock_ratio,
    12 * total_on_hand / nullif(daily_units, 0) AS cover_hours,
    CASE WHEN cover_hours <= 6 THEN 'CRITICAL_BURN_SPIKE' WHEN cover_hours <= 12 THEN 'MONITOR_VELOCITY' END
        AS risk_band
FROM {_grid_sql(_LANDING_TABLE)}"""
