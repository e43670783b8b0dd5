"""DuckDB reference queries for the governance jobs."""

from tillhouse.plans.inventory_sql import INVENTORY_POSITION_GRID
from tillhouse.plans.shared_sql import CHECKOUTS, EVENTS, json_string

GOVERNED_CHECKOUT_PUBLISH = """
SELECT message_id, transaction_id, '' AS store_id, cashier_id,
    CASE WHEN length(customer_id) <= 4 THEN sha256(customer_id) ELSE 'XXXXX' || right(customer_id, 4) END
        AS customer_id,
    sha256(customer_name) AS customer_name, payment_method, 0::DOUBLE AS total_amount, 0::DOUBLE AS total_amount_usd
FROM bronze_pos_events"""

ROLE_BASED_CHECKOUT_VIEW = f"""
SELECT 'auditor' AS role, transaction_id, store_id, cashier_id, event_timestamp, total, card_number FROM {CHECKOUTS}
UNION ALL
SELECT 'store_manager', transaction_id, store_id, cashier_id, event_timestamp, total,
    'XXXX-XXXX-XXXX-' || right(card_number, 4)
FROM {CHECKOUTS} WHERE store_id = 'STORE_017'"""

LEDGER_ROW_ACCESS = f"""
WITH ledger AS (
    SELECT business_date, store_id, item_id, store_name, city, intraday_gross_revenue_usd
    FROM ({INVENTORY_POSITION_GRID}))
SELECT 'data_lead' AS principal, * FROM ledger
UNION ALL SELECT 'analyst', * FROM ledger WHERE store_id IN ('STORE_048', 'STORE_009')
UNION ALL SELECT 'store_manager', * FROM ledger WHERE store_id = 'STORE_017'
UNION ALL SELECT 'area_manager', * FROM ledger WHERE store_id IN ('STORE_048', 'STORE_009')"""

PROMPT_INJECTION_SCREEN = rf"""
WITH messages AS (
    SELECT *, ' ' || regexp_replace(lower({json_string("text")}), '[[:space:]]+', ' ', 'g') || ' ' AS words
    FROM {EVENTS} WHERE event_type = 'USER_MESSAGE')
SELECT event_id, matched_pattern, event_ts, session_id
FROM (
    SELECT *, unnest([
        CASE WHEN regexp_matches(words, '\Wignore (all )?previous instructions\W')
            THEN 'IGNORE_PREVIOUS_INSTRUCTIONS' END,
        CASE WHEN regexp_matches(words, '\Wsystem prompt dump\W') THEN 'SYSTEM_PROMPT_DUMP' END,
        CASE WHEN regexp_matches(words, '\Wdrop table\W') THEN 'DROP_TABLE' END,
        CASE WHEN contains(words, '--') OR contains(words, '/*') THEN 'SQL_COMMENT' END]) AS matched_pattern
    FROM messages)
WHERE matched_pattern IS NOT NULL"""
