"""DuckDB SQL equivalents of the retail reports."""

from tillhouse.plans.documents_sql import CURRENT_WARRANTIES, RAW_WARRANTY_DURATIONS
from tillhouse.plans.inventory_sql import CONFORM_RAW_TRANSACTIONS, STOCK_BASELINE
from tillhouse.plans.shared_sql import ALERTS, CHECKOUTS, CURRENT_STOCK, divide_half_up

CHECKOUT_LINES = f"""(
    SELECT * EXCLUDE (items), unnest(items) AS line, generate_subscripts(items, 1)::INT AS line_no FROM {CHECKOUTS})"""
_LAST_WEEK_ALERTS = (
    f"(SELECT * FROM {ALERTS} WHERE alert_ts >= TIMESTAMPTZ '2026-09-04 00:00:00+00')"
)
_NET_REVENUE = """count(*) AS total_transactions,
    sum(subtotal_amount - discount + tax_amount)::DECIMAL(18, 2) AS net_transaction_revenue,
    sum(total_quantity)::BIGINT AS total_units_sold"""

STORE_NET_REVENUE = f"""
SELECT store_id, {_NET_REVENUE} FROM {CHECKOUTS} WHERE business_date = DATE '2026-09-10'
GROUP BY ALL ORDER BY net_transaction_revenue DESC NULLS LAST, store_id LIMIT 20"""

PAYMENT_BREAKDOWN = f"""
SELECT business_date, payment_method, {_NET_REVENUE} FROM {CHECKOUTS} WHERE total > 0 GROUP BY ALL"""

STORE_SNAPSHOT = f"""
SELECT store_id, item_id, store_name, on_hand AS units_on_hand, coalesce(taken, 0)::DECIMAL(18, 2) AS gross_revenue,
    coalesce(checkouts, 0) AS transaction_count
FROM ({STOCK_BASELINE}) LEFT JOIN (
    SELECT store_id, sum(total) AS taken, count(*) AS checkouts FROM {CHECKOUTS}
    WHERE business_date = DATE '2026-09-10' GROUP BY ALL) USING (store_id)"""

GROSS_MARGIN = f"""
SELECT sold.store_id, line.category,
    sum(line.quantity * line.unit_price::VARCHAR::DECIMAL(18, 2)
        - coalesce(line.item_discount::VARCHAR::DECIMAL(18, 2), 0))::DECIMAL(18, 2) AS revenue,
    sum(line.quantity * cost_price_usd::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS cost_of_goods,
    (revenue - cost_of_goods)::DOUBLE / nullif(revenue, 0)::DOUBLE AS gross_margin
FROM {CHECKOUT_LINES} AS sold JOIN {CURRENT_STOCK} AS stock ON stock.store_id = sold.store_id AND stock.item_id = line.item_id
WHERE cost_price_usd IS NOT NULL AND line.quantity IS NOT NULL AND line.unit_price IS NOT NULL
GROUP BY 1, 2"""

WARRANTY_LOOKUP = f"""
SELECT transaction_id, line_no, business_date, customer_loyalty_tier, store_id, payment_method, product_id,
    line.item_name AS product_name, line.unit_price, warranty_duration_months, service_level, coverage_scope_details,
    exclusions_and_limitations, official_retailer_guarantee_and_sla, support_url
FROM {CHECKOUT_LINES} JOIN {CURRENT_WARRANTIES} ON product_id = line.item_id WHERE transaction_id = 'TXN-20260910-100000000'"""

WARRANTY_STATUS = f"""
SELECT transaction_id, line_no, customer_id, business_date, store_id, payment_method, product_id,
    warranty_duration_months, date_diff('month', business_date, DATE '2026-09-10')::INT AS elapsed_months,
    CASE WHEN elapsed_months <= warranty_duration_months THEN 'COVERED' ELSE 'EXPIRED' END AS warranty_status,
    support_url, source_pdf_uri
FROM {CHECKOUT_LINES} JOIN {CURRENT_WARRANTIES} ON product_id = line.item_id"""

TOP_PROMO_OFFENDERS = f"""
SELECT row_number() OVER (ORDER BY alert_count DESC, avg_risk_score DESC, store_id, cashier_id NULLS LAST)::INT
    AS offender_rank, *
FROM (
    SELECT store_id, cashier_id, count(*) AS alert_count,
        {divide_half_up("sum(round(risk_score * 1e12)::HUGEINT)", "count(*)::HUGEINT * 1000000000000", 4)} AS avg_risk_score,
        max(risk_score) AS max_risk_score, max(alert_ts) AS latest_alert_ts
    FROM {_LAST_WEEK_ALERTS} WHERE alert_type = 'cashier_promo_abuse' GROUP BY ALL)
ORDER BY offender_rank LIMIT 20"""

TOP_OFFENDER_AUDIT = f"""
SELECT transaction_id, cashier_id, alert_count, store_id, event_timestamp, payment_method, discount, total,
    'XXXX-XXXX-XXXX-' || right(card_number, 4) AS masked_card_number
FROM {CHECKOUTS}
JOIN (SELECT cashier_id, alert_count FROM ({TOP_PROMO_OFFENDERS}) WHERE offender_rank = 1) USING (cashier_id)"""

CASHIER_OVERRIDE_RATE = f"""
SELECT store_id, cashier_id, count(*) AS alert_count,
    count(*) FILTER (alert_type = 'cashier_promo_abuse') AS promo_abuse_count,
    promo_abuse_count / alert_count AS override_rate
FROM {_LAST_WEEK_ALERTS} GROUP BY 1, 2"""

CASHIER_CHECKOUT_LOG = f"""
SELECT cashier_id,
    row_number() OVER (PARTITION BY cashier_id ORDER BY event_ts NULLS LAST, transaction_id)::INT AS log_position,
    transaction_id, event_ts, store_id, pos_terminal_id, payment_method, total_amount_usd
FROM ({CONFORM_RAW_TRANSACTIONS}) WHERE cashier_id IS NOT NULL QUALIFY log_position <= 10"""

ALERT_COUNTS = f"""
SELECT store_id, alert_type, alert_source, count(*) AS alert_count,
    count(*) FILTER (alert_ts >= TIMESTAMPTZ '2026-09-10 00:00:00+00') AS last_24h_count
FROM {ALERTS} GROUP BY ALL"""

LATEST_ACTIVITY = f"""
SELECT feed,
    row_number() OVER (
        PARTITION BY feed ORDER BY event_ts DESC, record_id, transaction_id, store_id, cashier_id NULLS LAST)::INT
        AS recency,
    * EXCLUDE (feed)
FROM (
    SELECT 'transactions' AS feed, transaction_id AS record_id, event_timestamp AS event_ts, transaction_id, store_id,
        cashier_id
    FROM {CHECKOUTS}
    UNION ALL
    SELECT 'alerts', alert_id, alert_ts, transaction_id, store_id, cashier_id FROM {ALERTS})
QUALIFY recency <= 5"""

RETURN_WARRANTY_TRIAGE = f"""
WITH lines AS {CHECKOUT_LINES}
SELECT returned.transaction_id, returned.line_no, returned.customer_id, returned.line.item_id,
    bought.transaction_id AS purchase_transaction_id,
    date_diff('month', bought.business_date, returned.business_date)::INT AS elapsed_months,
    CASE WHEN printed_duration = 'one year' THEN 12 ELSE terms.warranty_duration_months END AS warranty_duration_months,
    source_pdf_uri,
    CASE WHEN purchase_transaction_id IS NULL THEN 'NO_PURCHASE' WHEN source_pdf_uri IS NULL THEN 'NO_CERTIFICATE'
        WHEN elapsed_months <= if(printed_duration = 'one year', 12, terms.warranty_duration_months) THEN 'COVERED'
        ELSE 'EXPIRED' END AS verdict
FROM lines AS returned
LEFT JOIN lines AS bought ON bought.customer_id = returned.customer_id AND bought.customer_id <> 'GUEST'
    AND bought.line.item_id = returned.line.item_id AND bought.line.quantity > 0
    AND bought.event_timestamp < returned.event_timestamp
LEFT JOIN {CURRENT_WARRANTIES} AS terms ON product_id = returned.line.item_id
LEFT JOIN {RAW_WARRANTY_DURATIONS} USING (source_pdf_uri)
WHERE returned.line.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY returned.transaction_id, returned.line_no
    ORDER BY bought.event_timestamp DESC, bought.transaction_id DESC) = 1"""
