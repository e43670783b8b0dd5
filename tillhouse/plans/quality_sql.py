"""The data quality scans as DuckDB SQL. The profile query unions one SELECT per column."""

_NUMERIC_STATS = """min({0})::DOUBLE AS min_value, quantile_disc({0}, 0.25)::DOUBLE AS q1,
    quantile_disc({0}, 0.5)::DOUBLE AS median, quantile_disc({0}, 0.75)::DOUBLE AS q3, max({0})::DOUBLE AS max_value"""
_TIMESTAMP_STATS = "make_timestamptz(epoch_us(min({0}))) AS min_time, make_timestamptz(epoch_us(max({0}))) AS max_time"
_TEXT_STATS = """first({0} ORDER BY frequency DESC, {0}) FILTER ({0} IS NOT NULL) AS top_value,
    max(frequency) FILTER ({0} IS NOT NULL) AS top_count"""
_DISTINCT_COUNT = "count(DISTINCT {0}) AS distinct_count"

# Maps each SQL template of statistics to the columns it applies to, by table.
_PROFILED_COLUMNS = {
    f"{_DISTINCT_COUNT}, {_NUMERIC_STATS}": {
        "pos_transactions": """item_count total_quantity subtotal_amount discount tax_amount total label_order_anomaly
            label_cashier_promo_abuse""",
        "anomaly_alerts": "discount_pct risk_score",
        "store_inventory": "snapshot_id unit_price_usd cost_price_usd opening_qty shelf_qty backroom_qty",
    },
    f"{_DISTINCT_COUNT}, {_TIMESTAMP_STATS}": {
        "pos_transactions": "event_timestamp business_date publish_time",
        "anomaly_alerts": "alert_ts",
        "store_inventory": "counted_at",
    },
    f"{_DISTINCT_COUNT}, {_TEXT_STATS}": {
        "pos_transactions": """transaction_id store_id pos_terminal_id cashier_id customer_id customer_loyalty_tier
            payment_method payment_network card_bin currency promo_code_applied card_number""",
        "anomaly_alerts": "alert_id store_id alert_type alert_source transaction_id cashier_id",
        "store_inventory": "store_id item_id",
    },
    _DISTINCT_COUNT: {"pos_transactions": "is_contactless manual_discount_flag"},
    "NULL AS distinct_count": {"pos_transactions": "items"},
}

TABLE_PROFILE_SCAN = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, null_count / nullif(row_count, 0) AS null_ratio,
        {stats_template.format(column)}
    FROM (SELECT {column}, count(*) OVER (PARTITION BY {column}) AS frequency FROM {table})"""
    for stats_template, tables in _PROFILED_COLUMNS.items()
    for table, columns in tables.items()
    for column in columns.split()
)

TRANSACTION_QUALITY_SCAN = """
SELECT *, 100 * rows_passed / nullif(rows_evaluated, 0) AS passed_percent, rows_passed = rows_evaluated AS rule_passed
FROM (
    SELECT 'transaction_id_present', 'COMPLETENESS', 'Null Check', 'transaction_id', count(*), count(transaction_id)
    FROM pos_transactions
    UNION ALL
    SELECT 'total_adds_up', 'INTEGRITY', 'SQL Row Check', NULL, count(*),
        count(*) FILTER (total = subtotal_amount - discount + tax_amount)
    FROM pos_transactions
    UNION ALL
    SELECT 'lines_within_units', 'INTEGRITY', 'SQL Row Check', NULL, count(*),
        count(*) FILTER (item_count <= total_quantity)
    FROM pos_transactions
) AS verdicts(rule_name, rule_dimension, rule_type, rule_column, rows_evaluated, rows_passed)"""
