"""Declared schemas for all input tables, so jobs can skip schema inference from file footers."""

CHECKOUT_LINE_TYPE = """struct<line_seq int, item_id string, item_name string, category string, quantity int,
    unit_price double, item_discount double, serial_number string>"""

CHECKOUT_TYPES = {
    "transaction_id": "string",
    "event_timestamp": "timestamp",
    "business_date": "date",
    "store_id": "string",
    "pos_terminal_id": "string",
    "cashier_id": "string",
    "customer_id": "string",
    "customer_loyalty_tier": "string",
    "payment_method": "string",
    "payment_network": "string",
    "card_bin": "string",
    "is_contactless": "boolean",
    "currency": "string",
    "item_count": "bigint",
    "total_quantity": "bigint",
    "subtotal_amount": "decimal(18,2)",
    "discount": "decimal(18,2)",
    "tax_amount": "decimal(18,2)",
    "total": "decimal(18,2)",
    "promo_code_applied": "string",
    "manual_discount_flag": "boolean",
    "items": f"array<{CHECKOUT_LINE_TYPE}>",
}


def checkout_schema(*columns: str) -> str:
    """Return the DDL schema for the given checkout columns, or for all 22 if none are given."""
    return ", ".join(
        f"{name} {CHECKOUT_TYPES[name]}" for name in columns or CHECKOUT_TYPES
    )


SCHEMAS = {
    "pos_transactions": f"""{checkout_schema()}, card_number string, publish_time timestamp,
        label_order_anomaly int, label_cashier_promo_abuse int""",
    "bronze_pos_events": """message_id bigint, transaction_id string, store_id string, pos_terminal_id string,
        cashier_id string, customer_id string, customer_name string, payment_method string, event_timestamp string,
        business_date string, currency string, total_amount double, total_amount_usd double, items string,
        ingested_at timestamp""",
    "pos_messages": """message_id bigint, topic string, schema_version int, publish_time timestamp,
        message_key string, payload string""",
    "anomaly_alerts": """alert_id string, store_id string, alert_type string, alert_source string,
        transaction_id string, cashier_id string, discount_pct double, risk_score double, alert_ts timestamp""",
    "store_inventory": """snapshot_id bigint, store_id string, item_id string, unit_price_usd double,
        cost_price_usd double, opening_qty int, shelf_qty int, backroom_qty int, counted_at timestamp""",
    "store_nodes": """store_id string, store_name string, city string, country string, region string,
        manager_name string, overnight_cash_float_usd double, is_hub boolean""",
    "supplier_nodes": """supplier_id string, facility_name string, country string, city string,
        contact_email string, risk_score double, certified boolean""",
    "batch_lot_nodes": """batch_id string, item_id string, item_name string, unit_price_usd double,
        supplier_id string, manufacturing_date date, qa_inspection_status string, harmful_material_defect string,
        lot_size_units int, currency string, recall_status string""",
    "customer_nodes": """customer_id string, name string, loyalty_tier string, email string, phone_number string,
        preferred_store string, global_region string""",
    "supply_edges": """edge_id bigint, label string, source_id string, target_id string, batch_id string,
        edge_date date, qc_status string, quantity_shipped int, store_id string, transaction_id string,
        purchase_timestamp timestamp, serial_number string, unit_price_usd double, currency string,
        payment_method string, exposure_flag string""",
    "document_objects": "uri string, content_type string, size bigint, updated timestamp, text string",
    "agent_events": """event_id bigint, event_ts timestamp, session_id string, event_type string, agent string,
        status string, error_message string, content string""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
