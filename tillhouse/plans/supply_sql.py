"""DuckDB SQL equivalents of the supply graph jobs."""

from tillhouse.plans.retail_sql import CHECKOUT_LINES
from tillhouse.plans.serving_sql import AVAILABLE_TO_PROMISE_STREAM, units_sold_since
from tillhouse.plans.shared_sql import divide_half_up

_PRODUCTION_JOIN = """supplier_nodes AS supplier
JOIN supply_edges AS produced ON produced.label = 'PRODUCED' AND produced.source_id = supplier.supplier_id
JOIN batch_lot_nodes AS lot ON lot.batch_id = produced.target_id"""
_SALES_JOIN = """JOIN supply_edges AS sale ON sale.label = 'SOLD' AND sale.source_id = lot.batch_id
JOIN customer_nodes AS customer ON customer.customer_id = sale.target_id"""
_SHIPMENT_LEGS = """(
    SELECT batch_id, edge_id, source_id, target_id, is_hub
    FROM supply_edges JOIN store_nodes ON store_nodes.store_id = target_id
    WHERE label = 'SHIPPED' AND batch_id IN (SELECT batch_id FROM batch_lot_nodes))"""

TABLE_CENSUS = """
SELECT 'supplier_nodes' AS table_name, count(*) AS row_count FROM supplier_nodes
UNION ALL SELECT 'batch_lot_nodes', count(*) FROM batch_lot_nodes
UNION ALL SELECT 'store_nodes', count(*) FROM store_nodes
UNION ALL SELECT 'customer_nodes', count(*) FROM customer_nodes
UNION ALL SELECT 'produced_edges', count(*) FROM supply_edges WHERE label = 'PRODUCED'
UNION ALL SELECT 'shipped_edges', count(*) FROM supply_edges WHERE label = 'SHIPPED'
UNION ALL SELECT 'sold_edges', count(*) FROM supply_edges WHERE label = 'SOLD'"""

SUPPLY_GRAPH_LOAD = """
WITH nodes(kind, id, name) AS (
    SELECT 'Supplier', supplier_id, facility_name FROM supplier_nodes
    UNION ALL SELECT 'BatchLot', batch_id, item_name FROM batch_lot_nodes
    UNION ALL SELECT 'Store', store_id, store_name FROM store_nodes
    UNION ALL SELECT 'Customer', customer_id, name FROM customer_nodes)
SELECT edge_id, label, source.kind AS source_kind, source_id, source.name AS source_name, target.kind AS target_kind,
    target_id, target.name AS target_name
FROM supply_edges JOIN nodes AS source ON source.id = source_id JOIN nodes AS target ON target.id = target_id
WHERE concat_ws(' ', source.kind, label, target.kind)
    IN ('Supplier PRODUCED BatchLot', 'BatchLot SOLD Customer', 'BatchLot SHIPPED Store', 'Store SHIPPED Store')
QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY source.kind) = 1"""

RECALL_TRACEABILITY_360 = f"""
SELECT produced.edge_id AS produced_edge_id, sale.edge_id AS sale_edge_id, sale.transaction_id, sale.serial_number,
    sale.purchase_timestamp, sale.unit_price_usd, sale.currency, sale.store_id, lot.batch_id, item_id, item_name,
    manufacturing_date, qa_inspection_status, harmful_material_defect, recall_status, supplier.supplier_id,
    facility_name, supplier.country AS supplier_country, risk_score, certified, customer_id,
    customer.name AS customer_name, loyalty_tier, email, phone_number, global_region, store_name,
    store.city AS store_city, store.country AS store_country, store.region AS store_region,
    qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL' OR recall_status LIKE '%RECALL%'
        OR sale.exposure_flag IN ('TRUE', 'CONTAMINATED_HARMFUL') AS is_active_recall,
    CASE WHEN risk_score >= 0.75 THEN 'CRITICAL_HIGH_RISK' WHEN risk_score >= 0.30 THEN 'MODERATE_RISK'
        ELSE 'LOW_RISK' END AS supplier_risk_category
FROM {_PRODUCTION_JOIN} {_SALES_JOIN} LEFT JOIN store_nodes AS store ON store.store_id = sale.store_id"""

ACTIVE_RECALL_DISPATCH = f"""
SELECT produced_edge_id, sale_edge_id, batch_id, transaction_id, serial_number, purchase_timestamp, item_name,
    customer_id, customer_name, loyalty_tier, email, phone_number, store_id, store_name, store_city, store_country,
    supplier_risk_category
FROM ({RECALL_TRACEABILITY_360}) WHERE is_active_recall"""

LOT_QUARANTINE_LIST = f"""
SELECT batch_id, item_id, recall_status, count(DISTINCT sale_edge_id) AS recalled_units,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT store_id) AS store_count,
    max(risk_score) AS max_supplier_risk
FROM ({RECALL_TRACEABILITY_360}) WHERE is_active_recall AND supplier_risk_category = 'CRITICAL_HIGH_RISK'
GROUP BY ALL"""

RECALL_CONTACT_LEDGER = f"""
SELECT edge_id AS sale_edge_id, lot.batch_id, harmful_material_defect, item_name, lot.unit_price_usd, customer_id,
    name AS customer_name, global_region, email, phone_number, store_id, transaction_id, purchase_timestamp,
    serial_number
FROM batch_lot_nodes AS lot {_SALES_JOIN} WHERE qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL'"""

VIP_RECALL_TRIAGE = f"""
SELECT produced.edge_id AS produced_edge_id, sale.edge_id AS sale_edge_id, customer_id, name AS customer_name,
    loyalty_tier, email, phone_number, global_region, lot.batch_id, item_id, item_name, harmful_material_defect,
    recall_status, sale.serial_number, sale.transaction_id, sale.purchase_timestamp, supplier.supplier_id,
    facility_name, risk_score
FROM {_PRODUCTION_JOIN} {_SALES_JOIN}
WHERE risk_score >= 0.75 AND loyalty_tier IN ('PLATINUM', 'GOLD')
    AND (qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL' OR recall_status LIKE '%RECALL%'
        OR sale.exposure_flag = 'CONTAMINATED_HARMFUL')"""

SUPPLIER_BLAST_RADIUS = f"""
WITH exposed AS (SELECT * FROM ({RECALL_TRACEABILITY_360}) WHERE risk_score >= 0.75)
SELECT own.sale_edge_id AS index_sale_edge_id, own.produced_edge_id AS index_produced_edge_id,
    other.produced_edge_id AS secondary_produced_edge_id, other.sale_edge_id AS secondary_sale_edge_id,
    own.batch_id AS index_batch_id, supplier_id, own.facility_name, own.risk_score,
    other.batch_id AS secondary_batch_id, other.customer_id AS secondary_customer_id, other.customer_name,
    other.loyalty_tier, other.email, other.phone_number
FROM exposed AS own JOIN exposed AS other USING (supplier_id)
WHERE own.customer_id = 'CUST_00001' AND other.customer_id <> own.customer_id"""

EXACT_CO_EXPOSURE = f"""
WITH exposed AS (SELECT DISTINCT customer_id, supplier_id FROM ({RECALL_TRACEABILITY_360}) WHERE risk_score >= 0.75)
SELECT own.customer_id, count(DISTINCT supplier_id) AS risky_supplier_count,
    count(DISTINCT other.customer_id) - 1 AS co_exposed_customers
FROM exposed AS own JOIN exposed AS other USING (supplier_id) GROUP BY ALL"""

RECALL_EXPOSURE_CLUSTERS = f"""
WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, batch_id FROM ({RECALL_CONTACT_LEDGER}) WHERE customer_id <> 'GUEST'),
links AS (
    SELECT DISTINCT one.batch_id, other.batch_id AS linked FROM bought AS one JOIN bought AS other USING (customer_id)),
reach AS (
    SELECT batch_id, linked FROM links
    UNION SELECT reach.batch_id, links.linked FROM reach JOIN links ON links.batch_id = reach.linked)
SELECT DISTINCT customer_id, cluster_id,
    count(DISTINCT customer_id) OVER (PARTITION BY cluster_id) AS cluster_customers,
    count(DISTINCT batch_id) OVER (PARTITION BY cluster_id) AS cluster_lots
FROM bought JOIN (SELECT batch_id, min(linked) AS cluster_id FROM reach GROUP BY ALL) USING (batch_id)"""

RECALLED_SERIAL_INTERCEPT_STREAM = f"""
SELECT sold.transaction_id, line_no, line.serial_number, min(batch_id) AS batch_id, event_timestamp, sold.store_id,
    pos_terminal_id
FROM {CHECKOUT_LINES} AS sold JOIN ({ACTIVE_RECALL_DISPATCH}) AS recalled
    ON recalled.serial_number = line.serial_number AND purchase_timestamp < event_timestamp
GROUP BY ALL"""

SUPPLIER_SCORECARD = f"""
SELECT supplier.supplier_id, facility_name, country, risk_score, count(*) AS total_lots_produced,
    count(*) FILTER (qa_inspection_status = 'PASSED_CLEAN') AS passed_clean_lots,
    count(*) FILTER (qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL') AS flagged_harmful_lots,
    {divide_half_up("100 * flagged_harmful_lots", "total_lots_produced", 2)} AS defect_rate_pct
FROM {_PRODUCTION_JOIN} GROUP BY 1, 2, 3, 4"""

SHIPMENT_ROUTES = f"""
WITH RECURSIVE legs AS (
    SELECT *, [{{'kind': 'SHIPPED', 'id': edge_id::VARCHAR}}, {{'kind': 'Store', 'id': target_id}}] AS steps
    FROM {_SHIPMENT_LEGS}),
routes(batch_id, store_id, edge_path, hops, path) AS (
    SELECT batch_id, target_id, edge_id::VARCHAR, 1, [{{'kind': 'BatchLot', 'id': batch_id}}] || steps
    FROM legs WHERE source_id = batch_id
    UNION ALL
    SELECT legs.batch_id, target_id, edge_path || '>' || edge_id, hops + 1, path || steps
    FROM routes JOIN legs ON legs.batch_id = routes.batch_id AND source_id = store_id WHERE hops < 3)
SELECT edge_path, batch_id, item_id, item_name, store_id, store_name, city, country, hops AS distribution_hops,
    to_json(path)::VARCHAR AS shipment_path
FROM routes JOIN batch_lot_nodes USING (batch_id) JOIN store_nodes USING (store_id)"""

LOT_REACH_CLOSURE = f"""
WITH RECURSIVE legs AS (SELECT *, count(*) OVER (PARTITION BY batch_id) AS lot_legs FROM {_SHIPMENT_LEGS}),
reach(batch_id, store_id, hops) AS (
    SELECT batch_id, target_id, 1 FROM legs WHERE source_id = batch_id
    UNION
    SELECT legs.batch_id, target_id, hops + 1
    FROM reach JOIN legs ON legs.batch_id = reach.batch_id AND source_id = store_id WHERE hops < lot_legs)
SELECT batch_id, store_id, min(hops) AS min_hops FROM reach GROUP BY ALL"""

SUPPLIER_DISRUPTION_IMPACT = f"""
WITH made AS (SELECT DISTINCT supplier.supplier_id, lot.batch_id, item_id FROM {_PRODUCTION_JOIN} WHERE item_id IS NOT NULL),
served AS (
    SELECT DISTINCT supplier_id, onward.target_id AS store_id, item_id
    FROM made JOIN {_SHIPMENT_LEGS} AS inbound USING (batch_id) JOIN {_SHIPMENT_LEGS} AS onward USING (batch_id)
    WHERE inbound.source_id = batch_id AND inbound.is_hub
        AND onward.source_id = inbound.target_id AND NOT onward.is_hub)
SELECT supplier_id, store_id, item_id, available_to_promise, coalesce(units, 0) / 7 AS mean_daily_units,
    CASE WHEN units > 0 THEN 7 * available_to_promise / units END AS days_of_stock,
    coalesce(days_of_stock < 2, false) AS is_critical,
    coalesce((
        SELECT string_agg(DISTINCT made.supplier_id, ',' ORDER BY made.supplier_id) FROM made
        WHERE made.item_id = served.item_id AND made.supplier_id <> served.supplier_id), '') AS alternate_suppliers
FROM served
LEFT JOIN ({AVAILABLE_TO_PROMISE_STREAM}) USING (store_id, item_id)
LEFT JOIN {units_sold_since("2026-09-04")} USING (store_id, item_id)"""
