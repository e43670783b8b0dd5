"""Supply graph jobs: recalls, suppliers and shipment routes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators import recalls
from tillhouse.operators.graph import PropertyGraph
from tillhouse.operators.inventory import (
    POSITION_KEYS,
    deduct_sales,
    compute_opening_availability,
    get_receipts_for_day,
    units_sold,
)
from tillhouse.operators.quality import count_rows
from tillhouse.operators.relational import filter_by_values
from tillhouse.operators.supply_chain import (
    SUPPLY_GRAPH,
    days_of_stock,
    compute_defect_rates,
    find_hub_served_positions,
    get_shipment_legs,
    find_variable_length_paths,
)
from tillhouse.operators.traversal import compute_min_hops
from tillhouse.plans.defaults import BUSINESS_DAY
from tillhouse.sources.readers import read_table, stream_table, in_range
from tillhouse.sources.workspace import materialize, output_folder
from tillhouse.streaming.stock import RecallIntercept

NODE_TABLES = {
    "Supplier": "supplier_nodes",
    "BatchLot": "batch_lot_nodes",
    "Store": "store_nodes",
    "Customer": "customer_nodes",
}


def read_supply_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Load the supply graph from the node and edge tables in ``data_dir``."""
    nodes = {
        kind: read_table(spark, data_dir, table) for kind, table in NODE_TABLES.items()
    }
    return PropertyGraph(
        SUPPLY_GRAPH, nodes, read_table(spark, data_dir, "supply_edges")
    )


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per node table and edge label as a sanity check before querying the graph."""
    graph = read_supply_graph(spark, data_dir)
    nodes = {table: graph.nodes(kind) for kind, table in NODE_TABLES.items()}
    return count_rows(
        nodes
        | {
            f"{label.lower()}_edges": graph.edges(label)
            for label in SUPPLY_GRAPH.labels
        }
    )


def supply_graph_load(
    spark: SparkSession, data_dir: str, *, name: str = "supply_graph"
) -> DataFrame:
    """Register the graph as ``name`` for path queries and return its source-edge-target triples."""
    graph = read_supply_graph(spark, data_dir)
    graph.publish(name)
    return graph.triples()


def recall_traceability_360(
    spark: SparkSession, data_dir: str, *, name: str = "recall_traceability_360"
) -> DataFrame:
    """Register a temporary view that traces each sold unit to its supplier, lot, store and customer."""
    recalls.build_recall_360(
        read_supply_graph(spark, data_dir)
    ).createOrReplaceTempView(name)
    return spark.table(name)


def active_recall_dispatch(
    spark: SparkSession, data_dir: str, *, batch_id: str | None = None
) -> DataFrame:
    """Build the replacement dispatch list for active recalls, optionally filtered to one lot."""
    traceability = recalls.build_recall_360(read_supply_graph(spark, data_dir))
    return recalls.get_active_recalls(filter_by_values(traceability, batch_id=batch_id))


def lot_quarantine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lots to quarantine: those under active recall that come from a critical-risk supplier."""
    return recalls.find_lots_to_quarantine(
        recalls.build_recall_360(read_supply_graph(spark, data_dir))
    )


def recall_contact_ledger(
    spark: SparkSession, data_dir: str, *, batch_id: str | None = None
) -> DataFrame:
    """List the customers and serial numbers for lots flagged as harmful, optionally filtered to one lot."""
    return filter_by_values(
        recalls.get_recall_contacts(read_supply_graph(spark, data_dir)),
        batch_id=batch_id,
    )


def vip_recall_triage(
    spark: SparkSession, data_dir: str, *, min_risk: float = recalls.HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Find top-tier customers who bought hazardous units from high-risk suppliers, for priority outreach."""
    return recalls.find_vip_exposures(read_supply_graph(spark, data_dir), min_risk)


def supplier_blast_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: str = "CUST_00001",
    min_risk: float = recalls.HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Find all other customers who bought from the same high-risk suppliers as the given customer."""
    return recalls.trace_blast_radius(
        read_supply_graph(spark, data_dir), customer_id, min_risk
    )


def co_exposure_estimate(
    spark: SparkSession, data_dir: str, *, min_risk: float = recalls.HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Estimate how many other customers share a high-risk supplier with each customer."""
    return recalls.estimate_co_exposure(read_supply_graph(spark, data_dir), min_risk)


def recall_exposure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared harmful lots, to measure each recall's impact."""
    return recalls.find_exposure_clusters(read_supply_graph(spark, data_dir))


def recalled_serial_intercept_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Detect streamed checkouts that resell a unit under active recall."""
    serials = materialize(
        recalls.recalled_serials(
            recalls.build_recall_360(read_supply_graph(spark, data_dir))
        )
    )
    job = RecallIntercept(spark, output_folder(spark, output_dir), serials)
    job.catch_up(stream_table(spark, data_dir, "pos_transactions"))
    return job.intercepts.read().drop("event_date")


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's defect rate: the percentage of its lots flagged during inspection."""
    return compute_defect_rates(read_supply_graph(spark, data_dir))


def shipment_routes(
    spark: SparkSession, data_dir: str, *, min_hops: int = 1, max_hops: int = 3
) -> DataFrame:
    """Find all lot-to-store shipment paths of length ``min_hops`` to ``max_hops``."""
    return find_variable_length_paths(
        read_supply_graph(spark, data_dir), min_hops, max_hops
    )


def lot_reach_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of each lot's shipments, with the minimum hop count to each store."""
    return compute_min_hops(get_shipment_legs(read_supply_graph(spark, data_dir)))


def supplier_disruption_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    supplier_id: str | None = None,
    day: date = BUSINESS_DAY,
    sales_days: int = 7,
    critical_days: int = 2,
) -> DataFrame:
    """Report the hub-served stores affected by a supplier outage, their days of stock and alternate suppliers."""
    graph = read_supply_graph(spark, data_dir)
    checkouts = read_table(spark, data_dir, "pos_transactions")
    receipts = get_receipts_for_day(graph.edge_table, graph.nodes("BatchLot"), day)
    opening_stock = compute_opening_availability(
        read_table(spark, data_dir, "store_inventory"), receipts
    )
    availability = deduct_sales(
        opening_stock, units_sold(checkouts.filter(col("business_date") == lit(day)))
    )
    recent_sales = units_sold(
        checkouts.filter(
            in_range("business_date", day - timedelta(sales_days - 1), day)
        )
    )
    served_positions = filter_by_values(
        find_hub_served_positions(graph), supplier_id=supplier_id
    )
    impact_columns = [
        "available_to_promise",
        "mean_daily_units",
        "days_of_stock",
        "is_critical",
        "alternate_suppliers",
    ]
    impact = days_of_stock(
        served_positions, availability, recent_sales, sales_days, critical_days
    )
    return impact.select("supplier_id", *POSITION_KEYS, *impact_columns)
