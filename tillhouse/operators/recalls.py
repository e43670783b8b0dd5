"""Trace recalled and hazardous units through the supply graph to the customers who bought them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tillhouse.functions.timestamps import period_number
from tillhouse.operators.graph import Edge, Node, PropertyGraph
from tillhouse.operators.relational import skew_join, add_exclusive_running_totals
from tillhouse.operators.supply_chain import FLAGGED, match_production_paths
from tillhouse.operators.traversal import connected_components
from tillhouse.sources.workspace import materialize

HIGH_RISK_THRESHOLD = 0.75
MODERATE_RISK = 0.30
CRITICAL_SUPPLIER = "CRITICAL_HIGH_RISK"
CONTAMINATED = "CONTAMINATED_HARMFUL"
VIP_TIERS = ("PLATINUM", "GOLD")
# Placeholder customer node shared by all guest checkouts.
GUEST_CUSTOMER_ID = "GUEST"
# An HLL sketch with 2^13 registers estimates a distinct count with a standard error of about 1%.
SKETCH_BITS = 13


def _qualify_fields(variable: str, *names: str) -> list[str]:
    return [f"{variable}.{name}" for name in names]


def _match_sales_paths(
    graph: PropertyGraph,
    supplier_filter: Column | None = None,
    customer_filter: Column | None = None,
) -> DataFrame:
    return graph.match(
        Node("supplier", "Supplier", supplier_filter),
        (Edge("produced", "PRODUCED"), Node("lot", "BatchLot")),
        (Edge("sale", "SOLD"), Node("customer", "Customer", customer_filter)),
    )


def _lot_is_unsafe() -> Column:
    return (col("lot.qa_inspection_status") == FLAGGED) | col(
        "lot.recall_status"
    ).contains("RECALL")


def build_recall_360(graph: PropertyGraph) -> DataFrame:
    """Build a denormalized view of every sold unit with its supplier, lot, customer and store (if known).

    ``is_active_recall`` is null when none of the three recall indicators is true and at least one is null.
    """
    risk = col("supplier.risk_score")
    category = when(risk >= HIGH_RISK_THRESHOLD, CRITICAL_SUPPLIER).when(
        risk >= MODERATE_RISK, "MODERATE_RISK"
    )
    paths = _match_sales_paths(graph).withColumn("store_id", col("sale.store_id"))
    return skew_join(paths, graph.nodes("Store"), "store_id", "left").select(
        col("produced.edge_id").alias("produced_edge_id"),
        col("sale.edge_id").alias("sale_edge_id"),
        *_qualify_fields(
            "sale",
            "transaction_id",
            "serial_number",
            "purchase_timestamp",
            "unit_price_usd",
            "currency",
        ),
        "store_id",
        *_qualify_fields(
            "lot",
            "batch_id",
            "item_id",
            "item_name",
            "manufacturing_date",
            "qa_inspection_status",
        ),
        *_qualify_fields("lot", "harmful_material_defect", "recall_status"),
        *_qualify_fields("supplier", "supplier_id", "facility_name"),
        col("supplier.country").alias("supplier_country"),
        *_qualify_fields("supplier", "risk_score", "certified"),
        "customer.customer_id",
        col("customer.name").alias("customer_name"),
        *_qualify_fields(
            "customer", "loyalty_tier", "email", "phone_number", "global_region"
        ),
        "store_name",
        *(col(name).alias(f"store_{name}") for name in ("city", "country", "region")),
        (_lot_is_unsafe() | col("sale.exposure_flag").isin("TRUE", CONTAMINATED)).alias(
            "is_active_recall"
        ),
        category.otherwise("LOW_RISK").alias("supplier_risk_category"),
    )


def get_active_recalls(recall_view: DataFrame) -> DataFrame:
    """Return replacement dispatch details for each recalled unit in the ``build_recall_360`` view.

    Rows are sorted by lot, then newest purchase first.
    """
    dispatch_details = recall_view.filter("is_active_recall").select(
        *(
            "produced_edge_id",
            "sale_edge_id",
            "batch_id",
            "transaction_id",
            "serial_number",
            "purchase_timestamp",
        ),
        *(
            "item_name",
            "customer_id",
            "customer_name",
            "loyalty_tier",
            "email",
            "phone_number",
        ),
        *(
            "store_id",
            "store_name",
            "store_city",
            "store_country",
            "supplier_risk_category",
        ),
    )
    return dispatch_details.orderBy(
        "batch_id", desc_nulls_last("purchase_timestamp"), "sale_edge_id"
    )


def find_lots_to_quarantine(recall_view: DataFrame) -> DataFrame:
    """Count units, customers and stores per recalled lot from a critical supplier in the ``build_recall_360`` view."""
    critical = recall_view.filter(
        col("is_active_recall") & (col("supplier_risk_category") == CRITICAL_SUPPLIER)
    )
    return critical.groupBy("batch_id", "item_id", "recall_status").agg(
        count_distinct("sale_edge_id").alias("recalled_units"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("store_id").alias("store_count"),
        F.max("risk_score").alias("max_supplier_risk"),
    )


def recalled_serials(recall_view: DataFrame) -> DataFrame:
    """Return the first sale time per recalled serial number and lot in the ``build_recall_360`` view."""
    recalled = recall_view.filter("is_active_recall").dropna(
        subset=["serial_number", "purchase_timestamp"]
    )
    return recalled.groupBy("serial_number", "batch_id").agg(
        F.min("purchase_timestamp").alias("first_sold")
    )


def get_serial_numbered_lines(checkouts: DataFrame) -> DataFrame:
    """Return the checkout lines that have a serial number. Stateless, so it also supports streaming DataFrames."""
    header_columns = [
        "transaction_id",
        "event_timestamp",
        "store_id",
        "pos_terminal_id",
    ]
    lines = checkouts.select(
        *header_columns,
        posexplode("items.serial_number").alias("offset", "serial_number"),
    )
    return (
        lines.dropna(subset="serial_number")
        .withColumn("line_no", col("offset") + 1)
        .drop("offset")
    )


def find_resold_recalled_units(lines: DataFrame, serials: DataFrame) -> DataFrame:
    """Find lines that resell a recalled unit after its first sale, each with the smallest matching lot ID.

    A placeholder serial number can appear on many lines and in many lots. To avoid a many-to-many join, the inputs
    are unioned and a running minimum is computed in event-time order, in ten-minute slices.
    """
    serial_key = "serial_number"
    matched_serials = skew_join(
        serials, lines.select(serial_key).distinct(), serial_key, "left_semi"
    )
    first_sales = matched_serials.withColumnRenamed("first_sold", "event_timestamp")
    events = lines.distinct().unionByName(first_sales, allowMissingColumns=True)
    timeline = events.withColumn(
        "slice", period_number("event_timestamp", timedelta(minutes=10))
    )
    # Lines have a null batch_id and nulls sort first, so a line never matches a first sale with the same timestamp.
    order_by = ["event_timestamp", "batch_id"]
    values = {"claim": col("batch_id")}
    resales = add_exclusive_running_totals(
        timeline, [serial_key], order_by, F.min, values, initial=None
    ).dropna(subset=["line_no", "claim"])
    return resales.withColumn("batch_id", col("claim")).drop("slice", "claim")


def find_vip_exposures(
    graph: PropertyGraph, min_risk: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Find hazardous units from high-risk suppliers sold to VIP customers, sorted by contact priority."""
    paths = _match_sales_paths(
        graph, col("risk_score") >= min_risk, col("loyalty_tier").isin(*VIP_TIERS)
    )
    exposures = paths.filter(
        _lot_is_unsafe() | (col("sale.exposure_flag") == CONTAMINATED)
    ).select(
        col("produced.edge_id").alias("produced_edge_id"),
        col("sale.edge_id").alias("sale_edge_id"),
        "customer.customer_id",
        col("customer.name").alias("customer_name"),
        *_qualify_fields(
            "customer", "loyalty_tier", "email", "phone_number", "global_region"
        ),
        *_qualify_fields(
            "lot",
            "batch_id",
            "item_id",
            "item_name",
            "harmful_material_defect",
            "recall_status",
        ),
        *_qualify_fields(
            "sale", "serial_number", "transaction_id", "purchase_timestamp"
        ),
        *_qualify_fields("supplier", "supplier_id", "facility_name", "risk_score"),
    )
    tier_rank = array_position(lit(list(VIP_TIERS)), col("loyalty_tier"))
    return exposures.orderBy(
        tier_rank, desc("risk_score"), asc_nulls_last("customer_name"), "sale_edge_id"
    )


def get_recall_contacts(graph: PropertyGraph) -> DataFrame:
    """Return the buyer and serial number of each unit from a flagged lot, sorted by lot, then newest purchase first."""
    flagged_lot = Node("lot", "BatchLot", col("qa_inspection_status") == FLAGGED)
    contacts = graph.match(
        flagged_lot, (Edge("sale", "SOLD"), Node("customer", "Customer"))
    ).select(
        col("sale.edge_id").alias("sale_edge_id"),
        *_qualify_fields(
            "lot", "batch_id", "harmful_material_defect", "item_name", "unit_price_usd"
        ),
        "customer.customer_id",
        col("customer.name").alias("customer_name"),
        *_qualify_fields("customer", "global_region", "email", "phone_number"),
        *_qualify_fields(
            "sale", "store_id", "transaction_id", "purchase_timestamp", "serial_number"
        ),
    )
    return contacts.orderBy(
        "batch_id", desc_nulls_last("purchase_timestamp"), "sale_edge_id"
    )


def trace_blast_radius(
    graph: PropertyGraph, customer_id: str, min_risk: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return all paths from a customer through a high-risk supplier to that supplier's other customers."""
    is_high_risk = col("risk_score") >= min_risk
    paths = graph.match(
        Node("index_customer", "Customer", col("customer_id") == customer_id),
        (Edge("index_sale", "SOLD", reverse=True), Node("index_lot", "BatchLot")),
        (
            Edge("index_produced", "PRODUCED", reverse=True),
            Node("supplier", "Supplier", is_high_risk),
        ),
        (Edge("secondary_produced", "PRODUCED"), Node("secondary_lot", "BatchLot")),
        (
            Edge("secondary_sale", "SOLD"),
            Node("customer", "Customer", col("customer_id") != customer_id),
        ),
    )
    edges = ("index_sale", "index_produced", "secondary_produced", "secondary_sale")
    return paths.select(
        *(col(f"{edge}.edge_id").alias(f"{edge}_edge_id") for edge in edges),
        col("index_lot.batch_id").alias("index_batch_id"),
        *_qualify_fields("supplier", "supplier_id", "facility_name", "risk_score"),
        col("secondary_lot.batch_id").alias("secondary_batch_id"),
        col("customer.customer_id").alias("secondary_customer_id"),
        col("customer.name").alias("customer_name"),
        *_qualify_fields("customer", "loyalty_tier", "email", "phone_number"),
    )


def _get_distinct_buyers(
    graph: PropertyGraph, lots: DataFrame, group_column: str
) -> DataFrame:
    """Return the distinct known buyers of ``lots`` for each value of its ``group_column``.

    Purchases are deduplicated before each join to avoid skew from best-selling lots and guest checkouts.
    """
    sales = graph.edges("SOLD").select(
        col("source_id").alias("batch_id"), col("target_id").alias("customer_id")
    )
    buyers = (
        skew_join(sales.distinct(), lots.distinct(), "batch_id")
        .select("customer_id", group_column)
        .distinct()
    )
    return skew_join(buyers, graph.nodes("Customer"), "customer_id", "left_semi")


def estimate_co_exposure(
    graph: PropertyGraph, min_risk: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Estimate, for each customer of a high-risk supplier, how many other customers share such a supplier.

    Enumerating customer pairs would be quadratic, so one HLL sketch is built per supplier and the sketches are merged.
    Customers with the same supplier set have the same result, so the merge runs for one representative per set.
    """
    high_risk_paths = match_production_paths(graph).filter(
        col("supplier.risk_score") >= min_risk
    )
    exposures = materialize(
        _get_distinct_buyers(
            graph,
            high_risk_paths.select("lot.batch_id", "supplier.supplier_id"),
            "supplier_id",
        )
    )
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    sketches = exposures.groupBy("supplier_id").agg(sketch.alias("sketch"))
    supplier_set_keys = ["risky_supplier_count", "supplier_digest"]
    customers = exposures.groupBy("customer_id").agg(
        count("*").alias("risky_supplier_count"),
        bit_xor(xxhash64("supplier_id")).alias("supplier_digest"),
    )
    representatives = customers.groupBy(*supplier_set_keys).agg(
        F.min("customer_id").alias("customer_id")
    )
    co_exposed_count = greatest(
        hll_sketch_estimate(hll_union_agg("sketch")) - 1, lit(0)
    )
    with_sketches = skew_join(
        exposures.join(representatives, "customer_id"), sketches, "supplier_id"
    )
    estimates = with_sketches.groupBy(*supplier_set_keys).agg(
        co_exposed_count.alias("co_exposed_customers")
    )
    return skew_join(customers, estimates, supplier_set_keys).select(
        "customer_id", "risky_supplier_count", "co_exposed_customers"
    )


def find_exposure_clusters(graph: PropertyGraph) -> DataFrame:
    """Cluster buyers connected by shared flagged lots, and return each buyer's cluster ID and size.

    The cluster ID is the smallest lot ID in the cluster. Guests are excluded because they share one customer ID and
    would connect unrelated clusters. Linking each buyer's lots to that buyer's smallest lot ID gives the same
    connected components as linking all pairs.
    """
    flagged_lots = (
        graph.nodes("BatchLot")
        .filter(col("qa_inspection_status") == FLAGGED)
        .select("batch_id")
    )
    purchases = materialize(
        _get_distinct_buyers(graph, flagged_lots, "batch_id").filter(
            col("customer_id") != GUEST_CUSTOMER_ID
        )
    )
    buyers = purchases.groupBy("customer_id").agg(F.min("batch_id").alias("node"))
    clusters = connected_components(
        skew_join(purchases, buyers, "customer_id").select("batch_id", "node")
    )

    buyer_clusters = skew_join(buyers, clusters, "node", "left")
    members = buyer_clusters.select(
        "customer_id", coalesce("component", "node").alias("cluster_id")
    )
    customer_counts = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_customers")
    )
    lot_counts = clusters.groupBy(col("component").alias("cluster_id")).agg(
        count("*").alias("cluster_lots")
    )
    cluster_sizes = customer_counts.join(lot_counts, "cluster_id", "left").fillna(
        {"cluster_lots": 1}
    )
    return skew_join(members, cluster_sizes, "cluster_id").select(
        "customer_id", *cluster_sizes.columns
    )
