"""Supply chain graph schema, supplier metrics and shipment path queries.

Suppliers produce lots. Lots are shipped to stores, often via hubs, and their units are sold to customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tillhouse.functions.arithmetic import ratio_half_up, zero_if_null
from tillhouse.operators.graph import (
    Edge,
    EdgeLabel,
    GraphSchema,
    Node,
    NodeKind,
    PropertyGraph,
)
from tillhouse.operators.inventory import POSITION_KEYS
from tillhouse.operators.relational import skew_join, union_all

SUPPLY_GRAPH = GraphSchema(
    kinds={
        "Supplier": NodeKind(
            "supplier_id",
            "facility_name",
            ("country", "city", "contact_email", "risk_score", "certified"),
        ),
        "BatchLot": NodeKind(
            "batch_id",
            "item_name",
            (
                "item_id",
                "unit_price_usd",
                "manufacturing_date",
                "qa_inspection_status",
                "harmful_material_defect",
                "lot_size_units",
                "currency",
                "recall_status",
            ),
        ),
        "Store": NodeKind(
            "store_id",
            "store_name",
            (
                "city",
                "country",
                "region",
                "manager_name",
                "overnight_cash_float_usd",
                "is_hub",
            ),
        ),
        "Customer": NodeKind(
            "customer_id",
            "name",
            (
                "loyalty_tier",
                "email",
                "phone_number",
                "preferred_store",
                "global_region",
            ),
        ),
    },
    labels={
        "PRODUCED": EdgeLabel(("Supplier",), "BatchLot", ("edge_date", "qc_status")),
        "SHIPPED": EdgeLabel(
            ("BatchLot", "Store"),
            "Store",
            ("batch_id", "edge_date", "quantity_shipped"),
        ),
        "SOLD": EdgeLabel(
            ("BatchLot",),
            "Customer",
            (
                "store_id",
                "transaction_id",
                "purchase_timestamp",
                "serial_number",
                "unit_price_usd",
                "currency",
                "payment_method",
                "exposure_flag",
            ),
        ),
    },
)

# QA inspection statuses for a lot.
PASSED = "PASSED_CLEAN"
FLAGGED = "FLAGGED_HARMFUL_MATERIAL"


def match_production_paths(graph: PropertyGraph) -> DataFrame:
    """Return every path from a ``supplier`` to a ``lot`` via a ``produced`` edge."""
    return graph.match(
        Node("supplier", "Supplier"),
        (Edge("produced", "PRODUCED"), Node("lot", "BatchLot")),
    )


def compute_defect_rates(graph: PropertyGraph) -> DataFrame:
    """Count produced, passed and flagged lots per supplier, sorted by descending defect rate.

    A lot is counted once per incoming ``PRODUCED`` edge.
    """
    status = col("lot.qa_inspection_status")
    counts = (
        match_production_paths(graph)
        .groupBy(
            "supplier.supplier_id",
            "supplier.facility_name",
            "supplier.country",
            "supplier.risk_score",
        )
        .agg(
            count("*").alias("total_lots_produced"),
            count_if(status == PASSED).alias("passed_clean_lots"),
            count_if(status == FLAGGED).alias("flagged_harmful_lots"),
        )
    )
    defect_rate = ratio_half_up(
        100 * col("flagged_harmful_lots"), col("total_lots_produced"), 2
    )
    with_defect_rate = counts.withColumn("defect_rate_pct", defect_rate)
    return with_defect_rate.orderBy(
        desc("defect_rate_pct"), desc("total_lots_produced"), "supplier_id"
    )


def get_shipment_legs(graph: PropertyGraph) -> DataFrame:
    """Return shipment edges whose lot and destination store exist. ``to_hub`` flags shipments to a hub."""
    stores = graph.nodes("Store").select(
        col("store_id").alias("target_id"), col("is_hub").alias("to_hub")
    )
    legs = skew_join(graph.edges("SHIPPED"), stores, "target_id")
    valid_legs = skew_join(
        legs, graph.nodes("BatchLot").select("batch_id"), "batch_id", "left_semi"
    )
    return valid_legs.select("batch_id", "edge_id", "source_id", "target_id", "to_hub")


def _path_element(kind: str, id_column: str) -> Column:
    return struct(lit(kind).alias("kind"), col(id_column).cast("string").alias("id"))


def find_variable_length_paths(
    graph: PropertyGraph, min_hops: int, max_hops: int
) -> DataFrame:
    """Find each lot's shipment paths of ``min_hops`` to ``max_hops`` edges.

    Each row holds the lot, the destination store and the path as JSON.
    """
    if not 1 <= min_hops <= max_hops:
        raise ValueError(
            f"hops must satisfy 1 <= min_hops <= max_hops, got {min_hops} and {max_hops}"
        )
    legs = get_shipment_legs(graph).select(
        "batch_id",
        "source_id",
        col("target_id").alias("store_id"),
        array(col("edge_id").cast("string")).alias("edges"),
        array(
            _path_element("SHIPPED", "edge_id"), _path_element("Store", "target_id")
        ).alias("elements"),
    )
    paths_by_length = [
        legs.filter(col("source_id") == col("batch_id")).drop("source_id")
    ]
    for _ in range(max_hops - 1):
        frontier = paths_by_length[-1].toDF(
            "batch_id", "source_id", "edges_so_far", "elements_so_far"
        )
        extended_paths = skew_join(frontier, legs, ["batch_id", "source_id"]).select(
            "batch_id",
            "store_id",
            concat("edges_so_far", "edges").alias("edges"),
            concat("elements_so_far", "elements").alias("elements"),
        )
        paths_by_length.append(extended_paths)

    paths = skew_join(
        union_all(paths_by_length[min_hops - 1 :]), graph.nodes("BatchLot"), "batch_id"
    )
    return skew_join(paths, graph.nodes("Store"), "store_id").select(
        array_join("edges", ">").alias("edge_path"),
        "batch_id",
        "item_id",
        "item_name",
        "store_id",
        "store_name",
        "city",
        "country",
        size("edges").alias("distribution_hops"),
        to_json(array_prepend("elements", _path_element("BatchLot", "batch_id"))).alias(
            "shipment_path"
        ),
    )


def find_hub_served_positions(graph: PropertyGraph) -> DataFrame:
    """Return the inventory positions each supplier serves through a hub, with the item's ``alternate_suppliers``.

    Each hop is deduplicated before the next to avoid join fan-out from parallel shipments. The array collected
    per item holds distinct suppliers, so it does not grow with the number of lots.
    """
    legs = get_shipment_legs(graph)
    inbound_legs = legs.filter(col("to_hub") & (col("source_id") == col("batch_id")))
    hubs = inbound_legs.select(
        "batch_id", col("target_id").alias("source_id")
    ).distinct()
    outbound_legs = skew_join(
        legs.filter(~col("to_hub")), hubs, ["batch_id", "source_id"], "left_semi"
    )
    deliveries = outbound_legs.select(
        "batch_id", col("target_id").alias("store_id")
    ).distinct()

    supplier_lots = (
        match_production_paths(graph)
        .select("supplier.supplier_id", "lot.batch_id", "lot.item_id")
        .dropna()
        .distinct()
    )
    served_positions = (
        skew_join(deliveries, supplier_lots, "batch_id")
        .select("supplier_id", *POSITION_KEYS)
        .distinct()
    )
    suppliers_by_item = supplier_lots.groupBy("item_id").agg(
        sort_array(collect_set("supplier_id")).alias("makers")
    )
    alternates = array_join(array_remove("makers", col("supplier_id")), ",")
    return skew_join(served_positions, suppliers_by_item, "item_id").select(
        *served_positions.columns, alternates.alias("alternate_suppliers")
    )


def days_of_stock(
    positions: DataFrame,
    availability: DataFrame,
    sales: DataFrame,
    lookback_days: int,
    critical_days: int,
) -> DataFrame:
    """Add each position's days of available-to-promise stock, based on mean daily sales over ``lookback_days``."""
    with_availability = skew_join(
        positions,
        availability.select(*POSITION_KEYS, "available_to_promise"),
        POSITION_KEYS,
        "left",
    )
    units_sold = zero_if_null("units_sold")
    scaled_stock = col("available_to_promise") * lookback_days
    return skew_join(with_availability, sales, POSITION_KEYS, "left").withColumns(
        {
            "mean_daily_units": units_sold / lookback_days,
            "days_of_stock": when(units_sold > 0, scaled_stock / units_sold),
            "is_critical": (
                (units_sold > 0) & (scaled_stock < critical_days * units_sold)
            ).eqNullSafe(True),
        }
    )
