"""Tests for graph pattern matching, unbounded traversals and the co-exposure estimate."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    collect_multiset,
    create_df,
    run_sql,
    sample_dir,
    collect_tuples,
    utc,
)
from tillhouse.operators.graph import Edge, Node, PropertyGraph
from tillhouse.operators.recalls import (
    trace_blast_radius,
    estimate_co_exposure,
    find_exposure_clusters,
    build_recall_360,
    find_resold_recalled_units,
    find_vip_exposures,
)
from tillhouse.operators.supply_chain import (
    FLAGGED,
    PASSED,
    SUPPLY_GRAPH,
    find_variable_length_paths,
)
from tillhouse.operators.traversal import connected_components, compute_min_hops
from tillhouse.plans import supply, supply_sql


def build_test_graph(spark, edges, suppliers=None, lots=None, stores=(), customers=()):
    """Build a graph from ``(source, label, target, properties)`` edges, supplier risk scores and lot statuses."""
    nodes = {
        "Supplier": [
            {"supplier_id": supplier_id, "risk_score": risk}
            for supplier_id, risk in (suppliers or {}).items()
        ],
        "BatchLot": [
            {
                "batch_id": batch_id,
                "qa_inspection_status": status,
                "recall_status": "NONE",
            }
            for batch_id, status in (lots or {}).items()
        ],
        "Store": [{"store_id": store_id} for store_id in stores],
        "Customer": [
            {"customer_id": customer_id, "loyalty_tier": "GOLD"}
            for customer_id in customers
        ],
    }
    edge_rows = [
        {
            "edge_id": edge_id,
            "source_id": source,
            "label": label,
            "target_id": target,
            **dict(*properties),
        }
        for edge_id, (source, label, target, *properties) in enumerate(edges)
    ]
    node_dfs = {
        kind: create_df(spark, supply.NODE_TABLES[kind], node_rows)
        for kind, node_rows in nodes.items()
    }
    return PropertyGraph(
        SUPPLY_GRAPH, node_dfs, create_df(spark, "supply_edges", edge_rows)
    )


def test_recall_flag_is_nullable_and_risk_bands_include_lower_bound(spark):
    flags = ["TRUE", "CONTAMINATED_HARMFUL", "CLEAR", None]
    edges = [
        ("lot", "SOLD", "ann", {"exposure_flag": flag, "store_id": "nowhere"})
        for flag in flags
    ]
    edges += [
        (supplier, "PRODUCED", "lot")
        for supplier in ("high", "mid", "unrated", "missing")
    ]
    graph = build_test_graph(
        spark,
        edges,
        {"high": 0.75, "mid": 0.30, "unrated": None},
        {"lot": PASSED},
        customers=["ann"],
    )
    recall_df = build_recall_360(graph)
    assert collect_multiset(recall_df, "sale_edge_id", "is_active_recall") == {
        (0, True): 3,
        (1, True): 3,
        (2, False): 3,
        (3, None): 3,
    }
    risk_bands = dict(
        collect_tuples(recall_df, "supplier_id", "supplier_risk_category")
    )
    assert risk_bands == {
        "high": "CRITICAL_HIGH_RISK",
        "mid": "MODERATE_RISK",
        "unrated": "LOW_RISK",
    }
    assert collect_tuples(find_vip_exposures(graph), "sale_edge_id", "supplier_id") == [
        (1, "high")
    ]


def test_blast_radius_keeps_all_paths_through_same_lot(spark):
    edges = [
        ("sup", "PRODUCED", "lot"),
        *(("lot", "SOLD", customer) for customer in ("ann", "ann", "bob", "stranger")),
    ]
    graph = build_test_graph(
        spark, edges, {"sup": 0.9}, {"lot": PASSED}, customers=["ann", "bob"]
    )
    paths_df = trace_blast_radius(graph, "ann")
    assert sorted(
        collect_tuples(paths_df, "index_sale_edge_id", "secondary_sale_edge_id")
    ) == [(1, 3), (2, 3)]
    assert trace_blast_radius(graph, "stranger").isEmpty()


def test_published_graph_matches_custom_patterns_and_rejects_invalid_ones(spark):
    edges = [
        ("sup", "PRODUCED", "lot"),
        ("lot", "SHIPPED", "hub", {"quantity_shipped": 5}),
        ("lot", "SHIPPED", "hub"),
    ]
    build_test_graph(spark, edges, {"sup": 0.1}, {"lot": PASSED}, ["hub"]).publish(
        "small"
    )
    graph = PropertyGraph.named(spark, "small", SUPPLY_GRAPH)
    paths_df = graph.match(
        Node("store", "Store"),
        (
            Edge("shipment", "SHIPPED", col("quantity_shipped") > 0, reverse=True),
            Node("lot", "BatchLot"),
        ),
        (Edge("made", "PRODUCED", reverse=True), Node("maker", "Supplier")),
    )
    assert collect_tuples(
        paths_df, "store.store_id", "shipment.edge_id", "maker.supplier_id"
    ) == [("hub", 1, "sup")]
    with pytest.raises(ValueError, match="SOLD"):
        graph.match(
            Node("store", "Store"), (Edge("sale", "SOLD"), Node("buyer", "Customer"))
        )


def test_recall_view_can_be_queried_with_sql(spark):
    spark.range(1).createOrReplaceTempView("recalls")
    recall_df = supply.recall_traceability_360(
        spark, sample_dir("sf0.001"), name="recalls"
    )
    assert (
        spark.sql("SELECT count(sale_edge_id) FROM recalls").first()[0]
        == recall_df.count()
        > 0
    )


def test_paths_allow_cycles_but_not_lot_changes_or_unknown_stores(spark):
    shipments = [
        ("lot", "a", "lot"),
        ("a", "a", "lot"),
        ("a", "b", "other"),
        ("a", "lost", "lot"),
        ("lost", "b", "lot"),
    ]
    edges = [
        (source, "SHIPPED", target, {"batch_id": lot})
        for source, target, lot in shipments
    ]
    graph = build_test_graph(
        spark, edges, lots={"lot": PASSED, "other": PASSED}, stores=["a", "b"]
    )
    assert sorted(
        collect_tuples(find_variable_length_paths(graph, 2, 3), "edge_path")
    ) == [("0>1",), ("0>1>1",)]


def test_min_hops_match_reference_bfs(spark):
    rng = random.Random(3)
    stores = [f"s{i}" for i in range(9)]
    edges = [
        (lot, rng.choice([lot, *stores]), rng.choice(stores))
        for lot in map(str, range(25))
        for _ in range(int(lot))
    ]
    edges += [
        ("chain", source, target)
        for source, target in zip(["chain", *stores], [*stores, "s0"])
    ] * 2
    expected = {}
    for lot in {edge[0] for edge in edges}:
        frontier, hops = {lot}, 1
        while frontier := {
            dst
            for edge_lot, src, dst in edges
            if edge_lot == lot and src in frontier and (lot, dst) not in expected
        }:
            expected |= {(lot, store): hops for store in frontier}
            hops += 1
    min_hops_df = compute_min_hops(
        create_df(spark, "batch_id string, source_id string, target_id string", edges)
    )
    assert collect_multiset(min_hops_df) == {
        (*pair, hops): 1 for pair, hops in expected.items()
    }


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(400, leaf) for leaf in range(300, 340)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(500, 600), rng.randrange(600, 700)) for _ in range(90)]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, {a}) | expected.get(b, {b})
        expected |= dict.fromkeys(merged, merged)
    components_df = connected_components(create_df(spark, "x int, y int", edges * 2))
    assert collect_multiset(components_df) == {
        (node, min(component)): 1
        for node, component in expected.items()
        if len(component) > 1
    }


def test_resale_matches_min_lot_id_with_strictly_earlier_sale_of_serial(spark):
    rng = random.Random(9)

    def random_timestamp():
        return utc("2026-09-01") + timedelta(hours=8 * rng.randrange(20))

    sales = [(rng.choice("ab"), f"lot{i:02d}", random_timestamp()) for i in range(30)]
    line_items = [
        (f"t{i}", 1, rng.choice("abc"), random_timestamp()) for i in range(120)
    ]
    expected = {}
    for txn_id, _, serial, event_time in line_items:
        if lots := [
            lot
            for sold_serial, lot, first_sold in sales
            if sold_serial == serial and first_sold < event_time
        ]:
            expected[txn_id, min(lots)] = 1
    resold_df = find_resold_recalled_units(
        create_df(
            spark,
            "transaction_id string, line_no int, serial_number string, event_timestamp timestamp",
            line_items * 2,
        ),
        create_df(
            spark, "serial_number string, batch_id string, first_sold timestamp", sales
        ),
    )
    assert collect_multiset(resold_df, "transaction_id", "batch_id") == expected


def test_exposure_clusters_ignore_guests_and_passed_lots(spark):
    purchases = {"ann": "12", "bob": "23", "cy": "4c", "di": "c", "GUEST": "1345"}
    edges = [
        (lot, "SOLD", customer) for customer, lots in purchases.items() for lot in lots
    ]
    graph = build_test_graph(
        spark,
        edges,
        lots=dict.fromkeys("12345", FLAGGED) | {"c": PASSED},
        customers=purchases,
    )
    assert sorted(collect_tuples(find_exposure_clusters(graph))) == [
        ("ann", "1", 2, 3),
        ("bob", "1", 2, 3),
        ("cy", "4", 1, 1),
    ]


def test_co_exposure_estimate_is_close_to_exact_count(spark):
    data_dir = sample_dir("sf0.1")
    expected = {
        row["customer_id"]: row
        for row in run_sql(supply_sql.EXACT_CO_EXPOSURE, data_dir).to_pylist()
    }
    estimates = collect_tuples(supply.co_exposure_estimate(spark, data_dir))
    assert sorted(customer for customer, _, _ in estimates) == sorted(expected)
    for customer, supplier_count, co_exposed_count in estimates:
        assert supplier_count == expected[customer]["risky_supplier_count"]
        assert co_exposed_count == pytest.approx(
            expected[customer]["co_exposed_customers"], rel=0.05, abs=2
        )


def test_co_exposure_counts_distinct_customers(spark):
    purchases = {"ann": "112", "bob": "12", "cy": "2", "di": "34", "ed": "4"}
    edges = [
        (lot, "SOLD", customer) for customer, lots in purchases.items() for lot in lots
    ]
    edges += [(f"sup{lot}", "PRODUCED", lot) for lot in "11234"]
    risk_scores = {"sup1": 0.75, "sup2": 0.8, "sup3": 0.9, "sup4": None}
    graph = build_test_graph(
        spark, edges, risk_scores, dict.fromkeys("1234", PASSED), customers=purchases
    )
    assert sorted(collect_tuples(estimate_co_exposure(graph))) == [
        ("ann", 2, 2),
        ("bob", 2, 2),
        ("cy", 1, 2),
        ("di", 1, 0),
    ]
