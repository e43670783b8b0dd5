"""Graph traversals with no depth limit. Both run eagerly and materialize each iteration in the shared folder."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.relational import skew_join
from tillhouse.sources.workspace import ScratchTables


def compute_min_hops(edges: DataFrame) -> DataFrame:
    """Return every ``store_id`` reachable over each batch's own edges, with its distance as ``min_hops``.

    Each edge has a ``batch_id``, a ``source_id`` and a ``target_id``; a batch's ID is also its start node.
    This is a breadth-first search with one join per hop, which distributes even a single batch across the cluster.
    Each hop appends only newly reached stores to the visited table.
    """
    scratch = ScratchTables(edges.sparkSession)
    edges = scratch.keep(
        "legs", edges.select("batch_id", "source_id", "target_id").distinct()
    )
    target_columns = ["batch_id", col("target_id").alias("store_id")]
    reached = edges.filter(col("source_id") == col("batch_id")).select(*target_columns)
    for hops in count(1):
        visited = scratch.extend("visited", reached.withColumn("min_hops", lit(hops)))
        frontier = visited.filter(col("min_hops") == hops).select(
            "batch_id", col("store_id").alias("source_id")
        )
        if frontier.isEmpty():
            scratch.discard("legs")
            return visited
        neighbours = (
            skew_join(edges, frontier, ["batch_id", "source_id"], "left_semi")
            .select(*target_columns)
            .distinct()
        )
        reached = neighbours.join(visited, ["batch_id", "store_id"], "left_anti")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Put the smaller endpoint of each edge first, then drop self-loops and duplicates."""
    ordered = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _relabel(edges: DataFrame, endpoint: str, labels: DataFrame) -> DataFrame:
    return (
        skew_join(edges, labels.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("leader", endpoint)
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: its lowest-hash neighbour, or that neighbour's choice if its hash is lower.

    The second lookup contracts a star graph of any size in one iteration.
    """

    def hash_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("id")
        )

    candidates = (
        struct(col(src).alias("node"), hash_priority(dst).alias("offer"))
        for src, dst in ("ab", "ba")
    )
    choices = (
        edges.select(inline(array(*candidates)))
        .groupBy("node")
        .agg(F.min("offer").alias("choice"))
    )
    two_hop = skew_join(
        choices.withColumn("chosen", col("choice.id")),
        choices.toDF("chosen", "second"),
        "chosen",
    )
    return two_hop.select("node", least("choice", "second")["id"].alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into its
    representative, until no edges remain. Each iteration removes a constant fraction of the nodes, so the number of
    iterations is logarithmic even on a long chain. Nodes with no edge to another node are omitted.
    """
    scratch = ScratchTables(edges.sparkSession)
    label_history = []
    remaining = scratch.keep("links-0", _normalize_edges(edges))
    while not remaining.isEmpty():
        labels = scratch.keep(
            f"leaders-{len(label_history)}",
            _choose_representatives(remaining, seed=len(label_history)),
        )
        label_history.append(labels)
        contracted = _normalize_edges(
            _relabel(_relabel(remaining, "a", labels), "b", labels)
        )
        remaining = scratch.keep(f"links-{len(label_history) % 2}", contracted)

    roots = label_history[-1] if label_history else remaining.toDF("node", "leader")
    for labels in reversed(label_history[:-1]):
        merged = skew_join(labels, roots.toDF("leader", "root"), "leader", "left")
        roots = merged.select("node", coalesce("root", "leader").alias("leader"))
    roots = scratch.keep("roots", roots)
    scratch.discard(
        "links-0",
        "links-1",
        *(f"leaders-{iteration}" for iteration in range(len(label_history))),
    )
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_join(roots, component_ids, "leader").select("node", "component")
