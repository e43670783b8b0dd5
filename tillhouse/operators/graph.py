"""A property graph over node and edge tables. Path patterns are matched with a chain of equi-joins."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.relational import skew_join, union_all

EDGE_COLUMNS = ("edge_id", "source_id", "target_id")


@dataclass(frozen=True)
class NodeKind:
    """The key column, display name column and property columns of a node kind."""

    key: str
    name: str
    properties: tuple[str, ...]


@dataclass(frozen=True)
class EdgeLabel:
    """An edge label's allowed source node kinds (in priority order), target node kind and property columns."""

    sources: tuple[str, ...]
    target: str
    properties: tuple[str, ...]


@dataclass(frozen=True)
class GraphSchema:
    """The node kinds and edge labels of a graph, by name."""

    kinds: Mapping[str, NodeKind]
    labels: Mapping[str, EdgeLabel]


@dataclass(frozen=True)
class Node:
    """A node in a path pattern, with an optional filter on its own columns."""

    variable: str
    kind: str
    where: Column | None = None


@dataclass(frozen=True)
class Edge:
    """An edge in a path pattern, traversed from target to source if ``reverse`` is set."""

    variable: str
    label: str
    where: Column | None = None
    reverse: bool = False


def _bind(table: DataFrame, step: Node | Edge) -> DataFrame:
    filtered = table if step.where is None else table.filter(step.where)
    return filtered.select(struct(*table.columns).alias(step.variable))


def _extend_paths(
    paths: DataFrame, path_key: str, step: DataFrame, step_key: str
) -> DataFrame:
    left = paths.withColumn("_at", col(path_key))
    right = step.withColumn("_at", col(step_key))
    return skew_join(left, right, "_at").drop("_at")


@dataclass(frozen=True)
class PropertyGraph:
    """Node tables by kind and one labelled edge table, bound to a schema."""

    schema: GraphSchema
    node_tables: Mapping[str, DataFrame]
    edge_table: DataFrame

    def nodes(self, kind: str) -> DataFrame:
        """Return the nodes of one kind with their declared columns."""
        node_spec = self.schema.kinds[kind]
        return self.node_tables[kind].select(
            node_spec.key, node_spec.name, *node_spec.properties
        )

    def edges(self, label: str) -> DataFrame:
        """Return the edges for one label with their declared columns, including dangling edges."""
        properties = self.schema.labels[label].properties
        return self.edge_table.filter(col("label") == label).select(
            *EDGE_COLUMNS, *properties
        )

    def match(self, start: Node, *hops: tuple[Edge, Node]) -> DataFrame:
        """Return one row per matching path over existing nodes, with a struct column per variable.

        Paths are not deduplicated. The joins run in the order given, so start at the most selective node.
        """
        paths = _bind(self.nodes(start.kind), start)
        current_node = start
        for edge, next_node in hops:
            self._check_hop(current_node, edge, next_node)
            from_key, to_key = (
                ("target_id", "source_id")
                if edge.reverse
                else ("source_id", "target_id")
            )
            paths = _extend_paths(
                paths,
                self._key(current_node),
                _bind(self.edges(edge.label), edge),
                f"{edge.variable}.{from_key}",
            )
            paths = _extend_paths(
                paths,
                f"{edge.variable}.{to_key}",
                _bind(self.nodes(next_node.kind), next_node),
                self._key(next_node),
            )
            current_node = next_node
        return paths

    def triples(self) -> DataFrame:
        """Return edges whose endpoints both exist as node kinds allowed by the label, with their kinds and names."""
        labels = self.schema.labels.items()
        sources = union_all(
            self._ends("source", label, edge_spec.sources)
            for label, edge_spec in labels
        )
        targets = union_all(
            self._ends("target", label, (edge_spec.target,))
            for label, edge_spec in labels
        )
        joined = skew_join(
            skew_join(self.edge_table, sources, ["label", "source_id"]),
            targets,
            ["label", "target_id"],
        )
        endpoint_columns = (
            f"{endpoint}_{suffix}"
            for endpoint in ("source", "target")
            for suffix in ("kind", "id", "name")
        )
        return joined.select("edge_id", "label", *endpoint_columns)

    def publish(self, name: str) -> None:
        """Register the graph as temp views ``<name>_<kind>`` and ``<name>_edges``, for use by SQL and ``named``."""
        for kind in self.schema.kinds:
            self.nodes(kind).createOrReplaceTempView(f"{name}_{kind}")
        self.edge_table.createOrReplaceTempView(f"{name}_edges")

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, schema: GraphSchema
    ) -> "PropertyGraph":
        """Load the graph published under ``name``."""
        return cls(
            schema,
            {kind: spark.table(f"{name}_{kind}") for kind in schema.kinds},
            spark.table(f"{name}_edges"),
        )

    def _key(self, node: Node) -> str:
        return f"{node.variable}.{self.schema.kinds[node.kind].key}"

    def _check_hop(self, current_node: Node, edge: Edge, next_node: Node) -> None:
        source, target = (
            (next_node, current_node) if edge.reverse else (current_node, next_node)
        )
        edge_spec = self.schema.labels[edge.label]
        if source.kind not in edge_spec.sources or target.kind != edge_spec.target:
            raise ValueError(
                f"no {edge.label} edge runs from a {source.kind} to a {target.kind}"
            )

    def _ends(self, endpoint: str, label: str, kinds: tuple[str, ...]) -> DataFrame:
        """Return a label's candidate source or target nodes. An ID shared by several kinds resolves to the first."""
        kind, *remaining_kinds = kinds
        nodes = self.nodes(kind).select(
            lit(label).alias("label"),
            lit(kind).alias(f"{endpoint}_kind"),
            col(self.schema.kinds[kind].key).alias(f"{endpoint}_id"),
            col(self.schema.kinds[kind].name).alias(f"{endpoint}_name"),
        )
        if not remaining_kinds:
            return nodes
        return nodes.unionByName(
            self._ends(endpoint, label, tuple(remaining_kinds)).join(
                nodes, f"{endpoint}_id", "left_anti"
            )
        )
