"""Train a random forest with Spark ML and evaluate it as a native column expression, including on array elements."""

import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, when

from tillhouse.sources.workspace import new_temp_folder


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees map node ids to nodes. Node 0 is the root, and leaves have no children."""

    trees: Sequence[dict[int, Row]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved binary ``RandomForestClassificationModel`` with continuous features."""
        trees = defaultdict(dict)
        for tree_id, node in (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        ):
            trees[tree_id][node.id] = node
        return cls([trees[tree_id] for tree_id in sorted(trees)])

    def probability(self, features: Column) -> Column:
        """Predict the probability of label 1 for a feature array, averaged over the non-empty trees."""

        def evaluate_node(nodes: dict[int, Row], node_id: int) -> Column:
            node = nodes[node_id]
            if node.leftChild < 0:
                return lit(sum(node.impurityStats[1:]) / sum(node.impurityStats))
            goes_left = (
                features[node.split.featureIndex]
                <= node.split.leftCategoriesOrThreshold[0]
            )
            return when(goes_left, evaluate_node(nodes, node.leftChild)).otherwise(
                evaluate_node(nodes, node.rightChild)
            )

        non_empty_trees = [nodes for nodes in self.trees if sum(nodes[0].impurityStats)]
        return reduce(
            operator.add, (evaluate_node(nodes, 0) for nodes in non_empty_trees)
        ) / len(non_empty_trees)


def train_forest(
    training_df: DataFrame, n_trees: int, depth: int, path: str | None = None
) -> Forest:
    """Train on a ``features`` array and a 0/1 ``label``, saving the model to ``path`` (default: the shared folder)."""
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=0
    )
    path = path or new_temp_folder(training_df.sparkSession, "forest")
    classifier.fit(
        training_df.select(array_to_vector("features").alias("features"), "label")
    ).save(path)
    return Forest.load(training_df.sparkSession, path)
