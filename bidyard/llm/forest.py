"""Train a random forest with MLlib and compile it to a built-in Spark SQL expression for inference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bidyard.errors import ModelError
from bidyard.llm.corpus import let
from bidyard.llm.storage import workspace

NUM_TREES = 50
MAX_DEPTH = 10


def fit_forest(
    df: DataFrame, features: Mapping[str, str], label: str, seed: int = 0
) -> str:
    """Train a random forest and return a SQL expression for the probability that ``label`` is true.

    ``features`` and the boolean ``label`` are SQL expressions. The returned expression contains the entire model: it
    can be stored as text and applied to any DataFrame with the columns of ``df``.
    """
    feature_array = (
        f"array({', '.join(f'double({expr})' for expr in features.values())})"
    )
    with workspace(df.sparkSession) as ws:
        examples = df.select(
            F.expr(feature_array).alias("features"),
            F.expr(f"double({label})").alias("label"),
        )
        stored, metrics = ws.measure(examples, both="min(label) < max(label)")
        if not metrics["both"]:
            raise ModelError("A forest needs rows of both classes to learn from.")
        classifier = RandomForestClassifier(
            numTrees=NUM_TREES,
            maxDepth=MAX_DEPTH,
            featureSubsetStrategy="0.4",
            seed=seed,
        )
        classifier.fit(stored.withColumn("features", array_to_vector("features"))).save(
            f"{ws.folder}/forest"
        )
        model_data = df.sparkSession.read.parquet(f"{ws.folder}/forest/data")
        nodes = (
            model_data.select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
        )
    return let("measured", feature_array, _mean_tree_prediction(nodes, "measured"))


def _mean_tree_prediction(nodes: Sequence[Row], feature_array: str) -> str:
    """Return a SQL expression that traverses every tree and averages the predictions.

    All nodes are flattened into constant arrays. Both child pointers of a leaf refer to the leaf itself.
    """
    node_index = {(node.treeID, node.id): index for index, node in enumerate(nodes)}

    def child_indices(side: str) -> str:
        return _array_literal(
            (node_index[node.treeID, max(node[side], node.id)] for node in nodes), "int"
        )

    split_features = _array_literal(
        (max(node.split.featureIndex, 0) for node in nodes), "int"
    )
    thresholds = _array_literal(
        (sum(node.split.leftCategoriesOrThreshold) for node in nodes), "double"
    )
    probabilities = _array_literal(
        (node.impurityStats[1] / max(sum(node.impurityStats), 1) for node in nodes),
        "double",
    )
    roots = [index for (_, node_id), index in node_index.items() if node_id == 0]
    next_node = f"IF({feature_array}[{split_features}[at]] <= {thresholds}[at], {child_indices('leftChild')}[at], {child_indices('rightChild')}[at])"
    leaf = f"aggregate(sequence(1, {MAX_DEPTH}), root, (at, level) -> {next_node})"
    return f"aggregate({_array_literal(roots, 'int')}, 0D, (votes, root) -> votes + {probabilities}[{leaf}]) / {len(roots)}"


def _array_literal(values: Iterable[float], element_type: str) -> str:
    """Encode a large constant array as one string, which Spark parses much faster than thousands of literals."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"
