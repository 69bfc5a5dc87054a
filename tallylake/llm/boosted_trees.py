"""Gradient-boosted trees trained with Spark ML and scored in NumPy on executors, avoiding a JVM round trip."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tallylake.sources.scratch import new_scratch_dir
from tallylake.sources.storage import join_path


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. Leaves point to themselves, so every row can take ``depth`` steps."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the raw margin for each row. A positive margin means label 1 is more likely."""
        flat_rows = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        margins = np.zeros(len(rows))
        for root in self.roots:
            nodes = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_right = flat_rows.take(
                    row_offsets + self.features.take(nodes)
                ) > self.thresholds.take(nodes)
                nodes = self.children.take(2 * nodes + goes_right)
            margins += self.values.take(nodes)
        return margins


def fit_trees(
    train_df: DataFrame, trees: int, depth: int, step_size: float = 0.5
) -> BoostedTrees:
    """Train a classifier on a ``features`` array column and a binary (0 or 1) ``label`` column."""
    spark = train_df.sparkSession
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=step_size,
        minInstancesPerNode=5,
        maxBins=64,
        seed=0,
    )
    model = gbt.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    model_path = new_scratch_dir(spark, "trees")
    model.save(model_path)
    nodes = sorted(
        spark.read.parquet(join_path(model_path, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )

    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    weights = model.treeWeights
    splits = [node.split for node in nodes]
    child_ids = [
        (node.leftChild, node.rightChild) if node.leftChild >= 0 else (node.id, node.id)
        for node in nodes
    ]
    return BoostedTrees(
        roots=np.array([node_index[tree, 0] for tree in range(len(weights))]),
        features=np.array([max(split.featureIndex, 0) for split in splits]),
        thresholds=np.array(
            [(split.leftCategoriesOrThreshold or [0.0])[0] for split in splits]
        ),
        children=np.array(
            [
                node_index[node.treeID, child]
                for node, pair in zip(nodes, child_ids)
                for child in pair
            ]
        ),
        values=np.array([node.prediction * weights[node.treeID] for node in nodes]),
        depth=depth,
    )
