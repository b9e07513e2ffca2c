"""Convert a booster's trees to an MLlib model for prediction, saving and loading."""

from __future__ import annotations

import json
import uuid

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from tabwright.learning.boosting import Booster, Node
from tabwright.runtime import resolve_output_dir, create_small_dataframe

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def to_mllib_model(
    spark: SparkSession, booster: Booster, num_trees: int, params: dict
) -> GBTRegressionModel:
    """Write the first ``num_trees`` trees and ``params`` in MLlib's persistence format and load them as a model."""
    path = resolve_output_dir(spark, None, "trees")
    uid = f"GBTRegressor_{uuid.uuid4().hex[:12]}"

    def build_metadata(class_name: str, param_map: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        fields = {
            "timestamp": 0,
            "paramMap": {"impurity": "variance", **param_map},
            "defaultParamMap": {},
        }
        return json.dumps(header | fields | extra)

    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=booster.width, numTrees=num_trees
    )
    trees = [
        (i, build_metadata("DecisionTreeRegressionModel", {}), booster.weights[i])
        for i in range(num_trees)
    ]
    nodes = [
        (i, _build_node_data(booster, *entry))
        for i in range(num_trees)
        for entry in enumerate(booster.trees[i])
    ]
    create_small_dataframe(spark, [(model_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    tree_metadata_df = create_small_dataframe(
        spark, trees, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    create_small_dataframe(spark, nodes, NODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    return GBTRegressionModel.load(path)


def _build_node_data(booster: Booster, node_id: int, node: Node) -> tuple:
    if node.left < 0:
        right, split = -1, (-1, [], -1)
    elif size := booster.sizes.get(node.feature):
        right = node.left + 1
        split = (
            node.feature,
            np.flatnonzero(~node.test[:size]).astype(float).tolist(),
            size,
        )
    else:
        right = node.left + 1
        split = (node.feature, [booster.thresholds[node.feature][node.test]], -1)
    # Node variance is not computed because neither predictions nor feature importances use it.
    impurity_stats = [node.rows, node.total, node.total * node.mean]
    return (
        node_id,
        node.mean,
        0.0,
        impurity_stats,
        int(node.rows),
        node.gain,
        node.left,
        right,
        split,
    )
