"""A fitted decision tree as an identification key: rules over measurements that lead to a class."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.operators.split import TEST, TRAIN
from florum.plans.prepare import LabelledData

Bounds = dict[str, tuple[float | None, float | None]]


def leaf_rules(model: DecisionTreeClassificationModel, features: list[str]) -> list[tuple[int, Bounds]]:
    """Per leaf, from left to right, its class index and the bounds (above, up to) of each feature.

    The tree is as large as its depth allows, whatever the number of rows it was fitted on.
    """
    rules = []
    waiting = [(model._call_java("rootNode"), {name: (None, None) for name in features})]
    while waiting:
        node, bounds = waiting.pop()
        if node.getClass().getSimpleName() == "LeafNode":
            rules.append((int(node.prediction()), bounds))
            continue
        name, threshold = features[node.split().featureIndex()], node.split().threshold()
        above, up_to = bounds[name]
        # A split further down is always tighter than those before it.
        waiting.append((node.rightChild(), bounds | {name: (threshold, up_to)}))
        waiting.append((node.leftChild(), bounds | {name: (above, threshold)}))
    return rules


def identification_key(model: DecisionTreeClassificationModel, data: LabelledData, prepared: DataFrame) -> DataFrame:
    """One row per rule: its species, bounds, and how many TRAIN and TEST rows meet it and are of that species.

    Every set of measurements meets exactly one rule: each is greater than ``<name>_above`` and at most
    ``<name>_up_to``, where null means no bound.  ``prepared`` holds the rows with the tree's ``features``.
    """
    leaf = model.copy().setLeafCol("leaf").transform(prepared)
    right = F.col("prediction") == F.col("label")
    counts = {(int(r["leaf"]), r["dataset_type"]): (r["n"], r["correct"]) for r in leaf.groupBy("leaf", "dataset_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(right).alias("correct")).collect()}
    rows = [(i + 1, data.classes[label], *(b for name in data.features for b in bounds[name]),
             *counts.get((i, TRAIN), (0, 0)), *counts.get((i, TEST), (0, 0)))
            for i, (label, bounds) in enumerate(leaf_rules(model, data.features))]
    limits = ", ".join(f"{name}_above double, {name}_up_to double" for name in data.features)
    return data.rows.sparkSession.createDataFrame(
        rows, f"rule int, species string, {limits}, train_rows bigint, train_correct bigint, test_rows bigint, test_correct bigint")
