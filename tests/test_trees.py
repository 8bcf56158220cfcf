"""Trees and forests that learn from groups of similar rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from florum.plans import models, trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 3, 6000)
    points = rng.normal(size=(6000, 2)) + np.array([[0, 0], [3, 0], [0, 3]])[labels]
    made = spark.createDataFrame([([*map(float, p), 4.0], float(k), i % 3) for i, (p, k) in enumerate(zip(points, labels))],
                                 "x array<double>, label double, fold int")
    return made.select(array_to_vector("x").alias("features"), F.col("label").alias("label", metadata={"ml_attr": {"type": "nominal", "vals": ["a", "b", "c"]}}),
                       "fold").repartition(3).cache()


def _right(model, rows):
    return model.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_groups_hold_every_row(rows, monkeypatch):
    monkeypatch.setattr(trees, "GROUPS", 100)
    groups = trees.grouped_rows(rows, "features", "label", 8, ["fold"]).cache()
    sizes = {(r["label"], r["fold"]): r["n"] for r in groups.groupBy("label", "fold").agg(F.sum(trees.SIZE).alias("n")).collect()}
    assert sizes == pytest.approx({(r["label"], r["fold"]): r["count"] for r in rows.groupBy("label", "fold").count().collect()})
    assert groups.count() <= 100 + 7 * 7 * 3 * 3  # bounded by the values and labels, however many rows there are
    assert trees.grouped_rows(rows.limit(100), "features", "label", 8).count() == 100


@pytest.mark.parametrize("make", [lambda: models.decision_tree(4), lambda: models.random_forest(5, 4)])
def test_many_rows_are_learned_from_groups(rows, monkeypatch, make):
    """The number of rows that a fit handles does not grow with the table, and the model is as good."""
    estimator, seen, grouped = make(), [], trees.grouped_rows
    plain = estimator.fit(rows)
    monkeypatch.setattr(trees, "GROUPS", 1000)
    monkeypatch.setattr(trees, "grouped_rows", lambda *args: seen.append(grouped(*args)) or seen[-1])
    fitted = estimator.fit(rows)
    assert seen[0].count() < 3500
    assert fitted.numClasses == 3 and _right(fitted, rows) == pytest.approx(_right(plain, rows), abs=0.015)
