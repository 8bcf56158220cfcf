"""Invariants of the fitted and tuned models on the small tables."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from florum.functions.arrays import argmax_index
from florum.operators.metrics import classification_report
from florum.plans import deploy, single
from florum.plans.prepare import prepare_labelled
from florum.sources.tables import read_table

FLOORS = {"logistic_regression": 0.75, "decision_tree": 0.72, "random_forest": 0.72,
          "mlp": 0.7, "naive_bayes": 0.0}


@pytest.fixture(scope="module")
def data(spark, sf0001):
    prepared = prepare_labelled(read_table(spark, sf0001, "specimens"),
                                read_table(spark, sf0001, "taxa"))
    yield prepared
    prepared.release()


def _check_scored(df, n_classes):
    total = F.aggregate("probability", F.lit(0.0), lambda a, x: a + x)
    bad = df.filter((F.abs(total - 1.0) > 1e-9) | (F.size("probability") != n_classes)
                    | (argmax_index("probability").cast("double") != F.col("prediction")))
    assert bad.count() == 0


@pytest.mark.parametrize("model", ["logistic_regression", "decision_tree", "random_forest",
                                   "gaussian_naive_bayes"])
def test_single_fits_score_test_rows(data, model):
    scored = single.fit_and_score(model, data)
    assert scored.count() == data.rows.filter(F.col("dataset_type") == "TEST").count()
    _check_scored(scored, data.num_classes)
    assert classification_report(scored).first()["accuracy"] >= 0.7


def test_saved_model_scores_the_same(spark, data, sf0001, tmp_path):
    model = deploy.fit_species_model(data)
    path = deploy.save_model(model, str(tmp_path / "model"))
    samples = read_table(spark, sf0001, "field_samples")
    before = deploy.classify(model, samples).collect()
    after = deploy.classify(PipelineModel.load(path), samples).collect()
    assert [tuple(r) for r in before] == [tuple(r) for r in after]
    scored = model.transform(data.rows)
    assert classification_report(scored).first()["accuracy"] >= 0.75


def test_decision_grid_covers_both_pairs(data):
    grid = deploy.decision_grid(data, model_names=["logistic_regression", "naive_bayes"],
                                steps=12)
    rows = grid.collect()
    assert len(rows) == 2 * 2 * 12 * 12
    assert {r["pair"] for r in rows} == {"sepal_length/sepal_width", "petal_length/petal_width"}
    assert {r["species"] for r in rows} <= set(data.classes)
    for pair in ("sepal_length/sepal_width", "petal_length/petal_width"):
        xs = sorted({r["x"] for r in rows if r["pair"] == pair})
        ys = sorted({r["y"] for r in rows if r["pair"] == pair})
        assert len(xs) == 12 and len(ys) == 12
    petal = [r["species"] for r in rows if r["pair"] == "petal_length/petal_width"
             and r["model"] == "logistic_regression"]
    assert len(set(petal)) >= 2
