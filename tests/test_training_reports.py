"""Balanced training, accuracy at unseen sites, exported weights and the identification key."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from florum import jobs
from florum.operators.specimens import FEATURES, labelled_rows
from florum.plans import deploy, experiments
from florum.plans.prepare import prepare_labelled, prepare_rows
from florum.session import latest_version
from florum.sources.tables import read_table


@pytest.fixture(scope="module")
def data(spark, sf0001):
    with prepare_labelled(read_table(spark, sf0001, "specimens"), read_table(spark, sf0001, "taxa")) as prepared:
        yield prepared


@pytest.fixture(scope="module")
def plain(data):
    """The prepared rows on their own: measurements, labels and whether a row is in TRAIN."""
    rows = data.rows.select(*FEATURES, "label", "dataset_type").toPandas()
    return rows[FEATURES].to_numpy(), rows["label"].to_numpy().astype(int), (rows["dataset_type"] == "TRAIN").to_numpy()


def test_balanced_training(data, plain):
    found = {(r.model, r.training, r["class"]): r for r in experiments.balanced_training(data).collect()}
    assert len(found) == 4 * 2 * data.num_classes
    x, label, train = plain
    scaled, classes = (x - x.min(0)) / (x.max(0) - x.min(0)), range(data.num_classes)
    n = np.bincount(label[train], minlength=data.num_classes)
    for training, weight in (("as_is", np.ones(len(n))), ("balanced", n.sum() / (len(n) * n))):
        sums = np.array([scaled[train & (label == k)].sum(0) * weight[k] for k in classes])
        scores = np.log((n * weight + 1) / (n.sum() + len(n))) + scaled @ np.log((sums + 1) / (sums.sum(1, keepdims=True) + 4)).T
        predicted = scores.argmax(1)
        for k, name in enumerate(data.classes):
            r, of_class = found["naive_bayes", training, name], ~train & (label == k)
            assert (r.support, r.predicted) == (of_class.sum(), (~train & (predicted == k)).sum())
            assert r.recall == pytest.approx((of_class & (predicted == k)).sum() / max(1, r.support))
            assert r.precision == pytest.approx((of_class & (predicted == k)).sum() / max(1, r.predicted))
    recall = {t: sum(found["logistic_regression", t, name].recall for name in data.classes) for t in ("as_is", "balanced")}
    assert recall["balanced"] > recall["as_is"]


def test_identification_key(spark, sf0001, plain):
    """Each row meets exactly one rule, and the counts are those of the rows that meet it."""
    rules = jobs.identification_key(spark, sf0001).collect()
    x, label, train = plain
    names = [r["class"] for r in jobs.label_index(spark, sf0001).orderBy("label").collect()]
    met = np.zeros(len(x), dtype=int)
    for r in rules:
        inside = np.ones(len(x), dtype=bool)
        for j, name in enumerate(FEATURES):
            above, up_to = r[f"{name}_above"], r[f"{name}_up_to"]
            inside &= (x[:, j] > (-np.inf if above is None else above)) & (x[:, j] <= (np.inf if up_to is None else up_to))
        met += inside
        right = label == names.index(r.species)
        assert (r.train_rows, r.train_correct, r.test_rows, r.test_correct) == tuple(
            int(s.sum()) for s in (inside & train, inside & train & right, inside & ~train, inside & ~train & right))
        assert r.train_correct == np.bincount(label[inside & train]).max()
    assert (met == 1).all() and [r.rule for r in rules] == list(range(1, len(rules) + 1))
    assert sum(r.test_correct for r in rules) > 0.7 * (~train).sum()


def test_exported_weights_give_the_models_probabilities(spark, sf0001, data):
    table = jobs.export_model_weights(spark, sf0001)
    assert spark.read.text(latest_version(spark, "model_weights", sf0001)).count() == data.num_classes + 1
    rows = sorted(table.collect())
    assert [(r.label, r["class"]) for r in rows] == [(float(k), name) for k, name in enumerate(data.classes)]
    weights = np.array([r[2:] for r in rows])
    assert np.abs(weights.sum(0)).max() < 1e-9
    fitted = deploy.fit_species_model(data).transform(data.rows).select(*FEATURES, vector_to_array("probability").alias("p")).toPandas()
    scores = np.exp(weights[:, 0] + fitted[FEATURES].to_numpy() @ weights[:, 1:].T)
    assert np.abs(scores / scores.sum(1, keepdims=True) - np.stack(fitted["p"])).max() < 1e-9


def test_constant_measurements_get_no_weight(spark):
    rows = spark.createDataFrame([(i, float(i % 2), 3.0, "ab"[i % 2]) for i in range(40)], "id long, size double, same double, class string")
    with prepare_rows(rows, ["size", "same"], "id") as small:
        found = deploy.weight_table(deploy.fit_species_model(small, features=["size", "same"]), ["size", "same"]).collect()
    assert all(r.w_same == 0 and abs(r.w_size) > 0.1 for r in found)


def test_unseen_sites(spark, sf0001):
    found = jobs.unseen_sites(spark, sf0001).collect()
    rows = labelled_rows(read_table(spark, sf0001, "specimens"), read_table(spark, sf0001, "taxa"), keep=["site_id"])
    assert {r.site_id: r.n for r in found} == {r.site_id: r["count"] for r in rows.groupBy("site_id").count().collect()}
    total = sum(r.n for r in found)
    assert all(sum(r.n * r[c] for r in found) > 0.7 * total for c in ("known_accuracy", "unseen_accuracy"))


def test_a_site_with_its_own_species_is_only_known(spark):
    """Made-up rows: the species of site 7 grows nowhere else, so a model that has no row of the site never names it."""
    rows = [(i, site, float(site == 7) * 9 + i % 3, "rare" if site == 7 else "ab"[i % 2]) for site in range(12) for i in range(site * 100, site * 100 + 60)]
    table = spark.createDataFrame(rows, "specimen_id long, site_id long, size double, class string")
    with prepare_rows(table, ["size"], "specimen_id") as small:
        found = {r.site_id: r for r in experiments.unseen_sites(small).collect()}
    assert found[7].known_accuracy == 1 and found[7].unseen_accuracy == 0
    with prepare_rows(table.filter("site_id = 7 or site_id = 3").withColumn("site_id", F.lit(None).cast("long")), ["size"], "specimen_id") as small:
        (only,) = experiments.unseen_sites(small).collect()
    assert only.n == 120 and only.known_accuracy > 0.5 and only.unseen_accuracy is None
