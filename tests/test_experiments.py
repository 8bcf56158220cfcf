"""Experiments on the training data, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from florum import jobs
from florum.operators.drift import sample_drift
from florum.operators.quality import faulty
from florum.operators.specimens import FEATURES
from florum.plans.prepare import prepare_rows
from florum.plans.single import fit_on_rows


def flowers(spark, n=240):
    """Two classes of rows that differ in size; some values are zero or typed in mm."""
    rows = []
    for i in range(n):
        kind = i % 3 == 0
        values = [(4.0 if kind else 6.0) + (i * 7 + j) % 10 / 10 + j * (0.5 if kind else -0.5) for j in range(4)]
        if i % 40 == 5:
            values[i % 4] = 0.0
        if i % 40 == 7:
            values[i % 4] *= 10
        rows.append((i // 2, "a" if kind else "b", *values))
    return spark.createDataFrame(rows, ["specimen_id", "class", *FEATURES])


@pytest.fixture(scope="module")
def data(spark):
    with prepare_rows(flowers(spark), FEATURES, "specimen_id") as prepared:
        yield prepared


def test_faulty_rows_by_exact_median(spark, data):
    rows = [r for r in data.rows.withColumn("bad", faulty(data.rows)).collect()]
    for r in rows:
        mid = {f: median(x[f] for x in rows if x["class"] == r["class"]) for f in FEATURES}
        assert r["bad"] == any(r[f] == 0 or r[f] >= 5 * mid[f] for f in FEATURES)
    assert 0 < sum(r["bad"] for r in rows) < len(rows)
    assert not data.rows.limit(0).withColumn("bad", faulty(data.rows.limit(0))).count()


def naive_bayes(fitting, scored, smoothing):
    """Labels that multinomial naive Bayes gives, with min-max scaling fitted on ``fitting``."""
    low, high = [min(r[f] for r in fitting) for f in FEATURES], [max(r[f] for r in fitting) for f in FEATURES]

    def scaled(r):
        return [min(1.0, max(0.0, (r[f] - a) / (b - a))) for f, a, b in zip(FEATURES, low, high)]

    scores = []
    for k in (0.0, 1.0):
        own = [scaled(r) for r in fitting if r["label"] == k]
        sums = [sum(c) for c in zip(*own)]
        weights = [math.log((s + smoothing) / (sum(sums) + 4 * smoothing)) for s in sums]
        prior = math.log((len(own) + smoothing) / (len(fitting) + 2 * smoothing))
        scores.append([prior + sum(x * w for x, w in zip(scaled(r), weights)) for r in scored])
    return [0.0 if a >= b else 1.0 for a, b in zip(*scores)]


def test_naive_bayes_learns_scaling_from_its_fitting_rows(data):
    train, test = data.rows.filter("dataset_type = 'TRAIN'"), data.rows.filter("dataset_type = 'TEST'")
    rows = fit_on_rows("naive_bayes", data, train.filter("fold <> 0"), test).collect()
    assert [r["prediction"] for r in rows] == naive_bayes(train.filter("fold <> 0").collect(), rows, 1.0)


def test_drift_is_the_largest_gap_between_shares(spark):
    training = spark.createDataFrame([(float(v),) * 4 for v in (1, 1, 2, 3, 5, 8)], FEATURES)
    samples = spark.createDataFrame(
        [(1, "d", *[2.0] * 4), (1, "d", *[2.0] * 4), (2, "d", *[4.0] * 4), (3, "e", *[9.0] * 4), (4, "e", None, *[1.0] * 3)],
        ["sample_id", "device", *FEATURES])
    found = {(r.device, r.samples, r.sample_mean, round(r.distance, 9)) for r in sample_drift(samples, training).collect()}
    assert found == {("d", 2, 3.0, round(1 / 3, 9)), ("e", 1, 9.0, 1.0)}


def test_doubtful_labels_judge_every_row(spark, sf0001):
    rows = jobs.doubtful_labels(spark, sf0001)
    assert rows.count() == jobs.train_test_split(spark, sf0001).count()
    assert rows.filter("predicted = class").count() >= 0.75 * rows.count()
    assert not rows.filter((F.col("predicted") != F.col("class")) & (F.col("own_probability") > 0.5)).count()


def test_retraining_keeps_the_better_model(spark, sf0001):
    rows = {r.model: r for r in jobs.retrain_with_uploads(spark, sf0001).collect()}
    assert rows["candidate"].fitting_rows > rows["current"].fitting_rows
    assert rows["candidate"].chosen == (rows["candidate"].accuracy > rows["current"].accuracy) != rows["current"].chosen
