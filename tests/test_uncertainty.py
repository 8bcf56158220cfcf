"""Confidence intervals, prediction sets, shuffled measurements and the order statistics beneath them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from florum import jobs
from florum.operators.intervals import metric_intervals
from florum.operators.selection import kth_smallest, numbered
from florum.plans.importance import shuffled_variants
from florum.sources.tables import read_table

SAVED = "run_id bigint, model string, specimen_id bigint, label double, prediction double, dataset_type string"


def test_kth_smallest_and_numbers(spark):
    draw = random.Random(2)
    values = [draw.choice([0.5, draw.random(), draw.random() * 1e-12, -3.0]) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    assert [kth_smallest(rows, "v", k) for k in (1, 700, 1500, 3000)] == [sorted(values)[k - 1] for k in (1, 700, 1500, 3000)]
    assert [r.v for r in numbered(rows, "at", F.col("v")).orderBy("at").collect()] == sorted(values)
    assert sorted(r["at"] for r in numbered(rows, "at").collect()) == list(range(3000))


def test_intervals_match_plain_resampling(spark):
    """Rows of a specimen are drawn together; made-up predictions, one run of them faultless."""
    draw = random.Random(3)
    rows = [(1, "tree", s, float(s % 3), float(s % 3 if draw.random() < 0.8 else (s + 1) % 3), "TEST")
            for s in range(300) for _ in range(1 + 4 * (s % 5 == 0))]
    found = metric_intervals(spark.createDataFrame(rows + [(2, "mlp", 1, 1.0, 1.0, "TEST"), (1, "tree", 1, 0.0, 1.0, "TRAIN")], SAVED)).orderBy("run_id").collect()
    right, size = np.zeros(300), np.zeros(300)
    for _, _, s, label, prediction, _ in rows:
        right[s], size[s] = right[s] + (label == prediction), size[s] + 1
    drawn = np.random.default_rng(1).integers(0, 300, (20_000, 300))
    low, high = np.quantile(right[drawn].sum(1) / size[drawn].sum(1), [0.025, 0.975])
    first = found[0]
    assert first.n == len(rows) and first.accuracy == pytest.approx(right.sum() / len(rows))
    assert abs(first.accuracy_low - low) < (high - low) / 10 and abs(first.accuracy_high - high) < (high - low) / 10
    assert tuple(found[1])[3:] == (1.0,) * 6


def test_intervals_agree_with_run_metrics(spark, sf0001):
    metrics = {r.run_id: r for r in jobs.run_metrics(spark, sf0001).filter("dataset_type = 'TEST'").collect()}
    for r in jobs.metric_intervals(spark, sf0001).collect():
        assert (r.n, r.accuracy, r.weighted_f1) == (metrics[r.run_id].n, pytest.approx(metrics[r.run_id].accuracy), pytest.approx(metrics[r.run_id].weighted_f1))
        assert 0 <= r.accuracy_low <= r.accuracy <= r.accuracy_high <= 1 and r.weighted_f1_low <= r.weighted_f1_high


def test_shuffling_rearranges_one_feature(spark):
    rows = spark.createDataFrame([(float(i), float(i % 7), -float(i)) for i in range(200)], "label double, a double, b double")
    found = shuffled_variants(rows, ["a", "b"], shuffles=2).collect()
    changed = [r for r in found if r.shuffled == "b"]
    assert len(found) == 200 * 5 and len(changed) == 400
    assert sorted(r.b for r in changed) == sorted(-float(i) for i in range(200) for _ in range(2))
    assert all(r.a == r.label % 7 for r in changed) and sum(r.b == -r.label for r in changed) < 20


def test_shuffled_variants_are_made_as_they_are_read(spark, capsys):
    """Only the pairs of rows are stored, not every variant of them."""
    shuffled_variants(spark.range(20).selectExpr("id as label", "id * 1.0D as a", "id * 2.0D as b"), ["a", "b"]).explain()
    assert "Generate inline" in capsys.readouterr().out



def test_importance_of_measurements(spark, sf0001):
    found = jobs.permutation_importance(spark, sf0001).collect()
    assert len(found) == 20
    for r in found:
        assert r.importance == pytest.approx(r.accuracy - r.shuffled_accuracy) and (r.model == "naive_bayes" or r.accuracy >= 0.7)
    assert all(sorted(r["rank"] for r in found if r.model == m) == [1, 2, 3, 4] for m in {r.model for r in found})


def test_prediction_sets(spark, sf0001):
    found = jobs.prediction_sets(spark, sf0001)
    best = {r.sample_id: r.species for r in jobs.refit_and_predict(spark, sf0001).collect()}
    rows = found.collect()
    assert {r.sample_id for r in rows} == set(best) and len(rows) == len(best) == read_table(spark, sf0001, "field_samples").dropna(
        subset=["sepal_length", "sepal_width", "petal_length", "petal_width"]).select("sample_id").distinct().count()
    assert len({r.threshold for r in rows}) == 1 and 0 < rows[0].threshold < 1
    assert sum(r.species[0] == best[r.sample_id] for r in rows) > 0.95 * len(rows)
