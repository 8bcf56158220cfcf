"""Corrected probabilities, nearest specimens, halving rounds and drift alarms against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from florum import jobs
from florum.operators.calibrate import calibrated_probabilities
from florum.operators.neighbours import similar_specimens
from florum.operators.specimens import FEATURES, labelled_rows
from florum.plans.halving import halving_search
from florum.plans.prepare import prepare_labelled
from florum.sources.tables import read_table
from florum.streaming.drift import COUNTS, drift_alarms, start_drift_counts, training_medians

SAVED = "run_id bigint, model string, specimen_id bigint, label double, probability array<double>, dataset_type string"


def _isotonic(points: list[tuple[float, int]]):
    """Best non-decreasing fit by its min-max formula, as a function that is linear between scores."""
    at = sorted({x for x, _ in points})
    hits, n = ([sum(f(y) for x, y in points if x == a) for a in at] for f in (int, lambda y: 1))
    fit = [max(min(sum(hits[i:j + 1]) / sum(n[i:j + 1]) for j in range(place, len(at))) for i in range(place + 1)) for place in range(len(at))]
    return lambda x: float(np.interp(x, at, fit))


def test_calibration_is_the_best_monotone_fit_of_the_other_half(spark):
    draw = random.Random(4)
    rows = []  # made-up scores with ties; run 3 has a single specimen, so its other half is empty
    for run, size in ((1, 150), (2, 20), (3, 1)):
        for s in range(size):
            p = round(draw.random(), 2)
            rows.append((run, "tree", s, float(draw.random() < p * p), [1 - p, p], "TEST"))
    rows += rows[:10] + [(1, "tree", 5, 1.0, [0.0, 1.0], "TRAIN")]
    found = calibrated_probabilities(spark.createDataFrame(rows, SAVED).repartition(3)).collect()
    half = lambda s: int(hashlib.md5(f"half:42:{s}".encode()).hexdigest()[:8], 16) % 2
    tests = [r for r in rows if r[-1] == "TEST"]
    fits = {(run, h, k): _isotonic([(r[4][k], r[3] == k) for r in tests if r[0] == run and half(r[2]) != h])
            for run in (1, 2) for h in (0, 1) for k in (0, 1)}
    assert sorted((r.run_id, r.specimen_id, r.label, r.probability) for r in found) == sorted((r[0], r[2], r[3], r[4]) for r in tests)
    for r in found:
        expected = [fits[r.run_id, half(r.specimen_id), k](p) for k, p in enumerate(r.probability)] if r.run_id < 3 else r.probability
        expected = [e / sum(expected) for e in expected] if sum(expected) else r.probability
        assert r.calibrated == pytest.approx(expected)


def test_calibration_of_saved_runs(spark, sf001, odd):
    found = jobs.calibrated_probabilities(spark, sf001).persist()
    assert found.count() == read_table(spark, sf001, "saved_predictions").filter("dataset_type = 'TEST'").count()
    assert found.filter("abs(aggregate(calibrated, 0D, (a, x) -> a + x) - 1) > 1e-9 or array_min(calibrated) < 0").isEmpty()
    error = lambda c: F.avg(F.aggregate(F.transform(c, lambda p, k: (p - (k == F.col("label")).cast("double")) ** 2), F.lit(0.0), lambda a, x: a + x))
    before, after = found.agg(error("probability"), error("calibrated")).first()
    found.unpersist()
    assert after < before
    assert jobs.calibrated_probabilities(spark, odd).count() == read_table(spark, odd, "saved_predictions").filter("dataset_type = 'TEST'").count()


@pytest.mark.parametrize("leaf_rows", [20, 20_000])
def test_nearest_specimens_match_brute_force(spark, leaf_rows):
    draw = random.Random(5)
    # Invented specimens: tied measurements, measured again, one far off, and a constant width.
    known = [(draw.randrange(120), draw.choice("ab"), round(draw.gauss(5, 1), 1), round(draw.gauss(3, 2), 1), 2.0, float(draw.randrange(3)))
             for _ in range(300)] + [(999, "a", 80.0, 3.0, 2.0, 1.0)] + [(5, "b", 5.0, 3.0, 2.0, 1.0)] * 30
    samples = [(i, round(draw.gauss(5, 1), 1), round(draw.gauss(3, 2), 1), 7.0, 1.0) for i in range(60)]
    samples += [samples[0], (70, 79.0, 3.0, 2.0, 1.0), (71, None, 3.0, 2.0, 1.0)] + [(i, 30.0 + i / 100, 3.0, 2.0, 1.0) for i in range(100, 150)]
    labelled = spark.createDataFrame(known, "specimen_id bigint, class string, " + ", ".join(f"{f} double" for f in FEATURES))
    found = defaultdict(list)
    for r in similar_specimens(spark.createDataFrame(samples, "sample_id bigint, " + ", ".join(f"{f} double" for f in FEATURES)), labelled,
                               leaf_rows=leaf_rows).orderBy("sample_id", "rank").collect():
        found[r.sample_id].append((r["rank"], r.distance, r.specimen_id, r["class"]))
    deviations = [float(np.std([k[2 + j] for k in known], ddof=1)) for j in range(4)]
    assert set(found) == {s[0] for s in samples} - {71}
    for sample in samples[:-51] + samples[-50:]:
        best = {}
        for i, name, *at in known:
            d = round(math.sqrt(sum(((a - b) / s) ** 2 for a, b, s in zip(at, sample[1:], deviations) if s)), 6)
            best[i] = min(best.get(i, (d, name)), (d, name))
        expected = sorted((d, i, name) for i, (d, name) in best.items())[:5]
        assert [f[0] for f in found[sample[0]]] == [1, 2, 3, 4, 5]
        assert [f[2:] for f in found[sample[0]]] == [e[1:] for e in expected]
        assert [f[1] for f in found[sample[0]]] == pytest.approx([e[0] for e in expected], abs=2e-6)


def test_nearest_specimens_without_spread_or_rows(spark):
    shape = ", ".join(f"{f} double" for f in FEATURES)
    samples = spark.createDataFrame([(1, 1.0, 2.0, 3.0, 4.0)], f"sample_id bigint, {shape}")
    alike = spark.createDataFrame([(i, "a", 5.0, 5.0, 5.0, 5.0) for i in (3, 2, 2)], f"specimen_id bigint, class string, {shape}")
    assert [tuple(r) for r in similar_specimens(samples, alike).orderBy("rank").collect()] == [(1, 1, 2, "a", 0.0), (1, 2, 3, "a", 0.0)]
    assert similar_specimens(samples, alike.limit(0)).count() == 0 and similar_specimens(samples.limit(0), alike).count() == 0


def test_halving_rounds(spark, sf0001, tmp_path):
    grid = [("maxDepth", ["2", "5", "7"]), ("impurity", ["gini", "entropy"]), ("minInstancesPerNode", ["1", "5"])]
    with prepare_labelled(read_table(spark, sf0001, "specimens"), read_table(spark, sf0001, "taxa")) as data:
        result = halving_search(data, str(tmp_path / "scored"), "decision_tree", grid=grid)
        rows = result.rounds.orderBy("round", "position").collect()
        assert result.scored.count() == data.rows.count()
        fold_rows = data.rows.filter("fold <> 0").count()
    for number, size in ((1, 12), (2, 4), (3, 1)):
        own = [r for r in rows if r["round"] == number]
        best = sorted(own, key=lambda r: (-r.weighted_f1, r.position))[:max(1, size // 3)]
        assert len(own) == size and {r.position for r in own if r.kept} == {r.position for r in best}
        assert number == 3 or {r.position for r in rows if r["round"] == number + 1} == {r.position for r in best}
    assert rows[-1].fitting_rows == fold_rows and rows[-1].params == result.best_params
    assert result.test_metrics.first().weighted_f1 > 0.6


def test_drift_counts_resume(spark, sf0001, tmp_path):
    labelled = labelled_rows(read_table(spark, sf0001, "specimens"), read_table(spark, sf0001, "taxa"))
    baseline = training_medians(labelled)
    trained = labelled.select(*FEATURES).collect()
    medians = {r.measurement: r["median"] for r in baseline.collect()}
    assert medians == {f: median(r[f] for r in trained) for f in FEATURES}

    table, source = pq.read_table(f"{sf0001}/field_samples.parquet"), tmp_path / "arrivals"
    source.mkdir()
    schema, folders = read_table(spark, sf0001, "field_samples").schema, (str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    half = table.num_rows // 2
    pq.write_table(table.slice(half), source / "part-0.parquet")
    start_drift_counts(spark, medians, str(source), schema, *folders).awaitTermination()
    pq.write_table(table.slice(0, half + 9), source / "part-1.parquet")  # nine samples arrive again
    start_drift_counts(spark, medians, str(source), schema, *folders, max_files_per_trigger=1).awaitTermination()

    expected = defaultdict(list)
    for r in {r["sample_id"]: r for r in table.to_pylist() if all(r[f] is not None for f in FEATURES)}.values():
        monday = r["captured_at"].date() - timedelta(days=r["captured_at"].weekday())
        for f in FEATURES:
            expected[r["device"], monday, f].append(r[f] > medians[f])
    found = drift_alarms(spark.read.schema(COUNTS).parquet(folders[0]), baseline).collect()
    assert len(found) == len(expected)
    for r in found:
        above = expected[r.device, r.week.date(), r.measurement]
        share = sum(t[r.measurement] > medians[r.measurement] for t in trained) / len(trained)
        assert (r.samples, r.sample_share, r.training_share) == (len(above), pytest.approx(sum(above) / len(above)), pytest.approx(share))
        assert r.alarm == (abs(r.sample_share - r.training_share) > 2 / math.sqrt(r.samples))
