"""Operators on small hand-built tables: labels, scaling, split, metrics, ROC, naive Bayes."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from florum.operators import metrics, naive_bayes as nb, roc, split
from florum.operators.labels import class_names, label_index, with_label
from florum.operators.scaling import MINMAX, STANDARD, scaled_columns
from florum.operators.specimens import labelled_rows, validate_specimens

SPECIMEN_SCHEMA = ("specimen_id bigint, species string, sepal_length double, sepal_width double, "
                   "petal_length double, petal_width double")
TAXA_SCHEMA = ("taxon_code string, accepted_name string, aliases array<string>, "
               "common_name string, described_year int, status string")


def _taxa(spark):
    # Made-up catalogue for the test.
    return spark.createDataFrame([
        ("AAA", "Genus-alpha", ["G. alpha", "Genus alpha"], "alpha", 1900, "accepted"),
        ("BBB", "Genus-beta", [], "beta", 1950, "provisional"),
    ], TAXA_SCHEMA)


def test_label_order_by_frequency_then_name(spark):
    rows = spark.createDataFrame([("z",), ("b",), ("a",), ("z",)], "class string")
    assert class_names(rows) == ["z", "a", "b"]
    table = {r["class"]: (r["n"], r["label"]) for r in label_index(rows).collect()}
    assert table == {"z": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0)}
    labelled = with_label(rows, ["z", "a", "b"])
    assert labelled.schema["label"].metadata["ml_attr"]["vals"] == ["z", "a", "b"]


def test_standard_and_minmax_scaling(spark):
    rows = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 6.0, 7.0)],
                                 "id int, a double, b double")
    z = {r["id"]: (r["z_a"], r["z_b"]) for r in
         scaled_columns(rows, ["a", "b"], STANDARD, "z_", ["id"]).collect()}
    assert z[1][0] == pytest.approx(-0.7559289, abs=1e-6)
    assert z[2][0] == pytest.approx(-0.3779645, abs=1e-6)
    assert z[3][0] == pytest.approx(1.1338934, abs=1e-6)
    assert all(v[1] == 0.0 for v in z.values())
    m = {r["id"]: (r["m_a"], r["m_b"]) for r in
         scaled_columns(rows, ["a", "b"], MINMAX, "m_", ["id"]).collect()}
    assert [m[i][0] for i in (1, 2, 3)] == pytest.approx([0.0, 0.2, 1.0])
    assert all(v[1] == 0.5 for v in m.values())


def test_label_resolution_and_reasons(spark):
    # Made-up raw labels covering every clean-up rule.
    specimens = spark.createDataFrame([
        (1, " Genus-alpha\t", 5.0, 3.0, 1.0, 0.2),
        (2, "GENUS-ALPHA", 5.0, 3.0, 1.0, 0.2),
        (3, "g. alpha", 5.0, 3.0, 1.0, 0.2),
        (4, "Genus‑beta", 5.0, 3.0, 1.0, 0.2),
        (5, "   ", 5.0, 3.0, 1.0, 0.2),
        (6, None, 5.0, 3.0, 1.0, 0.2),
        (7, "unknown", 5.0, 3.0, 1.0, 0.2),
        (8, "genus-beta", None, 3.0, 1.0, 0.2),
        (9, "genus-beta", 50.0, 3.0, 1.0, 0.0),
        (9, "genus-beta", 50.0, 3.0, 1.0, 0.0),
    ], SPECIMEN_SCHEMA)
    checked = {(r["specimen_id"], r["reason"], r["class"])
               for r in validate_specimens(specimens, _taxa(spark)).collect()}
    assert checked == {
        (1, None, "Genus-alpha"), (2, None, "Genus-alpha"), (3, None, "Genus-alpha"),
        (4, "unknown_species", None), (5, "no_species", None), (6, "no_species", None),
        (7, "unknown_species", None), (8, "missing_measurement", "Genus-beta"),
        (9, None, "Genus-beta")}
    usable = labelled_rows(specimens, _taxa(spark))
    assert sorted(r["specimen_id"] for r in usable.collect()) == [1, 2, 3, 9, 9]


def test_split_is_layout_independent(spark):
    rows = spark.range(0, 2000).withColumnRenamed("id", "specimen_id")
    a = split.assign_split(rows)
    b = split.assign_split(rows.repartition(7).orderBy(F.rand(3)))
    left = {tuple(r) for r in a.collect()}
    assert left == {tuple(r) for r in b.collect()}
    share = a.filter(F.col("dataset_type") == "TRAIN").count() / 2000
    assert 0.65 < share < 0.75
    assert a.filter((F.col("dataset_type") == "TEST") & F.col("fold").isNotNull()).count() == 0
    assert {r["fold"] for r in a.filter(F.col("dataset_type") == "TRAIN").collect()} == {0, 1, 2}


def test_fold_coverage_rejects_missing_class(spark):
    rows = spark.createDataFrame(
        [(1, "x", "TRAIN", 0), (2, "x", "TRAIN", 1), (3, "y", "TRAIN", 0), (4, "y", "TEST", None)],
        "specimen_id bigint, class string, dataset_type string, fold int")
    coverage = {(r["fitting_set"], r["class"]): r["n"]
                for r in split.fold_class_coverage(rows).collect()}
    assert coverage[("fold_0", "y")] == 0 and coverage[("fold_1", "y")] == 1
    assert coverage[("fold_2", "x")] == 2 and coverage[("train", "y")] == 1
    with pytest.raises(split.MissingClassError):
        split.require_fold_coverage(rows)


def test_metrics_with_a_class_never_predicted(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    r = metrics.classification_report(df).first()
    assert r["accuracy"] == pytest.approx(0.5)
    assert r["weighted_f1"] == pytest.approx(0.466667, abs=1e-6)
    assert r["weighted_precision"] == pytest.approx(0.444444, abs=1e-6)
    assert r["weighted_recall"] == pytest.approx(0.5)
    evaluator = MulticlassClassificationEvaluator()
    for name, column in [("accuracy", "accuracy"), ("f1", "weighted_f1"),
                         ("weightedPrecision", "weighted_precision"),
                         ("weightedRecall", "weighted_recall")]:
        assert r[column] == pytest.approx(evaluator.setMetricName(name).evaluate(df))


def _saved(spark, rows):
    return spark.createDataFrame(
        [(run, float(label), probs, "TEST") for run, label, probs in rows],
        "run_id bigint, label double, probability array<double>, dataset_type string")


def test_roc_with_tied_scores(spark):
    pairs = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]
    saved = _saved(spark, [(1, lab, [1 - s, s]) for lab, s in pairs])
    auc = {r["class_index"]: r["auc"] for r in roc.roc_auc(saved).collect()}
    assert auc[1] == pytest.approx(0.833333, abs=1e-6)
    assert auc[0] == pytest.approx(0.833333, abs=1e-6)
    binned = {r["class_index"]: r["auc"] for r in roc.roc_auc_binned(saved).collect()}
    assert binned[1] == pytest.approx(auc[1], abs=0.005)
    curve = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in
                   roc.roc_curve(saved).filter("class_index = 1").collect())
    assert curve == [(0.1, 1.0, 1.0), (0.3, 2 / 3, 1.0), (0.4, 1 / 3, 1.0),
                     (0.8, 1 / 3, 2 / 3), (0.9, 0.0, 1 / 3)]
    df = spark.createDataFrame([(float(lab), 1 - s, s) for lab, s in pairs],
                               "label double, other double, score double")
    vec = VectorAssembler(inputCols=["other", "score"], outputCol="raw").transform(df)
    expected = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(vec)
    assert auc[1] == pytest.approx(expected)


def test_roc_prefix_sums_span_partitions(spark):
    rnd = random.Random(7)
    rows = []
    for run in (1, 2):
        for _ in range(3000 if run == 1 else 50):
            label = rnd.randrange(3)
            p = [rnd.random() for _ in range(3)]
            p[label] += 0.3
            total = sum(p)
            rows.append((run, label, [round(v / total, 3) for v in p]))
    saved = _saved(spark, rows)
    got = {(r["run_id"], r["class_index"], r["threshold"]): (r["fpr"], r["tpr"])
           for r in roc.roc_curve(saved).collect()}
    pdf = pd.DataFrame(rows, columns=["run", "label", "p"])
    expected = {}
    for run in (1, 2):
        part = pdf[pdf.run == run]
        for k in range(3):
            scores = part.p.map(lambda v, k=k: v[k])
            pos = part.label == k
            for t in sorted(set(scores)):
                expected[(run, k, t)] = ((scores[~pos] >= t).sum() / (~pos).sum(),
                                         (scores[pos] >= t).sum() / pos.sum())
    assert set(got) == set(expected)
    for key, (fpr, tpr) in expected.items():
        assert got[key] == pytest.approx((fpr, tpr))
    aucs = {(r["run_id"], r["class_index"]): r["auc"] for r in roc.roc_auc(saved).collect()}
    approx = {(r["run_id"], r["class_index"]): r["auc"]
              for r in roc.roc_auc_binned(saved).collect()}
    for key, value in aucs.items():
        part = pdf[pdf.run == key[0]]
        s = part.p.map(lambda v: v[key[1]])
        pos, neg = s[part.label == key[1]].to_numpy(), s[part.label != key[1]].to_numpy()
        brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert value == pytest.approx(brute)
        assert abs(approx[key] - value) <= 0.005


def test_naive_bayes_closed_form_matches_mllib(spark):
    rnd = random.Random(3)
    data = [(float(rnd.randrange(3)), rnd.random(), rnd.random(), rnd.random())
            for _ in range(400)]
    df = spark.createDataFrame(data, "label double, a double, b double, c double")
    stats = nb.collect_fold_stats(df.withColumn("f", F.lit(0)), ["a", "b", "c"], 3, "f")[0]
    model = nb.fit_from_stats(stats, 1.0)
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    mllib = NaiveBayes(smoothing=1.0).fit(vec)
    assert list(mllib.pi.toArray()) == pytest.approx(list(model.log_prior), abs=1e-12)
    theta = mllib.theta.toArray()
    for k in range(3):
        assert list(theta[k]) == pytest.approx(list(model.log_weights[k]), abs=1e-12)
    ours = nb.predict(df, model, [F.col("a"), F.col("b"), F.col("c")]).select("prediction")
    theirs = mllib.transform(vec).select("prediction")
    assert [r[0] for r in ours.collect()] == [r[0] for r in theirs.collect()]
    table = {r["label"]: r for r in nb.model_table(df, ["a", "b", "c"], 1.0).collect()}
    for k in range(3):
        assert table[float(k)]["log_prior"] == pytest.approx(model.log_prior[k])
        assert math.isclose(sum(math.exp(table[float(k)][f"w{j}"]) for j in range(3)), 1.0)


def test_repeated_rows_are_each_scored(spark):
    df = spark.createDataFrame([(0.0, 0.5, 0.5)] * 3, "label double, a double, b double")
    model = nb.fit_from_stats([nb.ClassStats(3, (1.5, 1.5))], 1.0)
    assert nb.predict(df, model, [F.col("a"), F.col("b")]).count() == 3


def test_binned_area_refines_until_exact(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(600):
        label = rnd.randrange(2)
        score = round(min(1.0, max(0.0, rnd.gauss(0.6 if label else 0.4, 0.2))), 3)
        rows.append((1, label, [1 - score, score]))
    saved = _saved(spark, rows)
    exact = {r["class_index"]: r["auc"] for r in roc.roc_auc(saved).collect()}
    coarse = {r["class_index"]: r["auc"] for r in
              roc.roc_auc_binned(saved, bins=4, tolerance=1.0).collect()}
    refined = {r["class_index"]: r["auc"] for r in
               roc.roc_auc_binned(saved, bins=10, tolerance=0.0).collect()}
    assert abs(coarse[1] - exact[1]) > 1e-4
    for k in (0, 1):
        assert refined[k] == pytest.approx(exact[k], abs=1e-12)
    bounded = {r["class_index"]: r["auc"] for r in
               roc.roc_auc_binned(saved, bins=4, tolerance=0.005).collect()}
    for k in (0, 1):
        assert abs(bounded[k] - exact[k]) <= 0.005


def test_measurement_anomalies_flag_mm_and_zero(spark):
    from florum.operators.quality import measurement_anomalies
    # Made-up measurements: batch "b" has one value typed in mm and one zero placeholder.
    rows = [("a", "x", 5.0, 3.0, 1.5, 0.2)] * 20 + [
        ("b", "x", 50.0, 3.0, 1.5, 0.2), ("b", "x", 5.0, 3.0, 0.0, 0.2),
        ("b", "x", 5.1, 3.1, 1.4, 0.3)]
    df = spark.createDataFrame(rows, "source_file string, class string, sepal_length double, "
                                     "sepal_width double, petal_length double, petal_width double")
    out = {r["source_file"]: (r["n"], r["n_mm"], r["n_zero"])
           for r in measurement_anomalies(df).collect()}
    assert out == {"a": (20, 0, 0), "b": (3, 1, 1)}


def test_naive_bayes_computes_features_once_a_row(spark, capsys):
    """Scores are plain sums over a column of features; inside a lambda, each class would compute the features again."""
    df = spark.createDataFrame([(1.0, 2.0)], ["a", "b"])
    model = nb.fit_from_stats([nb.ClassStats(3, (1.5, 1.5)), nb.ClassStats(2, (0.5, 2.5))], 1.0)
    nb.predict(df, model, [F.sqrt("a"), F.sqrt("b")]).select("prediction").explain()
    plan = capsys.readouterr().out
    assert "zip_with" not in plan and plan.count("SQRT(a") == 1
