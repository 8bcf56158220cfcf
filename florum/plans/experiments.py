"""Experiments on the training data: what cleaner, newer or differently scaled rows change."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from florum.functions.arrays import array_at
from florum.functions.hashing import key_hash
from florum.operators.labels import class_of
from florum.operators.metrics import class_counts, classification_report, confusion_counts, per_class_scores
from florum.operators.quality import faulty
from florum.operators.scaling import STANDARD
from florum.operators.split import TEST
from florum.plans import deploy, models
from florum.plans.prepare import LabelledData, featurize, train_rows
from florum.plans.single import fit_on_rows, fixed_scorer
from florum.plans.tuned import FIT_ON_ALL, FIT_ON_TRAIN, tune
from florum.sources.tables import write_parquet

CLASSIFIERS = ["logistic_regression", "decision_tree", "random_forest", "naive_bayes", "mlp"]
WEIGHTED = ["logistic_regression", "decision_tree", "random_forest", "naive_bayes"]  # those that can weight rows
SCALED = ["logistic_regression", "naive_bayes", "mlp"]


def _side_by_side(spark: SparkSession, task: Callable, arguments: list) -> list:
    with ThreadPoolExecutor(max_workers=deploy.FITS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(task), arguments))


def _report(scored: DataFrame) -> Row:
    return classification_report(scored).first()


def clean_training(data: LabelledData, quarantine_path: str) -> DataFrame:
    """TEST figures of each classifier, trained on all TRAIN rows and without faulty ones.

    Faulty rows (see :func:`florum.operators.quality.faulty`) are written to ``quarantine_path``.
    """
    spark = data.rows.sparkSession
    train, test = train_rows(data.rows), data.rows.filter(F.col("dataset_type") == TEST)
    marked = train.withColumn("_faulty", faulty(train, data.features))
    write_parquet(marked.filter("_faulty").select(*data.columns), quarantine_path)
    fitting = {"as_is": train, "clean": marked.filter("not _faulty").drop("_faulty")}
    sizes = {name: rows.count() for name, rows in fitting.items()}

    def one(task: tuple[str, str]) -> tuple:
        model, training = task
        report = _report(fit_on_rows(model, data, fitting[training], test))
        return model, training, sizes[training], report["accuracy"], report["weighted_f1"]

    rows = _side_by_side(spark, one, [(model, training) for model in CLASSIFIERS for training in fitting])
    return spark.createDataFrame(
        rows, "model string, training string, fitting_rows bigint, accuracy double, weighted_f1 double")


def balanced_training(data: LabelledData) -> DataFrame:
    """TEST precision and recall per class of each classifier, trained as usual and with rare classes weighted up.

    In balanced training all classes have the same total weight, and the weights sum to the number of TRAIN
    rows.  Every class has a row for each model and training, with zeros where TEST holds none of it.
    """
    sizes = {int(r["label"]): r["count"] for r in train_rows(data.rows).groupBy("label").count().collect()}
    total = sum(sizes.values())
    balanced = [total / (len(sizes) * sizes[k]) if k in sizes else 0.0 for k in range(data.num_classes)]
    weights = {"as_is": None, "balanced": balanced}
    test = data.rows.filter(F.col("dataset_type") == TEST)

    def one(task: tuple[str, str]) -> list[tuple]:
        model, training = task
        scored = fixed_scorer(model, data, weights[training])(test)
        found = {r["class_index"]: r for r in per_class_scores(class_counts(confusion_counts(scored, []), [])).collect()}
        return [(model, training, name, *((found[k]["support"], found[k]["predicted"], found[k]["precision"], found[k]["recall"])
                                          if k in found else (0, 0, 0.0, 0.0))) for k, name in enumerate(data.classes)]

    spark = data.rows.sparkSession
    parts = _side_by_side(spark, one, [(model, training) for model in WEIGHTED for training in weights])
    return spark.createDataFrame([row for part in parts for row in part], "model string, training string, class string, "
                                 "support bigint, predicted bigint, precision double, recall double")


def scaling_leak(data: LabelledData, output_path: str) -> DataFrame:
    """TEST figures of the tuned scaled classifiers, with scaling fitted on all or on the fitting rows."""
    rows = []
    for model in SCALED:
        for fit_on in (FIT_ON_ALL, FIT_ON_TRAIN):
            report = tune(model, data, f"{output_path}/{model}-{fit_on}", fit_on=fit_on).test_metrics().first()
            rows.append((model, fit_on, report["accuracy"], report["weighted_f1"]))
    return data.rows.sparkSession.createDataFrame(
        rows, "model string, fit_on string, accuracy double, weighted_f1 double")


def retrain(data: LabelledData, is_new: str, model_path: str) -> DataFrame:
    """Compare a model trained on old rows with one trained on old and new rows; save the better one.

    ``is_new`` names the column that marks new rows.  Both are scored on all TEST rows, and the
    current one stays on ties.
    """
    spark = data.rows.sparkSession
    train, test = train_rows(data.rows), data.rows.filter(F.col("dataset_type") == TEST)
    fitting = {"current": train.filter(~F.col(is_new)), "candidate": train}

    def one(name: str) -> tuple:
        rows = LabelledData(fitting[name], data.classes, data.features)
        fitted = deploy.fit_species_model(rows, features=data.features)
        report = _report(models.scored_columns(fitted.transform(test), ["label"]))
        return fitted, (name, fitting[name].count(), report["n"], report["accuracy"], report["weighted_f1"])

    (current, a), (candidate, b) = _side_by_side(spark, one, ["current", "candidate"])
    better = b[3] > a[3]
    deploy.save_model(candidate if better else current, model_path)
    return spark.createDataFrame([(*a, not better), (*b, better)], "model string, fitting_rows bigint, test_rows bigint, "
                                                                   "accuracy double, weighted_f1 double, chosen boolean")


def doubtful_labels(data: LabelledData, key: str = "specimen_id", folds: int = 3) -> DataFrame:
    """Every row judged by a model that learned from the other folds only.

    ``own_probability`` is what that model gives the row's own class: the lower, the more doubtful
    is its label.  All rows of a key share a fold, so no copy of a row helps to judge it.
    """
    prepared, _ = featurize(data, STANDARD)
    prepared = prepared.withColumn("fold", (key_hash("fold", key) % folds).cast("int"))

    def one(fold: int) -> DataFrame:
        fitted = models.logistic().fit(prepared.filter(F.col("fold") != fold))
        return models.scored_columns(fitted.transform(prepared.filter(F.col("fold") == fold)), [key, "class", "fold", "label"])

    judged = None
    for part in _side_by_side(data.rows.sparkSession, one, list(range(folds))):
        judged = part if judged is None else judged.unionByName(part)
    return judged.select(
        key, "class", "fold", class_of("prediction", data.classes).alias("predicted"),
        array_at("probability", "label").alias("own_probability"))


def unseen_sites(data: LabelledData, key: str = "specimen_id", site: str = "site_id", groups: int = 3) -> DataFrame:
    """Accuracy per site of models that know the site and of models that have no row of it.

    Each row is judged twice by a model fitted on the other groups: once with groups made by ``key``, which
    spread a site over all of them, and once with whole sites in one group.  Rows without a site count as one
    site.  An accuracy is null where the other groups are empty, as with a single site.
    """
    prepared, _ = featurize(data, STANDARD)
    grouped = {"known": key_hash("fold", key), "unseen": key_hash("site", site)}

    def one(task: tuple[str, int]) -> DataFrame:
        judge, group = task
        inside = F.coalesce(grouped[judge] % groups, F.lit(0)) == group
        judged, fitting = prepared.filter(inside), prepared.filter(~inside)
        right = F.lit(None).cast("double")
        if not fitting.isEmpty():
            judged = models.scored_columns(models.logistic().fit(fitting).transform(judged), [site, "label"])
            right = (F.col("prediction") == F.col("label")).cast("double")
        return judged.select(site, F.lit(judge).alias("judge"), right.alias("right"))

    judged = None
    for part in _side_by_side(data.rows.sparkSession, one, [(judge, group) for judge in grouped for group in range(groups)]):
        judged = part if judged is None else judged.unionByName(part)
    return judged.groupBy(site).agg(
        F.count_if(F.col("judge") == "known").alias("n"),
        *(F.avg(F.when(F.col("judge") == judge, F.col("right"))).alias(f"{judge}_accuracy") for judge in grouped))
