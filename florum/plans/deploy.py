"""Refitting tuned parameters on all labelled rows, saving the model, classifying new rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.functions.arrays import argmax_index
from florum.operators.labels import class_of
from florum.operators.scaling import MINMAX, NONE, STANDARD, feature_stages, fit_features
from florum.operators.specimens import FEATURES
from florum.plans import models
from florum.plans.groups import SIZE, mean_rows
from florum.plans.prepare import LabelledData

SAMPLE_COLUMNS = ["sample_id", "site_id", *FEATURES]
FITS_AT_ONCE = 5


def fit_species_model(data: LabelledData, estimator=None, scaling: str = STANDARD,
                      features: list[str] = FEATURES) -> PipelineModel:
    """Fit scaling + classifier + label decoding on all labelled rows, as one saveable model."""
    estimator = estimator or models.logistic(reg_param=0.001, elastic_net=0.0001, max_iter=20)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_class",
                           labels=list(data.classes))
    pipeline = Pipeline(stages=[*feature_stages(features, scaling), estimator, decode])
    return pipeline.fit(data.rows)


def weight_table(model: PipelineModel, features: list[str] = FEATURES) -> DataFrame:
    """A fitted logistic regression as one row per class: an intercept and a weight per unit of each feature.

    A class scores its intercept plus the sum of weight times measurement, without any scaling.  The highest
    score is the prediction, and the softmax of the scores gives the model's probabilities.  Each column is
    shifted to sum to 0 over the classes, which changes no probability.
    """
    _, scaler, classifier, decode = model.stages
    mean, deviation = scaler.mean.toArray(), scaler.std.toArray()
    weights = classifier.coefficientMatrix.toArray() * np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    table = np.column_stack([classifier.interceptVector.toArray() - weights @ mean, weights])
    table -= table.mean(axis=0)
    rows = [(float(k), name, *table[k].tolist()) for k, name in enumerate(decode.getLabels())]
    return SparkSession.active().createDataFrame(
        rows, "label double, class string, intercept double, " + ", ".join(f"w_{name} double" for name in features))


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted model to ``path`` (replacing an earlier one)."""
    model.write().overwrite().save(path)
    return path


def classify(model: PipelineModel, samples: DataFrame, keep: list[str] = SAMPLE_COLUMNS,
             features: list[str] = FEATURES) -> DataFrame:
    """Classify rows with all measurements present: species name and class probabilities.

    A narrow projection (no shuffle), usable on batch and streaming DataFrames.
    Rows with a missing measurement are skipped; repeated rows are each classified.
    """
    complete = F.lit(True)
    for name in features:
        complete = complete & F.col(name).isNotNull()
    scored = model.transform(samples.filter(complete))
    classes = model.stages[-1].getLabels()
    probability = vector_to_array(F.col("probability"))
    return (scored.select(*keep, probability.alias("probability"))
            .withColumn("species", class_of_array(argmax_index("probability"), classes))
            .select(*keep, "species", "probability"))


def class_of_array(index: F.Column, classes: list[str]) -> F.Column:
    names = F.array(*[F.lit(c) for c in classes])
    return F.try_element_at(names, index + 1)


def decision_grid(data: LabelledData, pairs: list[tuple[str, str]] | None = None,
                  model_names: list[str] | None = None, steps: int = 50,
                  quantiles: tuple[float, float] = (0.005, 0.995)) -> DataFrame:
    """Predicted class over a ``steps`` x ``steps`` mesh of each measurement pair.

    For each pair and model family, a classifier is fitted on the two measurements
    of all labelled rows and applied to a mesh spanning the pair's bulk range (the
    given approximate quantiles, so a few values typed in millimetres do not
    stretch the plot).  The mesh is generated on the executors by ``spark.range``.
    """
    spark = data.rows.sparkSession
    pairs = pairs or [("sepal_length", "sepal_width"), ("petal_length", "petal_width")]
    model_names = model_names or ["logistic_regression", "decision_tree", "random_forest",
                                  "naive_bayes", "mlp"]
    used = sorted({name for pair in pairs for name in pair})
    bounds = data.rows.agg(*[F.percentile_approx(name, list(quantiles)).alias(name)
                             for name in used]).first()

    def mesh_for(x_name: str, y_name: str) -> DataFrame:
        (x_lo, x_hi), (y_lo, y_hi) = bounds[x_name], bounds[y_name]
        cell = F.col("id")
        return spark.range(steps * steps).select(
            (F.lit(x_lo) + (F.lit(x_hi) - F.lit(x_lo)) * (cell % steps) / (steps - 1))
            .alias(x_name),
            (F.lit(y_lo) + (F.lit(y_hi) - F.lit(y_lo)) * F.floor(cell / steps) / (steps - 1))
            .alias(y_name))

    def similar(*pair: str) -> DataFrame:
        assembled = VectorAssembler(inputCols=list(pair), outputCol="raw_features").transform(data.rows)
        found = mean_rows(assembled, "raw_features", "label")
        return found.persist() if SIZE in found.columns else found

    # Learners on scaled measurements share the groups of a pair; trees make their own.
    grouped = {pair: similar(*pair) for pair in pairs}

    def one(task: tuple[str, str, str]) -> DataFrame:
        x_name, y_name, name = task
        estimator, scaling = _pair_estimator(name, data.num_classes)
        features = fit_features(data.rows, [x_name, y_name], scaling)
        if scaling == NONE:
            rows = features.transform(data.rows)
        else:
            rows = features.stages[-1].transform(grouped[x_name, y_name])
            if name == "naive_bayes" and SIZE in rows.columns:
                estimator.setWeightCol(SIZE)
        fitted = estimator.fit(rows)
        return fitted.transform(features.transform(mesh_for(x_name, y_name))).select(
            F.lit(f"{x_name}/{y_name}").alias("pair"), F.lit(name).alias("model"),
            F.lit(x_name).alias("x_feature"), F.lit(y_name).alias("y_feature"),
            F.col(x_name).alias("x"), F.col(y_name).alias("y"),
            F.col("prediction"), class_of("prediction", data.classes).alias("species"))

    # The fits are independent chains of small jobs; some run side by side, as each caches its rows.
    tasks = [(x, y, name) for x, y in pairs for name in model_names]
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        grids = list(pool.map(inheritable_thread_target(spark)(one), tasks))
    for rows in grouped.values():
        rows.unpersist()
    out = grids[0]
    for g in grids[1:]:
        out = out.unionByName(g)
    return out


def _pair_estimator(name: str, num_classes: int):
    if name == "logistic_regression":
        return models.logistic(), STANDARD
    if name == "decision_tree":
        return models.decision_tree(), NONE
    if name == "random_forest":
        return models.random_forest(), NONE
    if name == "naive_bayes":
        return NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0), MINMAX
    if name == "mlp":
        return models.mlp([2, 8, num_classes]), STANDARD
    raise ValueError(f"unknown model {name!r}")
