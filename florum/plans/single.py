"""Single fits with fixed parameters: fit on TRAIN rows, score TEST rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.functions.arrays import array_at
from florum.operators import naive_bayes as nb
from florum.operators.labels import class_of
from florum.operators.metrics import classification_report
from florum.operators.scaling import MINMAX, NONE, STANDARD, clipped_features, fit_features
from florum.operators.split import TEST
from florum.plans import models
from florum.plans.prepare import SCORED_COLUMNS, LabelledData, featurize, train_rows

SINGLE_SCALING = {
    "logistic_regression": STANDARD,
    "decision_tree": NONE,
    "random_forest": NONE,
    "mlp": STANDARD,
    "gaussian_naive_bayes": STANDARD,
}


def fixed_estimator(model: str, data: LabelledData):
    """The fixed-parameter estimator of each single-fit job."""
    if model == "logistic_regression":
        return models.logistic(reg_param=0.001, elastic_net=0.0001, max_iter=20)
    if model == "decision_tree":
        return models.decision_tree(max_depth=5, impurity="gini", min_instances=1)
    if model == "random_forest":
        return models.random_forest(num_trees=10, max_depth=5, min_instances=5, subsampling=1.0)
    if model == "mlp":
        return models.mlp([len(data.features), 8, data.num_classes], max_iter=200)
    if model == "gaussian_naive_bayes":
        return models.gaussian_naive_bayes()
    raise ValueError(f"unknown model {model!r}")


def fit_and_score(model: str, data: LabelledData, estimator=None) -> DataFrame:
    """Fit on all TRAIN rows and return the scored TEST rows (measurements unscaled)."""
    prepared, _ = featurize(data, SINGLE_SCALING[model])
    fitted = (estimator or fixed_estimator(model, data)).fit(train_rows(prepared))
    test = prepared.filter(F.col("dataset_type") == TEST)
    return (models.scored_columns(fitted.transform(test), SCORED_COLUMNS)
            .select(*SCORED_COLUMNS, "prediction", "probability"))


def fixed_scorer(model: str, data: LabelledData, class_weights: list[float] | None = None) -> Callable[[DataFrame], DataFrame]:
    """Fit on all TRAIN rows; the function returned adds ``prediction`` to any rows with the measurements.

    With ``class_weights`` (by label), a TRAIN row counts as that many rows of its class.
    """
    if model == "naive_bayes":
        prepared, scaling = featurize(data, MINMAX)
        x = clipped_features(data.features)
        stats = nb.collect_fold_stats(train_rows(prepared).withColumn("_one", F.lit(0)), x, data.num_classes, fold_col="_one")[0]
        fitted = nb.fit_from_stats(nb.weighted(stats, class_weights) if class_weights else stats, 1.0)
        return lambda rows: nb.predict(scaling.transform(rows), fitted, x)
    prepared, scaling = featurize(data, SINGLE_SCALING[model])
    estimator, train = fixed_estimator(model, data), train_rows(prepared)
    if class_weights:
        estimator.setWeightCol("row_weight")
        train = train.withColumn("row_weight", array_at(F.array(*map(F.lit, class_weights)), "label"))
    learned = estimator.fit(train)
    return lambda rows: learned.transform(scaling.transform(rows))


def fit_on_rows(model: str, data: LabelledData, fitting: DataFrame, scored: DataFrame) -> DataFrame:
    """``scored`` with predictions of a model that learns from ``fitting`` alone, scaling included."""
    if model == "naive_bayes":
        scaling, x = fit_features(fitting, data.features, MINMAX), clipped_features(data.features)
        stats = nb.collect_fold_stats(scaling.transform(fitting).withColumn("_one", F.lit(0)), x,
                                      data.num_classes, fold_col="_one")[0]
        return nb.predict(scaling.transform(scored), nb.fit_from_stats(stats, 1.0), x)
    scaling = fit_features(fitting, data.features, SINGLE_SCALING[model])
    fitted = fixed_estimator(model, data).fit(scaling.transform(fitting))
    return models.scored_columns(fitted.transform(scaling.transform(scored)), data.columns)


def _multinomial_inputs(data: LabelledData) -> tuple[DataFrame, list]:
    prepared, _ = featurize(data, MINMAX)
    x = vector_to_array(F.col("features"))
    return prepared, [x[j] for j in range(len(data.features))]


def naive_bayes_weights(data: LabelledData, smoothing: float = 1.0) -> DataFrame:
    """Log prior and per-feature log weights of multinomial naive Bayes fitted on TRAIN."""
    prepared, features = _multinomial_inputs(data)
    table = nb.model_table(train_rows(prepared), features, smoothing)
    return table.select(
        "label", class_of("label", data.classes).alias("class"), "log_prior",
        *[F.col(f"w{j}").alias(f"w_{name}") for j, name in enumerate(data.features)])


def multinomial_scored(data: LabelledData, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on min-max features, fitted on TRAIN, every row scored."""
    prepared, features = _multinomial_inputs(data)
    stats = nb.collect_fold_stats(train_rows(prepared).withColumn("_one", F.lit(0)), features,
                                  data.num_classes, fold_col="_one")[0]
    model = nb.fit_from_stats(stats, smoothing)
    return nb.predict(prepared, model, features)


def compare_naive_bayes_variants(data: LabelledData) -> DataFrame:
    """TEST accuracy and weighted F1 of multinomial (min-max) and Gaussian (standardised) NB."""
    test = F.col("dataset_type") == TEST
    multinomial = multinomial_scored(data).filter(test)
    gaussian = fit_and_score("gaussian_naive_bayes", data)
    parts = [classification_report(multinomial).select(F.lit("multinomial").alias("variant"),
                                                       "accuracy", "weighted_f1"),
             classification_report(gaussian).select(F.lit("gaussian").alias("variant"),
                                                    "accuracy", "weighted_f1")]
    return parts[0].unionByName(parts[1])
