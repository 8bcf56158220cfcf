"""MLlib estimators for the five classifier families and a common scoring step."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.functions.arrays import argmax_index
from florum.plans.groups import SoftmaxRegression
from florum.plans.network import NetworkClassifier
from florum.plans.trees import ForestClassifier, TreeClassifier

SEED = 42


def logistic(reg_param: float = 0.001, elastic_net: float = 0.0001, max_iter: int = 20,
             **extra) -> SoftmaxRegression:
    """Softmax (multinomial) logistic regression with elastic-net penalty."""
    return SoftmaxRegression(featuresCol="features", labelCol="label", family="multinomial",
                             regParam=reg_param, elasticNetParam=elastic_net,
                             maxIter=max_iter, **extra)


def decision_tree(max_depth: int = 5, impurity: str = "gini", min_instances: int = 1,
                  seed: int = SEED, **extra) -> TreeClassifier:
    return TreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth, impurity=impurity,
                          minInstancesPerNode=min_instances, seed=seed, **extra)


def random_forest(num_trees: int = 10, max_depth: int = 5, min_instances: int = 5,
                  subsampling: float = 1.0, seed: int = SEED, **extra) -> ForestClassifier:
    return ForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
                            minInstancesPerNode=min_instances, subsamplingRate=subsampling, seed=seed, **extra)


def mlp(layers: list[int], max_iter: int = 200, step_size: float = 0.03,
        block_size: int = 128, seed: int = SEED, solver: str = "l-bfgs",
        **extra) -> NetworkClassifier:
    """Feed-forward network: sigmoid hidden layers, softmax output, trained by L-BFGS."""
    return NetworkClassifier(featuresCol="features", labelCol="label", layers=list(layers), maxIter=max_iter,
                             stepSize=step_size, blockSize=block_size, seed=seed, solver=solver, **extra)


def gaussian_naive_bayes(**extra) -> NaiveBayes:
    """Naive Bayes with one normal density per class and feature."""
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian", **extra)


def estimator_for(model: str, num_features: int, num_classes: int):
    """A default estimator of one family, to which grid parameters are applied."""
    if model == "logistic_regression":
        return logistic()
    if model == "decision_tree":
        return decision_tree()
    if model == "random_forest":
        return random_forest()
    if model == "mlp":
        return mlp([num_features, 8, num_classes])
    raise ValueError(f"no MLlib estimator for {model!r}")


def effective_params(model: str, params: dict) -> dict:
    """Parameters that can change the fitted model.

    L-BFGS ignores the step size, so MLP candidates differing only in ``stepSize``
    give identical networks and are fitted once.  ``blockSize`` only decides how
    many rows are stacked into one matrix product (the gradient is the same sum
    over all rows), so it is left out too.
    """
    if model == "mlp":
        dropped = {"blockSize"}
        if params.get("solver", "l-bfgs") == "l-bfgs":
            dropped.add("stepSize")
        return {k: v for k, v in params.items() if k not in dropped}
    return dict(params)


def scored_columns(scored: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` as array<double> and ``prediction`` = its argmax."""
    probability = vector_to_array(F.col("probability"))
    return (scored.select(*keep, probability.alias("probability"))
            .withColumn("prediction", argmax_index("probability").cast("double")))
