"""Training of decision trees and forests on many rows.

MLlib's trees tell rows apart by at most ``maxBins`` values of each feature.  Beyond ``GROUPS`` rows, each value
therefore becomes the nearest of so many quantiles, and rows that are then equal are counted together.  MLlib learns from
groups of such rows, weighted by their size: every row counts, while time and memory follow the groups.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 500_000         # a group holds one row for each so many rows, so that forests still draw from many
SIZE = "_rows"           # the column that holds a group's number of rows
QUANTILE_ROWS = 100_000  # rows from which the quantiles are taken; MLlib takes 10,000 for the same purpose


def nearest_values(sample: np.ndarray, count: int) -> list[np.ndarray]:
    """For each column up to ``count`` of its finite values, at even steps of their rank."""
    ranks = (np.arange(count) + 0.5) / count
    return [np.unique(np.quantile(column[np.isfinite(column)], ranks, method="nearest")) for column in sample.T]


def grouped_rows(rows: DataFrame, features: str, label: str, bins: int, keep: list[str] | None = None) -> DataFrame:
    """Groups of similar rows with the same ``label`` and ``keep`` columns, and the number of rows in each; few rows stay as they are."""
    total = rows.count()
    if total <= GROUPS:
        return rows
    x = vector_to_array(features)
    sample = rows.select(x.alias("x")).sample(min(1.0, QUANTILE_ROWS / total), seed=1).toPandas()["x"]
    values = nearest_values(np.array(sample.tolist()), bins - 1)  # MLlib may add a zero
    places = [f"_at{j}" for j in range(len(values))]
    # As in MLlib, a threshold lies halfway between two values and belongs to the lower one.
    halves = [np.nextafter((v[:-1] + v[1:]) / 2, np.inf) if len(v) > 1 else v for v in values]
    bucketizer = Bucketizer(splitsArray=[[-np.inf, *half.tolist(), np.inf] for half in halves],
                            inputCols=[f"_x{j}" for j in range(len(values))], outputCols=places)
    same = [label, *(keep or [])]
    placed = bucketizer.transform(rows.select(*same, *(x[j].alias(f"_x{j}") for j in range(len(values)))))
    counts = placed.groupBy(*same, *places).agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions(*same, *places)
    nearest = [F.get(F.lit(v.tolist()), F.least(F.col(at).cast("int"), F.lit(len(v) - 1))) for at, v in zip(places, values)]
    parts = F.ceil(F.col("n") * (GROUPS / total)).cast("int")
    return counts.select(array_to_vector(F.array(*nearest)).alias(features), F.col(label).alias(label, metadata=rows.schema[label].metadata),
                         *(keep or []), F.explode(F.array_repeat(F.col("n") / parts, parts)).alias(SIZE))


class _Grouped:
    """Learns from groups of similar rows where there are many rows without weights of their own."""

    def _fit(self, dataset: DataFrame):
        if self.isSet("weightCol"):
            return super()._fit(dataset)
        groups = dataset
        if SIZE not in dataset.columns:
            groups = grouped_rows(dataset, self.getFeaturesCol(), self.getLabelCol(), self.getMaxBins())
            if groups is dataset:
                return super()._fit(dataset)
            groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            least = (self.getMinInstancesPerNode() - 0.5) / groups.agg(F.sum(SIZE)).first()[0]
            weighted = self.copy({self.weightCol: SIZE, self.minInstancesPerNode: 1, self.minWeightFractionPerNode: min(0.49, least)})
            return self._copyValues(super(_Grouped, weighted)._fit(groups))
        finally:
            if groups is not dataset:
                groups.unpersist()


class TreeClassifier(_Grouped, DecisionTreeClassifier):
    """MLlib's decision tree, learning from groups of similar rows where there are many."""


class ForestClassifier(_Grouped, RandomForestClassifier):
    """MLlib's random forest, learning from groups of similar rows where there are many."""
