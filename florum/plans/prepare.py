"""Preparing labelled specimens for learning: labels, split, layout and features."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.operators.labels import class_names, with_label
from florum.operators.scaling import MINMAX, NONE, STANDARD, fit_features
from florum.operators.specimens import FEATURES, labelled_rows
from florum.operators.split import TRAIN, assign_split

SCORED_COLUMNS = ["specimen_id", "species", "label", *FEATURES]

# Feature scaling each model family is trained on.
SCALING = {
    "logistic_regression": STANDARD,
    "decision_tree": NONE,
    "random_forest": NONE,
    "naive_bayes": MINMAX,
    "mlp": STANDARD,
}


@dataclass
class LabelledData:
    """Usable labelled rows with ``label``, ``dataset_type`` and ``fold``, held in cache."""
    rows: DataFrame
    classes: list[str]
    features: list[str]
    cached: DataFrame | None = None
    columns: list[str] = field(default_factory=lambda: list(SCORED_COLUMNS))  # kept beside predictions
    class_col: str = "class"

    @property
    def num_classes(self) -> int:
        return len(self.classes)

    def release(self) -> None:
        """Drop the cached rows (the DataFrames stay usable and recompute if needed)."""
        if self.cached is not None:
            self.cached.unpersist()

    def __enter__(self) -> LabelledData:
        return self

    def __exit__(self, *error) -> None:
        self.release()


MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 1_000_000


def prepare_rows(rows: DataFrame, features: list[str], key: str, class_col: str = "class", seed: int = 42,
                 partitions: int | None = None, columns: list[str] | None = None) -> LabelledData:
    """Number the classes, assign split and folds by ``key``, and lay the rows out for fitting.

    The rows are hash-partitioned by key and features into partitions whose number
    follows from the number of rows alone, and sorted within them.  That layout makes fits repeatable (MLlib's
    sampling depends on partitioning), spreads a single-file input over all
    cores and keeps a frequent key from filling one partition.  The result is persisted once
    (memory, spilling to disk) and reused by
    the label count, the scaler and every fit; lost blocks are recomputed.
    """
    parts = partitions or MIN_PARTITIONS + rows.count() // ROWS_PER_PARTITION
    rows = (assign_split(rows, key=key, seed=seed).repartition(parts, key, *features)
            .sortWithinPartitions(key, *features, class_col)
            .persist(StorageLevel.MEMORY_AND_DISK))
    classes = class_names(rows, class_col)
    return LabelledData(with_label(rows, classes, class_col), classes, list(features), cached=rows,
                        columns=columns or [key, *features, class_col, "label"], class_col=class_col)


def prepare_labelled(specimens: DataFrame, taxa: DataFrame, features: list[str] = FEATURES,
                     seed: int = 42, partitions: int | None = None) -> LabelledData:
    """Resolve the labels of specimens and prepare the usable rows (see :func:`prepare_rows`)."""
    return prepare_rows(labelled_rows(specimens, taxa, features), features, "specimen_id", seed=seed,
                        partitions=partitions, columns=SCORED_COLUMNS)


def featurize(data: LabelledData, scaling: str) -> tuple[DataFrame, PipelineModel]:
    """Add the ``features`` vector, with scaling fitted over all labelled rows."""
    model = fit_features(data.rows, data.features, scaling)
    return model.transform(data.rows), model


def train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("dataset_type") == TRAIN)

