"""Row-level views of saved predictions: decoding, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from florum.operators.lookup import join_lookup

PREVIEW_ORDER = ["run_id", "dataset_type", "specimen_id", "sepal_length", "sepal_width",
                 "petal_length", "petal_width", "prediction", "scored_at", "probability"]


def run_label_names(saved: DataFrame) -> DataFrame:
    """``(run_id, label, label_species)``: the species each run's label index stands for.

    Within a run every row with label k carries the same species, so the first
    value per (run, label) is taken.  The result has one row per run and class.
    """
    return saved.groupBy("run_id", "label").agg(F.min("species").alias("label_species"))


def decode_predictions(saved: DataFrame) -> DataFrame:
    """Every saved row with its predicted species name, using the run's own label mapping.

    The mapping has one row per run and class; it is broadcast after its size is checked,
    so the saved rows are not shuffled.
    """
    names = run_label_names(saved).select(
        "run_id", F.col("label").alias("prediction"),
        F.col("label_species").alias("predicted_species"))
    rows = saved.select("run_id", "specimen_id", "dataset_type", "species", "prediction")
    return (join_lookup(rows, names, ["run_id", "prediction"])
            .select("run_id", "specimen_id", "dataset_type", "species", "predicted_species",
                    (F.col("predicted_species") == F.col("species")).alias("correct")))


def preview_scored_rows(saved: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` saved rows in a repeatable order, numbered from 1.

    Run ascending, TRAIN before TEST, then the row's values ascending.  Planned as
    a distributed top-n (each partition keeps its best n), so no full sort.
    """
    order = [F.asc("run_id"), F.desc("dataset_type")] + [F.asc(c) for c in PREVIEW_ORDER[2:]]
    top = saved.orderBy(*order).limit(n)
    numbered = top.withColumn("row_num", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_num", "run_id", "specimen_id", "sepal_length", "sepal_width",
                           "petal_length", "petal_width", "label", "prediction", "probability",
                           "dataset_type")
