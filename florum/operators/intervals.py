"""Confidence intervals of run metrics by resampling specimens.

All rows of a specimen enter a resample together, since they aren't independent.  Specimens that
contribute the same rows (true and predicted class) to a run are interchangeable, so a resample only
needs to draw how many specimens there are of each such pattern.  The rows are read once, for counts;
thousands of resamples then work on a few dozen numbers per run.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
AT_ONCE = 500


def confusion_metrics(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy and weighted F1 for rows of ``counts``, one column for each (label, prediction) in ``cells``."""
    n = counts.sum(axis=1)
    right = counts[:, cells[:, 0] == cells[:, 1]].sum(axis=1)
    f1 = np.zeros(len(counts))
    for k in np.unique(cells):
        support, predicted = (counts[:, cells[:, side] == k].sum(axis=1) for side in (0, 1))
        hits = counts[:, (cells[:, 0] == k) & (cells[:, 1] == k)].sum(axis=1)
        f1 += support * 2 * hits / np.maximum(support + predicted, 1)
    return right / n, f1 / n


def metric_intervals(saved: DataFrame, dataset_type: str = "TEST", level: float = 0.95) -> DataFrame:
    """Accuracy and weighted F1 of each run with their confidence intervals.

    ``saved`` has run_id, model, specimen_id, label, prediction and dataset_type.  The limits don't depend
    on the order of the rows.
    """
    cells = saved.filter(F.col("dataset_type") == dataset_type).groupBy(
        "run_id", "specimen_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")).agg(
        F.count("*").alias("n"), F.min("model").alias("model"))
    patterns = cells.groupBy("run_id", "specimen_id").agg(
        F.array_sort(F.collect_list(F.struct("label", "prediction", "n"))).alias("rows"), F.min("model").alias("model")).groupBy(
        "run_id", "rows").agg(F.count("*").alias("specimens"), F.min("model").alias("model"))

    def intervals(run: pd.DataFrame) -> pd.DataFrame:
        found = sorted((tuple((r["label"], r["prediction"], r["n"]) for r in rows), m) for rows, m in zip(run["rows"], run["specimens"]))
        specimens = np.array([m for _, m in found])
        cells = sorted({(a, b) for rows, _ in found for a, b, _ in rows})
        made = np.zeros((len(found), len(cells)), np.int64)
        for i, (rows, _) in enumerate(found):
            for a, b, n in rows:
                made[i, cells.index((a, b))] = n
        cells = np.array(cells)
        random = np.random.default_rng(zlib.crc32(str(run["run_id"].iloc[0]).encode()))
        total = int(specimens.sum())
        draws = [confusion_metrics(cells, random.multinomial(total, specimens / total, AT_ONCE) @ made) for _ in range(RESAMPLES // AT_ONCE)]
        whole = specimens[None, :] @ made
        out = {"run_id": run["run_id"].iloc[:1].to_numpy(), "model": [run["model"].min()], "n": [int(whole.sum())]}
        for k, name in enumerate(("accuracy", "weighted_f1")):
            out[name] = confusion_metrics(cells, whole)[k]
            low, high = np.quantile(np.concatenate([d[k] for d in draws]), [(1 - level) / 2, (1 + level) / 2])
            out |= {f"{name}_low": [low], f"{name}_high": [high]}
        return pd.DataFrame(out)

    return patterns.groupBy("run_id").applyInPandas(
        intervals, "run_id bigint, model string, n bigint, accuracy double, accuracy_low double, accuracy_high double, "
                   "weighted_f1 double, weighted_f1_low double, weighted_f1_high double")
