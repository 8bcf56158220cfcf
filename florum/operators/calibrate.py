"""Correcting class probabilities so that a stated confidence matches how often it is right.

Each half of a run's rows is corrected by what the other half shows.  Per class, the correction is
the non-decreasing function of the probability that fits the other half's outcomes best (isotonic
regression): neighbouring scores whose outcomes fall instead of rising are pooled into one block.

Pooling may start anywhere, so ranges of scores are pooled in parallel first and their blocks once
more per class.  Blocks have rising shares of whole numbers of rows, so N rows leave no more than
about N^(2/3) of them, and far fewer in practice: the second step is small even for a huge run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.functions.hashing import key_hash
from florum.operators.lookup import cogroup_in_parts

KEYS = ["run_id", "half", "class_index"]
BLOCKS = "run_id bigint, half bigint, class_index int, low double, high double, hits bigint, n bigint"
ROWS_AT_ONCE = 200_000


def _pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool blocks sorted by key and score until the share of hits rises from each to the next."""
    current, blocks = None, []

    def finished() -> pd.DataFrame:
        return pd.DataFrame([(*current, *b) for b in blocks], columns=[*KEYS, "low", "high", "hits", "n"])

    for frame in frames:
        for key, part in frame.groupby(KEYS, sort=False):
            if key != current:
                if blocks:
                    yield finished()
                current, blocks = key, []
            for low, high, hits, n in zip(*(part[c].tolist() for c in ("low", "high", "hits", "n"))):
                while blocks and blocks[-1][2] * n >= hits * blocks[-1][3]:
                    low, _, more_hits, more = blocks.pop()
                    hits, n = hits + more_hits, n + more
                blocks.append((low, high, hits, n))
    if blocks:
        yield finished()


def isotonic_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of equal corrected probability, from rows with ``KEYS``, ``score`` and ``hit`` (0 or 1)."""
    scores = rows.groupBy(*KEYS, F.col("score").alias("low")).agg(F.sum("hit").alias("hits"), F.count("*").alias("n")).select(
        *KEYS, "low", F.col("low").alias("high"), "hits", "n")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = scores.repartitionByRange(parts, *KEYS, "low").sortWithinPartitions(*KEYS, "low").mapInPandas(_pool, BLOCKS)
    return ranges.repartition(*KEYS).sortWithinPartitions(*KEYS, "low").mapInPandas(_pool, BLOCKS)


def _correct(rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    given = [np.zeros(0) if p is None else np.asarray(p, float) for p in rows["probability"]]
    sizes = np.array([len(p) for p in given])
    row, flat = np.repeat(np.arange(len(given)), sizes), np.concatenate([*given, np.zeros(0)])
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fitted = flat.copy()
    for k, own in blocks.sort_values("low").groupby("class_index"):
        at, first = np.unique(own[["low", "high"]].to_numpy().ravel(), return_index=True)
        fitted[place == k] = np.interp(flat[place == k], at, np.repeat((own["hits"] / own["n"]).to_numpy(), 2)[first])
    total = np.bincount(row, fitted, len(given))[row]
    if len(blocks):
        flat = np.where(total == 0, flat, fitted / np.where(total == 0, 1, total))
    corrected = np.split(flat, np.cumsum(sizes)[:-1])
    return rows.assign(calibrated=[None if p is None else c for p, c in zip(rows["probability"], corrected)])[
        ["run_id", "model", "specimen_id", "label", "probability", "calibrated"]]


def calibrated_probabilities(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """Every saved row of one split with its ``calibrated`` class probabilities.

    Rows of one specimen are in the same half.  Probabilities stay as they are where the other half
    has no rows or leaves every class at zero.  Missing labels or scores teach nothing.
    """
    rows = saved.filter(F.col("dataset_type") == dataset_type).select(
        "run_id", "model", "specimen_id", F.col("label").cast("double").alias("label"), "probability",
        F.coalesce(key_hash("half", "specimen_id") % 2, F.lit(0)).alias("half"))
    scores = rows.select("run_id", (1 - F.col("half")).alias("half"), "label", F.posexplode("probability").alias("class_index", "score"))
    taught = scores.filter("label is not null and score is not null and not isnan(score)").select(
        *KEYS, "score", (F.col("label") == F.col("class_index")).cast("bigint").alias("hit"))
    # The rows come straight from a table, so their numbers are the same if a task runs again.
    return cogroup_in_parts(rows, isotonic_blocks(taught), ["run_id", "half"], F.monotonically_increasing_id(), ROWS_AT_ONCE, _correct,
                            "run_id bigint, model string, specimen_id bigint, label double, probability array<double>, calibrated array<double>")
