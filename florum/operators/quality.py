"""Data-quality checks of labelled measurements.

A measurement typed in millimetres is about ten times its class's typical value,
and a zero is a placeholder for a missing value.  Both distort scaling (one
millimetre value stretches a min-max range tenfold) and therefore every model fed
by it.  Flagging them per upload batch shows which deliveries need fixing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florum.operators.specimens import FEATURES

# A value at least this many times its class median counts as typed in millimetres.
MM_FACTOR = 5.0


def class_medians(rows: DataFrame, features: list[str] = FEATURES,
                  class_col: str = "class") -> dict[str, dict[str, float]]:
    """Approximate median of each feature per class (one aggregate with mergeable sketches)."""
    medians = rows.groupBy(class_col).agg(
        *[F.percentile_approx(name, 0.5, 10_000).alias(name) for name in features]).collect()
    return {r[class_col]: {name: r[name] for name in features} for r in medians}


def _median_of(name: str, medians: dict[str, dict[str, float]], class_col: str) -> Column:
    pairs = []
    for cls, values in medians.items():
        pairs += [F.lit(cls), F.lit(float(values[name]))]
    return F.element_at(F.create_map(*pairs), F.col(class_col))


def faulty(rows: DataFrame, features: list[str] = FEATURES, class_col: str = "class",
           factor: float = MM_FACTOR) -> Column:
    """Whether a row has a zero or a value of ``factor`` times its class's exact median or more.

    The medians are those of ``rows``.  Their aggregate counts distinct values, which stay
    few however many rows there are, as instruments round what they measure.
    """
    medians = {r[class_col]: r.asDict() for r in rows.groupBy(class_col).agg(
        *[F.percentile(name, F.lit(0.5)).alias(name) for name in features]).collect()}
    found = F.lit(False)
    for name in features if medians else []:
        found = found | (F.col(name) == 0.0) | (F.col(name) >= _median_of(name, medians, class_col) * factor)
    return F.coalesce(found, F.lit(False))


def measurement_anomalies(rows: DataFrame, group_col: str = "source_file",
                          features: list[str] = FEATURES, class_col: str = "class",
                          factor: float = MM_FACTOR) -> DataFrame:
    """Per ``group_col``: rows, rows with a value likely typed in mm, rows with a zero.

    Class medians are collected once (one small row per class) and applied as
    literal map lookups, so flagging is a narrow projection followed by one
    map-side-combined aggregate.
    """
    medians = class_medians(rows, features, class_col)
    suspect_mm = F.lit(False)
    zero = F.lit(False)
    for name in features:
        median = _median_of(name, medians, class_col)
        suspect_mm = suspect_mm | ((median > 0) & (F.col(name) >= median * factor))
        zero = zero | (F.col(name) == 0.0)
    flagged = rows.select(group_col, suspect_mm.alias("mm"), zero.alias("zero"))
    return (flagged.groupBy(group_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("mm").cast("long")).alias("n_mm"),
                 F.sum(F.col("zero").cast("long")).alias("n_zero"))
            .withColumn("mm_share", F.col("n_mm") / F.col("n"))
            .withColumn("zero_share", F.col("n_zero") / F.col("n")))
