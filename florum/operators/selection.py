"""Order statistics and positions over whole tables, without sorting them in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from florum.operators.lookup import join_lookup
from florum.session import checkpoint_root

BINS = 10_000


def kth_smallest(rows: DataFrame, value: str, k: int) -> float:
    """The ``k``-th smallest value (from 1) of a numeric column without nulls; exact.

    Values are counted in bins between the lowest and the highest, then only the bin that holds the k-th
    is looked at again, until a single value is left.  At most ``BINS`` rows are collected each time.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        place = F.least(F.floor((F.col(value) - low) / (high - low) * BINS), F.lit(BINS - 1))
        bins = rows.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for found in sorted(bins.collect()):
            if k <= found["n"]:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
        rows = rows.filter(F.col(value).between(low, high))
    return low


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with the column ``name``: 0, 1, 2, ... in the given order.

    Ranges are sorted in parallel and pinned in the checkpoint folder; only one count per range is added up.
    """
    checkpoint_root(rows.sparkSession)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order) if order else rows
    placed = ordered.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    parts = placed.groupBy("_part").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")  # a row for each range
    shifts = parts.select("_part", (before - F.col("first")).alias("_shift"))
    return join_lookup(placed, shifts, "_part", how="inner").withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
