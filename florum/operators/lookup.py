"""Joining a large table to a lookup table, broadcasting the lookup only when it is small."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.  Above it the
# join falls back to a shuffle join planned by Spark.
MAX_BROADCAST_ROWS = 200_000


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str] | Column,
                how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` with ``lookup``; broadcast ``lookup`` after checking its row count.

    The count is one cheap job over the lookup table.  When the lookup is larger
    than ``max_rows``, Spark plans a shuffle (sort-merge) join instead, so the size
    of what is broadcast is always bounded.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, on=on, how=how)


def cogroup_in_parts(rows: DataFrame, others: DataFrame, keys: list[str], spread: Column, most: int,
                     run: Callable, schema: str) -> DataFrame:
    """``run(rows, others)`` on pandas frames of equal ``keys``, with about ``most`` rows at a time.

    A key with more rows is split by ``spread``, a non-negative whole number; each part meets all
    ``others`` of the key, which must therefore be few.  ``rows`` without ``others`` are kept.
    """
    parts = rows.groupBy(*keys).agg((F.floor(F.count("*") / most) + 1).alias("_parts"))
    split = join_lookup(rows, parts, keys, how="inner").withColumn("_part", spread % F.col("_parts")).drop("_parts")
    copied = join_lookup(others, parts, keys, how="inner").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))).drop("_parts")
    return split.groupBy(*keys, "_part").cogroup(copied.groupBy(*keys, "_part")).applyInPandas(run, schema)
