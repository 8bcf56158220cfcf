"""One-vs-rest ROC analysis of saved class probabilities.

For class k of a run, a row's score is its probability entry k; positives are
rows with label k.  Tied scores form one point.

Exact curves and areas need, for every distinct score t, the positives and
negatives scoring at least t: a running total in descending score order.  A
window partitioned by (run, class) would put a whole run's scores in one task,
so the running totals are computed as a distributed prefix sum instead:
distinct scores are range-partitioned (balanced by sampling, so one huge run is
spread over many tasks), each partition sums locally in sorted order, and a
small table of per-partition totals supplies each partition's offset.

The approximate area needs no running totals over rows at all: it counts rows in
score cells and refines only the cells that could make the error exceed the
tolerance (see :func:`roc_auc_binned`).
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from florum.operators.lookup import join_lookup
from florum.session import checkpoint_root

KEYS = ["run_id", "class_index"]


def score_points(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """``(run_id, class_index, score, pos, neg)`` per distinct score of each run and class."""
    rows = saved.filter(F.col("dataset_type") == dataset_type).select(
        "run_id", "label", F.posexplode("probability").alias("class_index", "score"))
    is_pos = F.col("label") == F.col("class_index")
    return (rows.groupBy("run_id", "class_index", "score")
            .agg(F.sum(is_pos.cast("long")).alias("pos"),
                 F.sum((~is_pos).cast("long")).alias("neg")))


def _local_running_sums(keys: list[str], values: list[str]):
    """mapInPandas body: running sums of ``values`` per key within one sorted partition."""
    cum_names = [f"cum_{v}" for v in values]

    def run(batches):
        pid = TaskContext.get().partitionId()
        carry_key, carry = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            cums = pdf.groupby(keys, sort=False)[values].cumsum()
            if carry_key is not None:
                same = pd.Series(True, index=pdf.index)
                for name, value in zip(keys, carry_key):
                    same &= pdf[name] == value
                cums.loc[same, values] += carry
            last = pdf.iloc[-1]
            carry_key = tuple(last[k] for k in keys)
            carry = cums.iloc[-1][values].to_numpy()
            out = pdf.copy()
            out["pid"] = pid
            for value, name in zip(values, cum_names):
                out[name] = cums[value].astype("int64")
            yield out
    return run


def descending_running_sums(points: DataFrame, keys: list[str], order: str,
                            values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Running sums of ``values`` over rows of the same ``keys`` with ``order`` >= own.

    ``points`` must have one row per (keys, order).  Returns ``(rows, totals)``:
    each row with ``cum_<value>`` and the per-key ``total_<value>``.

    Range partitioning is sampled, so the partition layout is pinned with a
    reliable checkpoint (in ``spark.checkpoint.dir``) before the offsets are
    derived from it; a lost executor then cannot reshuffle rows between the two uses.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (points.repartitionByRange(parts, *[F.col(k) for k in keys], F.desc(order))
              .sortWithinPartitions(*keys, F.desc(order)))
    schema = T.StructType(points.schema.fields + [T.StructField("pid", T.IntegerType())]
                          + [T.StructField(f"cum_{v}", T.LongType()) for v in values])
    local = ranged.mapInPandas(_local_running_sums(keys, values), schema).checkpoint(eager=True)
    part_totals = local.groupBy("pid", *keys).agg(
        *[F.max(f"cum_{v}").alias(f"part_{v}") for v in values]).checkpoint(eager=True)
    before = Window.partitionBy(*keys).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "pid", *keys,
        *[F.coalesce(F.sum(f"part_{v}").over(before), F.lit(0)).alias(f"off_{v}") for v in values])
    totals = part_totals.groupBy(*keys).agg(
        *[F.sum(f"part_{v}").alias(f"total_{v}") for v in values])
    # A row per partition and key that meet: small enough to be sent to the rows in all but extreme cases.
    rows = (join_lookup(local, offsets, ["pid", *keys], how="inner")
            .select(*points.columns,
                    *[(F.col(f"cum_{v}") + F.col(f"off_{v}")).alias(f"cum_{v}") for v in values]))
    return rows, totals


def roc_curve(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """ROC points ``(run_id, class_index, threshold, fpr, tpr)``, one per distinct score.

    Classes without positives or without negatives are left out.
    """
    rows, totals = descending_running_sums(score_points(saved, dataset_type), KEYS, "score",
                                           ["pos", "neg"])
    usable = totals.filter((F.col("total_pos") > 0) & (F.col("total_neg") > 0))
    return (join_lookup(rows, usable, KEYS, how="inner")
            .select("run_id", "class_index", F.col("score").alias("threshold"),
                    (F.col("cum_neg") / F.col("total_neg")).alias("fpr"),
                    (F.col("cum_pos") / F.col("total_pos")).alias("tpr")))


def _area(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Pairs won by positives (ties count a half) over all positive-negative pairs."""
    won = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)
    per_key = rows.groupBy(*KEYS).agg(F.sum(won).alias("won"))
    usable = totals.filter((F.col("total_pos") > 0) & (F.col("total_neg") > 0))
    return (per_key.join(usable, KEYS)
            .select(*KEYS, (F.col("won") / F.col("total_pos") / F.col("total_neg")).alias("auc")))


def roc_auc(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """Exact one-vs-rest area under the ROC curve per run and class."""
    rows, totals = descending_running_sums(score_points(saved, dataset_type), KEYS, "score",
                                           ["pos", "neg"])
    return _area(rows, totals)


def _scored_rows(saved: DataFrame, dataset_type: str) -> DataFrame:
    rows = saved.filter(F.col("dataset_type") == dataset_type).select(
        "run_id", "label", F.posexplode("probability").alias("class_index", "score"))
    return rows.select("run_id", "class_index", "score",
                       (F.col("label") == F.col("class_index")).alias("is_pos"))


def roc_auc_binned(saved: DataFrame, dataset_type: str = "TEST", bins: int = 10_000,
                   tolerance: float = 0.005) -> DataFrame:
    """Approximate one-vs-rest area with a guaranteed error bound, from aggregates only.

    Scores are counted in cells of width 1/bins.  Pairs in different cells are ordered exactly;
    pairs inside one cell count a half, which is exact when the cell holds one distinct score or
    only one kind of row.  The worst-case error of a (run, class) is therefore half the mixed
    pairs inside cells whose scores differ, divided by P x N.  Where that exceeds ``tolerance``,
    those cells are split into ``bins`` parts between their own lowest and highest score, which
    always separates the two, until the bound holds.
    """
    checkpoint_root(saved.sparkSession)
    rows = _scored_rows(saved, dataset_type).select("*", F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))
    parent = [*KEYS, "lo"]
    totals, won_total = None, None
    while True:
        active = rows.withColumn("cell", F.floor((F.col("score") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins))
        cells = (active.groupBy(*parent, "cell")
                 .agg(F.sum(F.col("is_pos").cast("long")).alias("pos"), F.sum((~F.col("is_pos")).cast("long")).alias("neg"),
                      F.min("score").alias("next_lo"), F.max("score").alias("next_hi"))
                 .checkpoint(eager=True))
        if totals is None:
            totals = cells.groupBy(*KEYS).agg(F.sum("pos").alias("total_pos"), F.sum("neg").alias("total_neg"))
        above = Window.partitionBy(*parent).orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, -1)
        half = F.col("pos").cast("double") * F.col("neg") / 2.0
        mixed = (F.col("pos") > 0) & (F.col("neg") > 0) & (F.col("next_hi") > F.col("next_lo"))
        loose = (cells.filter(mixed).groupBy(*KEYS).agg(F.sum(half).alias("slack")).join(totals, KEYS)
                 .filter(F.col("slack") / F.col("total_pos") / F.col("total_neg") > tolerance)
                 .select(*KEYS, F.lit(True).alias("loose")))
        judged = (cells.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
                  .join(loose, KEYS, "left").withColumn("split", mixed & F.coalesce("loose", F.lit(False)))
                  .checkpoint(eager=True))
        won = F.col("neg").cast("double") * F.col("pos_above") + F.when(F.col("split"), 0.0).otherwise(half)
        part = judged.groupBy(*KEYS).agg(F.sum(won).alias("won"))
        won_total = part if won_total is None else won_total.unionByName(part)
        region = judged.filter("split").select(*parent, "cell", "next_lo", "next_hi")
        if region.isEmpty():
            break
        rows = join_lookup(active, region, [*parent, "cell"], how="inner").select(
            *KEYS, "score", "is_pos", F.col("next_lo").alias("lo"), F.col("next_hi").alias("hi"))
    usable = totals.filter((F.col("total_pos") > 0) & (F.col("total_neg") > 0))
    return (won_total.groupBy(*KEYS).agg(F.sum("won").alias("won")).join(usable, KEYS)
            .select(*KEYS, (F.col("won") / F.col("total_pos") / F.col("total_neg")).alias("auc")))
