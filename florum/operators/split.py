"""Train/test split, cross-validation folds and the checks made before tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from florum.functions.hashing import split_assignment

TRAIN, TEST = "TRAIN", "TEST"


def assign_split(rows: DataFrame, key: str = "specimen_id", seed: int = 42,
                 train_per_10000: int = 7000, num_folds: int = 3) -> DataFrame:
    """Add ``dataset_type`` (TRAIN/TEST) and ``fold`` (TRAIN rows only) by hashing ``key``.

    A narrow projection: no shuffle, and the outcome does not depend on order or
    partitioning.  All rows of one key share a side and a fold.
    """
    dataset_type, fold = split_assignment(F.col(key), seed, train_per_10000, num_folds)
    return rows.withColumn("dataset_type", dataset_type).withColumn("fold", fold)


def class_balance(split_rows: DataFrame, class_col: str = "class") -> DataFrame:
    """Rows per split and class, with their share of the split."""
    counts = split_rows.groupBy("dataset_type", class_col).agg(F.count(F.lit(1)).alias("n"))
    per_split = Window.partitionBy("dataset_type")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_split))


def fold_class_coverage(split_rows: DataFrame, class_col: str = "class",
                        num_folds: int = 3) -> DataFrame:
    """Rows of each class in each fitting set: ``fold_i`` (TRAIN rows outside fold i)
    and ``train`` (all TRAIN rows); ``ok`` says the class is present.

    One aggregate over the rows, then work on at most classes x folds rows.
    """
    sets = [f"fold_{i}" for i in range(num_folds)] + ["train"]
    counts = (split_rows.groupBy(class_col, "dataset_type", "fold")
              .agg(F.count(F.lit(1)).alias("c")))
    membership = F.when(
        F.col("dataset_type") == TRAIN,
        F.filter(F.array(*[F.lit(s) for s in sets]),
                 lambda s: s != F.concat(F.lit("fold_"), F.col("fold").cast("string"))))
    per_set = (counts.withColumn("fitting_set", F.explode(membership))
               .groupBy("fitting_set", class_col).agg(F.sum("c").alias("n")))
    grid = (counts.select(class_col).distinct()
            .withColumn("fitting_set", F.explode(F.array(*[F.lit(s) for s in sets]))))
    return (grid.join(per_set, ["fitting_set", class_col], "left")
            .select("fitting_set", class_col,
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .withColumn("ok", F.col("n") > 0))


class MissingClassError(ValueError):
    """A class is absent from the fitting rows of a fold or of TRAIN."""


def require_fold_coverage(split_rows: DataFrame, class_col: str = "class",
                          num_folds: int = 3) -> None:
    """Stop with a clear error when a class is missing from any fitting set.

    Learners such as naive Bayes silently renumber classes when one is absent,
    which would corrupt every later prediction.
    """
    gaps = (fold_class_coverage(split_rows, class_col, num_folds)
            .filter(~F.col("ok")).orderBy("fitting_set", class_col).collect())
    if gaps:
        listed = ", ".join(f"{r['fitting_set']}/{r[class_col]}" for r in gaps)
        raise MissingClassError(f"classes missing from fitting rows: {listed}")
