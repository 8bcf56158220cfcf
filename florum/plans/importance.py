"""Which measurements a classifier relies on: accuracy lost when one of them is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from florum.operators.selection import numbered
from florum.operators.split import TEST
from florum.plans.prepare import LabelledData
from florum.plans.single import fixed_scorer

CLASSIFIERS = ["logistic_regression", "decision_tree", "random_forest", "naive_bayes", "mlp"]
SHUFFLES = 4  # averaged, which halves the error of a single one


def shuffled_variants(rows: DataFrame, features: list[str], shuffles: int = SHUFFLES) -> DataFrame:
    """``rows`` as they are (``shuffled`` is null), and once per shuffle and feature with that feature's values rearranged.

    Each shuffle pairs the rows with themselves in a hashed order, so every value is used exactly once.
    """
    paired = placed = numbered(rows, "place")
    for k in range(shuffles):
        other = numbered(placed.select(F.struct(*features).alias(f"_other{k}"), "place"), "at", F.xxhash64("place", F.lit(k)), F.col("place"))
        paired = paired.join(other.select(F.col("at").alias("place"), f"_other{k}"), "place")

    def variant(changed: str | None, k: int = 0):
        return F.struct(F.lit(changed).cast("string").alias("shuffled"),
                        *((F.col(f"_other{k}")[f] if f == changed else F.col(f)).alias(f) for f in features))

    variants = [variant(None), *(variant(f, k) for k in range(shuffles) for f in features)]
    others = [c for c in rows.columns if c not in features]
    # Only the pairs are stored; the variants, many times as many rows, are made as they are read.
    return paired.checkpoint().select(*others, F.inline(F.array(*variants)))


def permutation_importance(data: LabelledData, classifiers: list[str] = CLASSIFIERS) -> DataFrame:
    """Per classifier and measurement: TEST accuracy, the same with the measurement shuffled, and the difference."""
    test = data.rows.filter(F.col("dataset_type") == TEST).select("label", *data.features)
    variants = shuffled_variants(test, data.features)
    right = F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    scored = None
    for model in classifiers:
        report = fixed_scorer(model, data)(variants).groupBy("shuffled").agg(right).select(F.lit(model).alias("model"), "*")
        scored = report if scored is None else scored.unionByName(report)
    scored = scored.checkpoint()  # a few rows per classifier
    whole = scored.filter("shuffled is null").select("model", "accuracy")
    each = scored.filter("shuffled is not null").select("model", F.col("shuffled").alias("measurement"), F.col("accuracy").alias("shuffled_accuracy"))
    order = F.array_position(F.array(*map(F.lit, data.features)), F.col("measurement"))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), order))
    return each.join(whole, "model").withColumn("importance", F.col("accuracy") - F.col("shuffled_accuracy")).select(
        "model", "measurement", "accuracy", "shuffled_accuracy", "importance", rank.alias("rank"))
