"""Classification metrics computed from one confusion-count aggregate.

Every metric here derives from the counts of rows per (group, label, prediction).
That aggregate is the only pass over the scored rows; it is partially aggregated
on the map side, so a run or class holding most rows causes no skew, and all
later steps work on at most groups x classes x classes rows.

For a set of N rows, class k (a label value present) has n_k rows, tp_k correct
rows and p_k rows predicted k:
P_k = tp_k / p_k (0 if p_k = 0), R_k = tp_k / n_k, F_k = 2 P_k R_k / (P_k + R_k)
(0 if both are 0).  Weighted metrics weight class k by n_k / N, so classes that
are only predicted add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from florum.functions.arrays import array_at


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, group_cols: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per group, true label and predicted label: ``(*group_cols, label, prediction, n)``."""
    return (scored.groupBy(*group_cols, F.col(label).cast("int").alias("label"),
                           F.col(prediction).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and class index: support n_k, predicted p_k and correct tp_k.

    Each confusion cell counts once for its true class and once for its predicted
    class, so a single aggregate (no join) yields all three figures.
    """
    roles = F.explode(F.array(
        F.struct(F.col("label").alias("class_index"), F.col("n").alias("support"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(F.lit(0)).alias("tp"),
                 F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("prediction").alias("class_index"), F.lit(0).cast("bigint").alias("support"),
                 F.lit(0).cast("bigint").alias("tp"), F.col("n").alias("predicted"))))
    return (counts.select(*group_cols, roles.alias("r"))
            .groupBy(*group_cols, F.col("r.class_index").alias("class_index"))
            .agg(F.sum("r.support").alias("support"), F.sum("r.predicted").alias("predicted"),
                 F.sum("r.tp").alias("tp")))


def per_class_scores(classes: DataFrame) -> DataFrame:
    """Add precision, recall and f1 to per-class counts."""
    precision = _safe_ratio(F.col("tp"), F.col("predicted"))
    recall = _safe_ratio(F.col("tp"), F.col("support"))
    with_pr = classes.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _safe_ratio(2 * F.col("precision") * F.col("recall"),
                     F.col("precision") + F.col("recall"))
    return with_pr.withColumn("f1", f1)


def weighted_metrics(classes: DataFrame, group_cols: list[str]) -> DataFrame:
    """``n, accuracy, weighted_precision, weighted_recall, weighted_f1`` per group."""
    scored = per_class_scores(classes)
    n = F.sum("support")
    return (scored.groupBy(*group_cols)
            .agg(n.alias("n"),
                 (F.sum("tp") / n).alias("accuracy"),
                 (F.sum(F.col("support") * F.col("precision")) / n).alias("weighted_precision"),
                 (F.sum(F.col("support") * F.col("recall")) / n).alias("weighted_recall"),
                 (F.sum(F.col("support") * F.col("f1")) / n).alias("weighted_f1"))
            .filter(F.col("n") > 0))


def classification_report(scored: DataFrame, group_cols: list[str] | None = None,
                          label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted precision, recall and F1 per group in one pass over ``scored``."""
    group_cols = list(group_cols or [])
    counts = confusion_counts(scored, group_cols, label, prediction)
    return weighted_metrics(class_counts(counts, group_cols), group_cols)


# ---------------------------------------------------------------------------
# Reports over saved scored rows (run_id, model, label, prediction, probability,
# dataset_type).

def run_metrics(saved: DataFrame) -> DataFrame:
    """Accuracy and weighted metrics of every run and split."""
    counts = confusion_counts(saved, ["run_id", "model", "dataset_type"])
    metrics = weighted_metrics(class_counts(counts, ["run_id", "model", "dataset_type"]),
                               ["run_id", "model", "dataset_type"])
    return metrics.select("run_id", "model", "dataset_type", "n", "accuracy",
                          "weighted_precision", "weighted_recall", "weighted_f1")


def per_class_metrics(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """Support, predicted count, precision, recall and F1 per run and class on one split."""
    rows = saved.filter(F.col("dataset_type") == dataset_type)
    classes = per_class_scores(class_counts(confusion_counts(rows, ["run_id"]), ["run_id"]))
    return classes.select("run_id", "class_index", "support", "predicted",
                          "precision", "recall", "f1")


def confusion_matrix(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """Rows per run, true and predicted class on one split, every K x K cell included.

    K is the length of the run's probability arrays.  Counts and lengths come from one
    aggregate over the rows; each run's counts then form one small map, from which the
    K x K cells are generated.
    """
    rows = saved.filter(F.col("dataset_type") == dataset_type)
    counted = rows.groupBy("run_id", F.col("label").cast("int").alias("label"),
                           F.col("prediction").cast("int").alias("prediction")).agg(
        F.count("*").alias("n"), F.max(F.size("probability")).alias("k"))
    runs = counted.groupBy("run_id").agg(F.max("k").alias("k"), F.map_from_entries(
        F.collect_list(F.struct(F.struct("label", "prediction"), "n"))).alias("counts"))
    indices = F.sequence(F.lit(0), F.col("k") - 1)
    cells = runs.withColumn("label", F.explode(indices)).withColumn("prediction", F.explode(indices))
    return cells.select("run_id", "label", "prediction", F.coalesce(
        F.try_element_at("counts", F.struct("label", "prediction")), F.lit(0)).cast("bigint").alias("n"))


def compare_runs(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """Runs ranked by accuracy, then weighted F1, then run id (ties get consecutive ranks)."""
    rows = saved.filter(F.col("dataset_type") == dataset_type)
    metrics = classification_report(rows, ["run_id", "model"])
    return rank_models(metrics, ["run_id"]).select(
        "rank", "run_id", "model", "accuracy", "weighted_f1")


def rank_models(metrics: DataFrame, tie_cols: list[str]) -> DataFrame:
    """Add ``rank`` 1, 2, ... by accuracy desc, weighted F1 desc, then ``tie_cols`` ascending.

    The window has no partition, so it is only for one row per model or run.
    """
    order = Window.orderBy(F.desc("accuracy"), F.desc("weighted_f1"),
                           *[F.asc(c) for c in tie_cols])
    return metrics.withColumn("rank", F.row_number().over(order).cast("int"))


def train_test_gap(saved: DataFrame) -> DataFrame:
    """TRAIN accuracy minus TEST accuracy for every run that has both splits."""
    correct = (F.col("label") == F.col("prediction")).cast("int")
    per_run = saved.groupBy("run_id", "model").agg(
        F.sum(F.when(F.col("dataset_type") == "TRAIN", correct)).alias("train_ok"),
        F.count(F.when(F.col("dataset_type") == "TRAIN", 1)).alias("train_n"),
        F.sum(F.when(F.col("dataset_type") == "TEST", correct)).alias("test_ok"),
        F.count(F.when(F.col("dataset_type") == "TEST", 1)).alias("test_n"))
    return (per_run.filter((F.col("train_n") > 0) & (F.col("test_n") > 0))
            .select("run_id", "model",
                    (F.col("train_ok") / F.col("train_n")).alias("train_accuracy"),
                    (F.col("test_ok") / F.col("test_n")).alias("test_accuracy"))
            .withColumn("gap", F.col("train_accuracy") - F.col("test_accuracy")))


def misclassified_rows(saved: DataFrame, dataset_type: str = "TEST") -> DataFrame:
    """Wrong rows of each run with the probability given to the wrong and the true class."""
    rows = saved.filter((F.col("dataset_type") == dataset_type)
                        & (F.col("prediction") != F.col("label")))
    return rows.select("run_id", "model", "specimen_id", "species", "label", "prediction",
                       array_at("probability", "prediction").alias("confidence"),
                       array_at("probability", "label").alias("true_probability"))


def calibration(saved: DataFrame, dataset_type: str = "TEST", bins: int = 10) -> DataFrame:
    """Rows of each run binned by the probability of the predicted class.

    Per run and bin: rows, mean confidence and accuracy.  A well-calibrated model
    has accuracy close to its mean confidence in every bin.  One aggregate with at
    most runs x bins output rows.
    """
    rows = saved.filter(F.col("dataset_type") == dataset_type)
    confidence = array_at("probability", "prediction")
    binned = F.least(F.floor(confidence * bins), F.lit(bins - 1)).cast("int")
    return (rows.groupBy("run_id", "model", binned.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(confidence).alias("mean_confidence"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))
