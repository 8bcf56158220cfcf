"""How far new samples are from the rows that a classifier was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florum.operators.roc import descending_running_sums
from florum.operators.specimens import FEATURES


def _counted(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Rows per distinct value of each measurement: ``(*keys, measurement, value, n)``."""
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("measurement"), F.col(f).alias("value")) for f in features)))
    return rows.select(*keys, values.alias("v")).select(*keys, "v.*").groupBy(*keys, "measurement", "value").agg(
        F.count("*").alias("n"))


def sample_drift(samples: DataFrame, training: DataFrame, device: str = "device",
                 features: list[str] = FEATURES) -> DataFrame:
    """Per device and measurement: number of samples, both means and the Kolmogorov-Smirnov distance.

    Samples without all measurements don't count, and copies of a ``sample_id`` count once.
    The distance between two step functions is largest at, or just above, a value of the device;
    so the training rows' running counts are needed at the devices' values only.  Both running
    counts are distributed prefix sums, so a device with most samples is no single task.
    """
    complete = samples.select("sample_id", device, *features).dropna(subset=features).dropDuplicates(["sample_id"])
    own = _counted(complete, [device], features)
    trained = _counted(training, [], features)
    places = trained.unionByName(own.select("measurement", "value", F.lit(0).cast("bigint").alias("n")).distinct())
    points = places.groupBy("measurement", "value").agg(F.sum("n").alias("n"))
    below, trained_total = descending_running_sums(points, ["measurement"], "value", ["n"])
    held, total = descending_running_sums(own, [device, "measurement"], "value", ["n"])
    means = trained.groupBy("measurement").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("training_mean"))
    at = (held.join(below.select("measurement", "value", F.col("n").alias("train_n"), F.col("cum_n").alias("train_cum")),
                    ["measurement", "value"])
          .join(total, [device, "measurement"])
          .join(trained_total.withColumnRenamed("total_n", "train_total").filter("train_total > 0"), "measurement"))
    from_here = F.abs(F.col("cum_n") / F.col("total_n") - F.col("train_cum") / F.col("train_total"))
    above = F.abs((F.col("cum_n") - F.col("n")) / F.col("total_n")
                  - (F.col("train_cum") - F.col("train_n")) / F.col("train_total"))
    return at.groupBy(device, "measurement").agg(
        F.sum("n").alias("samples"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("sample_mean"),
        F.max(F.greatest(from_here, above)).alias("distance")).join(means, "measurement").select(
        device, "measurement", "samples", "sample_mean", "training_mean", "distance")
