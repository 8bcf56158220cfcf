"""An alarm for each device and week whose measurements have shifted from the training data.

The training data is reduced to the median of each measurement and the share of rows above it.  The
stream only counts samples above the medians.  Each micro-batch writes its counts to its own folder
``batch=<id>``, which a replay after a stop replaces, so that no sample is lost or counted twice; a
late sample adds to the week of its capture.  The ids seen so far are the query's state, kept on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from florum.operators.selection import kth_smallest
from florum.operators.specimens import FEATURES
from florum.session import keep_state_on_disk

COUNTS = "device string, week timestamp_ntz, measurement string, samples bigint, above bigint"
BASELINE = "measurement string, median double, training_share double"


def training_medians(labelled: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``(measurement, median, training_share)``: exact medians and the share of rows above them."""
    n = labelled.count()
    medians = {f: (kth_smallest(labelled, f, (n + 1) // 2) + kth_smallest(labelled, f, n // 2 + 1)) / 2 for f in features} if n else {}
    shares = labelled.agg(F.lit(0), *(F.avg((F.col(f) > m).cast("double")) for f, m in medians.items())).first()[1:]
    return labelled.sparkSession.createDataFrame([(f, m, s) for (f, m), s in zip(medians.items(), shares)], BASELINE)


def batch_counts(batch: DataFrame) -> DataFrame:
    """The counts of one micro-batch in a single partition; they are added up by many tasks before."""
    counts = batch.groupBy("device", "week", "v.measurement").agg(F.count("*").alias("samples"), F.sum("v.above").alias("above"))
    return counts.repartition(1)


def start_drift_counts(spark: SparkSession, medians: dict[str, float], source: str, schema, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start counting samples arriving under ``source`` per device, week and measurement."""
    keep_state_on_disk(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    samples = reader.parquet(source).dropna(subset=list(medians)).dropDuplicates(["sample_id"])
    week = F.trunc(F.col("captured_at").cast("date"), "week").cast("timestamp_ntz")
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("measurement"), (F.col(f) > m).cast("bigint").alias("above"))
                                 for f, m in medians.items())))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_counts(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = samples.select("device", week.alias("week"), values.alias("v")).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def drift_alarms(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """The state of affairs from all counts written so far; ``alarm`` marks shifts too large for chance."""
    total = counts.groupBy("device", "week", "measurement").agg(F.sum("samples").alias("samples"), F.sum("above").alias("above"))
    share = F.col("above") / F.col("samples")
    return total.join(F.broadcast(baseline), "measurement").select(  # a row per measurement
        "device", "week", "measurement", "samples", share.alias("sample_share"), "training_share",
        (F.abs(share - F.col("training_share")) > 2 / F.sqrt("samples")).alias("alarm"))
