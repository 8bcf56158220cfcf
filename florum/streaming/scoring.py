"""Classifying field samples as they arrive, with a saved model.

The model is loaded once (never refitted per batch) and applied as a narrow
projection.  A sample delivered twice is classified once: the ids seen so far are the
query's state, kept on disk.  No watermark decides what is kept, so samples may arrive in
any order and as late as they like.

Output goes to a Parquet file sink, whose commit log makes every micro-batch
appear exactly once even when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from florum.plans.deploy import classify
from florum.operators.specimens import FEATURES
from florum.session import keep_state_on_disk

OUTPUT_COLUMNS = ["sample_id", "site_id", "captured_at", "species", "probability"]


def start_sample_scoring(spark: SparkSession, model_path: str, source: str, schema,
                         out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start classifying samples arriving under ``source`` with the model saved at ``model_path``."""
    keep_state_on_disk(spark)
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    samples = (reader.parquet(source)
               .dropDuplicates(["sample_id"]))
    scored = classify(model, samples, keep=["sample_id", "site_id", "captured_at", *FEATURES])
    writer = (scored.select(*OUTPUT_COLUMNS).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
