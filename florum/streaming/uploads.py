"""Parsing upload lines as they arrive, with restart safety.

The stream applies the same parsing rules as the batch parser.  Guarantees:

- no line lost: the file source records each micro-batch's files in the
  checkpoint before the batch runs, and a restarted query replays an
  unfinished batch with exactly the same files;
- no line written twice: repeated lines are dropped by streaming
  de-duplication whose state is versioned with the checkpoint, and each
  micro-batch writes to its own folder ``batch=<id>`` with overwrite, so a
  replayed batch replaces its partial output instead of adding to it.

Parsed and quarantined rows of a batch are written by one job, as partitions
``outcome=parsed`` and ``outcome=quarantined``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from florum.session import keep_state_on_disk
from florum.sources.uploads import (PARSED, PARSED_COLUMNS, QUARANTINE_COLUMNS, QUARANTINED,
                                    classify_lines)

UPLOAD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*PARSED_COLUMNS, "line", "reason", "outcome")
         .write.mode("overwrite").partitionBy("outcome")
         .parquet(f"{out_dir}/batch={batch_id:012d}"))
    return write


def start_upload_parsing(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start parsing the Parquet files arriving under ``source`` into ``out_dir``.

    With ``available_now`` the query processes what is there and stops (a
    scheduled incremental run); otherwise it keeps polling for new files.
    """
    keep_state_on_disk(spark)
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Copies are whole-row identical, so keying the state on (file_name, line_no)
    # alone gives the same result while keeping the line text out of the state store.
    lines = (reader.parquet(source).select("file_name", "line_no", "line")
             .dropDuplicates(["file_name", "line_no"]))
    checked = classify_lines(lines, keep_skipped=False)
    writer = (checked.writeStream.foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _written(spark: SparkSession, out_dir: str) -> DataFrame:
    # With its schema given, a folder to which no row was written yet can be read as well.
    lines = classify_lines(spark.createDataFrame([], UPLOAD_SCHEMA), keep_skipped=False)
    return spark.read.schema(lines.select(*PARSED_COLUMNS, "line", "reason", "outcome").schema).parquet(out_dir)


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parsed rows written so far by the stream."""
    return (_written(spark, out_dir).filter(F.col("outcome") == PARSED)
            .select(*PARSED_COLUMNS))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines written so far by the stream, with their reason."""
    return (_written(spark, out_dir).filter(F.col("outcome") == QUARANTINED)
            .select(*QUARANTINE_COLUMNS))
