"""Streaming reports taking ``(spark, data_dir)``: run the stream over the table's files
until everything available is processed, then return the sink's contents.

Each report keeps its checkpoint and output in one folder per data folder, so a call after a
stop resumes there and processes only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from florum.operators.specimens import labelled_rows
from florum.plans.deploy import fit_species_model, save_model
from florum.plans.prepare import prepare_labelled
from florum.session import job_path, latest_version, next_version, work_path
from florum.sources.tables import read_table, table_files, write_parquet
from florum.streaming.drift import BASELINE, COUNTS, drift_alarms, start_drift_counts, training_medians
from florum.streaming.scoring import start_sample_scoring
from florum.streaming.uploads import read_parsed, start_upload_parsing


def stream_parse_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines parsed by the streaming parser; the final table after the whole stream."""
    folder = job_path(spark, "upload_stream", data_dir)
    out_dir = f"{folder}/rows"
    query = start_upload_parsing(spark, table_files(data_dir, "upload_lines"),
                                 out_dir, f"{folder}/checkpoint")
    query.awaitTermination()
    return read_parsed(spark, out_dir)


def stream_score_field_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field samples classified by the streaming scorer with a saved model, each once."""
    saved = latest_version(spark, "stream_model", data_dir)
    if saved is None:  # a resumed stream goes on with the model it began with
        data = prepare_labelled(read_table(spark, data_dir, "specimens"), read_table(spark, data_dir, "taxa"))
        try:
            model_path = save_model(fit_species_model(data), work_path(spark, "species_model"))
        finally:
            data.release()
        saved = next_version(spark, "stream_model", data_dir)
        spark.createDataFrame([(model_path,)], "path string").write.parquet(saved)
    model_path = spark.read.parquet(saved).first()["path"]
    source = table_files(data_dir, "field_samples")
    schema = read_table(spark, data_dir, "field_samples").schema
    folder = job_path(spark, "scored_samples", data_dir)
    out_dir = f"{folder}/rows"
    query = start_sample_scoring(spark, model_path, source, schema, out_dir,
                                 f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(out_dir)


def stream_device_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each device's samples from the training data, per week and measurement, after the whole stream."""
    saved = latest_version(spark, "stream_drift_baseline", data_dir)
    if saved is None:  # a resumed stream goes on with the medians it began with
        labelled = labelled_rows(read_table(spark, data_dir, "specimens"), read_table(spark, data_dir, "taxa"))
        saved = write_parquet(training_medians(labelled), next_version(spark, "stream_drift_baseline", data_dir))
    baseline = spark.read.schema(BASELINE).parquet(saved)
    folder = job_path(spark, "drift_stream", data_dir)
    start_drift_counts(spark, {r.measurement: r.median for r in baseline.collect()}, table_files(data_dir, "field_samples"),
                       read_table(spark, data_dir, "field_samples").schema, f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return drift_alarms(spark.read.schema(COUNTS).parquet(f"{folder}/counts"), baseline)
