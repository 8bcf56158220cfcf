"""Whole jobs over small tables, run again where a rerun must replace what was there."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from florum import jobs
from florum.operators.specimens import FEATURES
from florum.operators.roc import roc_auc, roc_curve
from florum.session import latest_version, next_version
from florum.sources.tables import has_line_breaks, read_csv, read_table, write_csv
from florum.streaming import jobs as stream_jobs


def test_refit_twice_leaves_one_current_output(spark, sf0001):
    first = jobs.refit_and_predict(spark, sf0001)
    second = jobs.refit_and_predict(spark, sf0001)
    current = spark.read.parquet(latest_version(spark, "classified_samples", sf0001))
    assert sorted(current.inputFiles()) == sorted(second.inputFiles())
    assert not set(first.inputFiles()) & set(second.inputFiles())
    samples = read_table(spark, sf0001, "field_samples").dropna(subset=FEATURES)  # repeated rows are classified each
    assert current.groupBy("sample_id").count().exceptAll(samples.groupBy("sample_id").count()).isEmpty()
    assert current.count() == samples.count()


def test_saved_models_are_found_once_complete(spark, sf0001):
    jobs.retrain_with_uploads(spark, sf0001)
    saved = latest_version(spark, "retrained_model", sf0001)
    assert PipelineModel.load(saved).stages
    next_version(spark, "retrained_model", sf0001)  # begun, never completed
    assert latest_version(spark, "retrained_model", sf0001) == saved


def test_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.concat(F.lit('a "quoted", text '), "id").alias("text"))
    path = write_csv(rows.coalesce(1), str(tmp_path / "csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        whole, split = (read_csv(spark, path, rows.schema, line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(rows).isEmpty() and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert not has_line_breaks(rows)
    assert has_line_breaks(rows.withColumn("more", F.when(F.col("id") == 7, "two\nlines")))


def test_running_totals_shuffle_scores_once(spark, sf0001):
    """With large tables, where nothing is broadcast unasked, offsets reach the scores without a shuffle."""
    saved = read_table(spark, sf0001, "saved_predictions")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = roc_curve(saved)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert roc_auc(saved).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stream_over_an_empty_table(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/upload_lines.parquet")
    pq.write_table(table.slice(0, 0), tmp_path / "upload_lines.parquet")
    assert stream_jobs.stream_parse_upload_lines(spark, str(tmp_path)).count() == 0
