"""Streaming jobs: a stop between arrivals loses nothing and writes nothing twice."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from florum.plans.deploy import classify, fit_species_model, save_model
from florum.plans.prepare import prepare_labelled
from florum.sources.tables import read_table
from florum.sources.uploads import PARSED_COLUMNS, parse_upload_lines
from florum.streaming.drift import batch_counts
from florum.streaming.scoring import start_sample_scoring
from florum.streaming.uploads import read_parsed, read_quarantine, start_upload_parsing
from tests.conftest import assert_same_rows


def _drop(table: pa.Table, path) -> None:
    """Write rows as one arriving file, keeping the table's own column types."""
    pq.write_table(table, path)


def _arrow(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def _where(table: pa.Table, mask) -> pa.Table:
    return table.filter(pa.array(mask))


def test_upload_stream_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "upload_lines")
    table = _arrow(sf0001, "upload_lines")
    names = table.column("file_name").to_pylist()
    files = sorted(set(names))
    first_files, later_files = set(files[0::2]), set(files[1::2])
    source = tmp_path / "arrivals"
    source.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    _drop(_where(table, [n in first_files for n in names]), source / "part-0.parquet")
    start_upload_parsing(spark, str(source), out, checkpoint).awaitTermination()
    first = read_parsed(spark, out).count()
    assert first > 0

    # More files arrive after the stop, with lines of the first arrival delivered again.
    again = _where(table, [n in first_files for n in names]).slice(0, 40)
    _drop(_where(table, [n in later_files for n in names]), source / "part-1.parquet")
    _drop(again, source / "part-2.parquet")
    start_upload_parsing(spark, str(source), out, checkpoint,
                         max_files_per_trigger=1).awaitTermination()

    parsed, quarantine = parse_upload_lines(lines)
    result = read_parsed(spark, out)
    assert result.groupBy("file_name", "line_no").count().filter("count > 1").count() == 0
    assert_same_rows([tuple(r) for r in result.select(*PARSED_COLUMNS).collect()],
                     [tuple(r) for r in parsed.collect()])
    assert read_quarantine(spark, out).count() == quarantine.count()


def test_sample_stream_scores_each_sample_once(spark, sf0001, tmp_path):
    data = prepare_labelled(read_table(spark, sf0001, "specimens"), read_table(spark, sf0001, "taxa"))
    model_path = save_model(fit_species_model(data), str(tmp_path / "model"))
    data.release()
    samples = read_table(spark, sf0001, "field_samples")
    table = _arrow(sf0001, "field_samples").sort_by("received_at")
    source = tmp_path / "arrivals"
    source.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    half = table.num_rows // 2
    # The newer half arrives first; the older one follows after a stop, with some copies.
    _drop(table.slice(half), source / "part-0.parquet")
    start_sample_scoring(spark, model_path, str(source), samples.schema, out,
                         checkpoint).awaitTermination()
    _drop(table.slice(0, half), source / "part-1.parquet")
    _drop(table.slice(half - 5, 10), source / "part-2.parquet")
    start_sample_scoring(spark, model_path, str(source), samples.schema, out, checkpoint,
                         max_files_per_trigger=1).awaitTermination()

    result = spark.read.parquet(out)
    complete = samples.dropna(subset=["sepal_length", "sepal_width", "petal_length", "petal_width"])
    assert result.count() == complete.select("sample_id").distinct().count()
    assert result.select("sample_id").distinct().count() == result.count()
    batch = classify(PipelineModel.load(model_path), complete.dropDuplicates(["sample_id"]))
    expected = {r["sample_id"]: r["species"] for r in batch.collect()}
    assert {r["sample_id"]: r["species"] for r in result.collect()} == expected
    sums = result.select(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_batch_counts_are_added_up_by_many_tasks(spark):
    """One partition is written, but no task holds the aggregation tables of all partitions."""
    batch = spark.range(100).selectExpr("cast(id % 5 as string) AS device", "timestamp_ntz'2024-01-01' AS week",
                                        "struct('petal_width' AS measurement, id % 2 AS above) AS v")
    found = batch_counts(batch)
    assert found.rdd.getNumPartitions() == 1 and found.count() == 5
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Repartition 1, true")
