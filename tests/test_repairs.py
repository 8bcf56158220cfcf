"""Cases that once lost rows or gave wrong figures."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from florum.operators import roc
from florum.operators.agreement import model_agreement
from florum.session import latest_version, next_version
from florum.sources.tables import read_csv
from florum.sources.uploads import HEADER, parse_upload_lines, read_parsed_uploads, write_parsed_uploads


def test_scores_closer_than_any_grid_are_ordered(spark):
    rows = [(1, 0.0, [0.5 + 3e-14, 0.5], "TEST"), (1, 1.0, [0.5, 0.5 + 3e-14], "TEST")] * 50
    saved = spark.createDataFrame(rows, "run_id bigint, label double, probability array<double>, dataset_type string")
    assert {r.auc for r in roc.roc_auc_binned(saved).collect()} == {1.0}


def test_area_of_billions_of_rows(spark):
    n = 4_000_000_000
    rows = spark.createDataFrame([(1, 0, 0.9, n, 0, n, 0), (1, 0, 0.1, 0, n, n, n)],
                                 "run_id bigint, class_index int, score double, pos bigint, neg bigint, cum_pos bigint, cum_neg bigint")
    totals = spark.createDataFrame([(1, 0, n, n)], "run_id bigint, class_index int, total_pos bigint, total_neg bigint")
    assert roc._area(rows, totals).first()["auc"] == 1.0


def test_second_sixty_is_quarantined_and_no_good_line_gives_no_rows(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, HEADER), ("f", 2, "1,2,5.1,3.5,1.4,0.2,Flagia-ferrovalis,2024-01-02 05:06:60")],
                                  "file_name string, line_no int, line string")
    good, bad = parse_upload_lines(lines)
    assert (good.count(), bad.count()) == (0, 1)
    write_parsed_uploads(lines, str(tmp_path / "bad"))
    assert read_parsed_uploads(spark, str(tmp_path / "bad")).count() == 0


def test_malformed_csv_field_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\nx,NA\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "a.csv"), "name string, n int").collect()


def test_latest_complete_output_replaces_earlier_ones(spark):
    name = f"job-{uuid.uuid4().hex}"  # the shared folder can hold output of earlier test runs
    assert latest_version(spark, name, "x") is None
    for n in (1, 2):
        spark.range(n).write.parquet(next_version(spark, name, "x"))
    next_version(spark, name, "x")  # begun, never completed
    assert spark.read.parquet(latest_version(spark, name, "x")).count() == 2


def test_agreement_of_runs(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [  # run, model, specimen, species, label, prediction; run 2 numbers its classes the other way round
        (1, "m", 10, "a", 0.0, 0.0), (1, "m", 10, "a", 0.0, 0.0), (1, "m", 11, "b", 1.0, 0.0), (1, "m", 12, "b", 1.0, 1.0),
        (2, "n", 10, "a", 1.0, 1.0), (2, "n", 11, "b", 0.0, 1.0), (2, "n", 12, "b", 0.0, 1.0), (3, "n", 99, "a", 0.0, 0.0)]
    saved = spark.createDataFrame([(*r, "TEST", day) for r in rows], "run_id bigint, model string, specimen_id bigint, species string, "
                                  "label double, prediction double, dataset_type string, scored_at timestamp")
    assert [tuple(r) for r in model_agreement(saved).collect()] == [(1, 2, "m", "n", 3, 2 / 3, 1, 0, 1)]
