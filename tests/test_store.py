"""Writers: reruns converge, partitions of other keys stay untouched, ids stay fresh."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from profcast.operators import reports, scoring
from profcast.sources import store
from profcast.sources.tables import read_table


@pytest.fixture()
def out_dir():
    folder = tempfile.mkdtemp(prefix="profcast-store-")
    yield folder
    shutil.rmtree(folder)


def test_history_append_is_idempotent(spark, tables_mid):
    history = read_table(spark, tables_mid, "analysis_history")
    log = read_table(spark, tables_mid, "activity_log")
    datasets = read_table(spark, tables_mid, "datasets")
    new = reports.history_append(history, log, datasets)
    first = store.append_history(history, new)
    rows = first.collect()
    assert len(rows) == new.count() > 0
    top = history.agg(F.max("history_id")).first()[0]
    ids = sorted(r.history_id for r in rows)
    assert ids == list(range(top + 1, top + 1 + len(rows)))
    grown = history.select("history_id", "dataset_id", "user_id", "dataset_name", "created_at").unionByName(first)
    again = store.append_history(grown, reports.history_append(grown, log, datasets))
    assert again.count() == 0


def test_dynamic_overwrite_replaces_only_written_partitions(spark, out_dir):
    path = os.path.join(out_dir, "processed")
    store.write_processed(spark.createDataFrame([(1, 1.0), (2, 2.0)], "dataset_id long, v double"), path)
    store.write_processed(spark.createDataFrame([(1, 9.0)], "dataset_id long, v double"), path)
    got = {(r.dataset_id, r.v) for r in spark.read.parquet(path).collect()}
    assert got == {(1, 9.0), (2, 2.0)}


def test_workflow_steps_never_move_back(spark):
    datasets = spark.createDataFrame([(1, 1), (2, 5), (3, 1)], "dataset_id long, workflow_step int")
    done = spark.createDataFrame([(1,), (2,)], "dataset_id long")
    got = {r.dataset_id: r.workflow_step for r in store.advance_workflow(datasets, done, 2).collect()}
    assert got == {1: 2, 2: 5, 3: 1}


def test_one_forecast_file_per_job(spark, tables_mid, out_dir):
    runs, points = read_table(spark, tables_mid, "model_runs"), read_table(spark, tables_mid, "forecast_points")
    output = scoring.forecast_output(runs, points)
    paths = store.write_forecast_files(output, os.path.join(out_dir, "forecasts")).collect()
    jobs = {r.job_id for r in output.select("job_id").distinct().collect()}
    assert {r.job_id for r in paths} == jobs
    for r in paths:
        files = glob.glob(os.path.join(r.output_path, "*.csv"))
        lines = [ln for f in files for ln in open(f, encoding="utf-8")]
        assert lines[0].strip() == "period,forecast"
        assert len(lines) - 1 == output.where(F.col("job_id") == r.job_id).count()


def test_comparison_report_best_is_rank_one(spark, tables_mid):
    runs, points = read_table(spark, tables_mid, "model_runs"), read_table(spark, tables_mid, "forecast_points")
    comp = scoring.model_comparison(runs, points)
    rep = store.comparison_reports(comp).collect()
    for r in rep:
        ranked = [e for e in r.ranking if e["rank"] is not None]
        if ranked:
            assert r.best_model == ranked[0]["model"] and ranked[0]["rank"] == 1
        else:
            assert r.best_model is None
