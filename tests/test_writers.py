"""Result writers and helpers around the jobs."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from profcast.operators import  reports, scoring
from profcast.sources import store
from profcast.sources.tables import observations, read_table


@pytest.fixture()
def out_dir():
    folder = tempfile.mkdtemp(prefix="profcast-writers-")
    yield folder
    shutil.rmtree(folder)


def test_align_schema_adds_and_casts_but_keeps_nulls(spark):
    old = spark.createDataFrame([(1, None), (2, "x")], "id int, name string")
    target = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("mode", StringType())])
    got = store.align_schema(old, target, {"name": "N/A", "mode": "auto"}).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, None, "auto"), (2, "x", "auto")]
    assert store.align_schema(old, target).schema == target


def test_step_reports_and_workflow(spark, tables_small, out_dir):
    from profcast.operators import validation

    obs = observations(spark, tables_small, ["dataset_id", "row_no", "series_code", "obs_date", "category", "sales",
                                             "price", "list_price", "quantity", "discount", "promo", "note"])
    run = validation.validation_run(obs)
    store.write_step_reports(run, out_dir, "validation")
    stored = spark.read.parquet(os.path.join(out_dir, "kind=validation"))
    assert stored.count() == run.count() and "created_at" in stored.columns
    datasets = read_table(spark, tables_small, "datasets")
    advanced = store.advance_workflow(datasets, run.where(F.col("status") == "completed"), 2)
    assert advanced.where(F.col("workflow_step") < 2).join(run, "dataset_id", "left_semi").count() == 0


def test_preprocessing_report_shapes(spark, tables_small):
    from profcast.operators import prep

    obs = observations(spark, tables_small, ["dataset_id", "row_no", "obs_date", "category", "sales", "price",
                                             "list_price", "quantity", "discount"])
    processed = prep.auto_preprocess(obs)
    rep = store.preprocessing_reports(obs, processed, {"missing": "median", "outliers": "iqr"}, "auto").collect()
    counts = {r.dataset_id: r["count"] for r in obs.groupBy("dataset_id").count().collect()}
    for r in rep:
        assert r.original_shape == "{}x10".format(counts[r.dataset_id])
        assert r.processed_shape.startswith("{}x".format(counts[r.dataset_id]))
        assert r.steps_applied["missing"] == "median"


def test_report_csv_files(spark, tables_mid, out_dir):
    runs, points = read_table(spark, tables_mid, "model_runs"), read_table(spark, tables_mid, "forecast_points")
    lines = scoring.report_csv_lines(runs, points)
    scoring.write_report_csv(lines, out_dir)
    for folder in glob.glob(os.path.join(out_dir, "dataset_id=*")):
        text = [ln.rstrip("\n") for f in sorted(glob.glob(os.path.join(folder, "*.txt"))) for ln in open(f, encoding="utf-8")]
        assert text[0] in (scoring.RANKING_HEADER, scoring.PERIODS_HEADER)
