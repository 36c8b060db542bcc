"""Series analysis, walk-forward folds and forecast bounds, compared with direct computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from profcast.plans import series as series_jobs

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def made(spark):
    """Made-up series: a season with a trend, a random walk, a constant, a straight line and a short one."""
    draw = np.random.default_rng(4)
    at = np.arange(230)
    values = {
        "season": 5 + 0.3 * at + 10 * np.sin(2 * np.pi * at / 12) + draw.normal(size=230), "walk": np.cumsum(draw.normal(size=230)),
        "noise": draw.normal(size=97), "flat": np.full(40, 7.1), "line": 2.0 * np.arange(30), "short": draw.normal(size=11),
    }
    rows = [(1, code, i + 1, len(v), START + dt.timedelta(days=i), float(y)) for code, v in values.items() for i, y in enumerate(v)]
    return values, spark.createDataFrame(rows, "dataset_id long, series_code string, pos long, n long, t timestamp, y double").repartition(7)


def test_stored_series_are_deduplicated_once(spark, tables_small):
    """Measuring, numbering and testing the series all read the written observations."""
    for job in (series_jobs.stationarity_test, series_jobs.resample_series):
        plan = job(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
        assert "min_by" not in plan


def test_regular_grids_of_stored_series_lose_no_point(spark, tables_small):
    got = series_jobs.resample_series(spark, tables_small).groupBy("dataset_id", "series_code").agg(F.sum("points").alias("points"))
    built = series_jobs.build_series(spark, tables_small).groupBy("dataset_id", "series_code").agg(F.count("*").alias("points"))
    assert got.exceptAll(built).count() == built.exceptAll(got).count() == 0
