"""Models fitted to each series on its own, by its dataset's target and date column."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from profcast.operators import scoring, series

COLUMNS = ("obs_id long, dataset_id long, row_no long, series_code string, obs_date string, category string, note string, "
           "sales double, price double, list_price double, quantity long, discount double")


def made_up(spark, series):
    """Rows of (dataset, series code, date texts or None, sales, quantities or None)."""
    rows = []
    for dataset, code, dates, sales, quantity in series:
        for i, value in enumerate(sales):
            rows.append((len(rows), dataset, i, code, dates and dates[i], "x", None, value, 1.0, None, quantity and quantity[i], None))
    return spark.createDataFrame(rows, COLUMNS)


def days(count):
    return [str(dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(count)]


def plain_tree(x, y, asked, depth, shrink):
    """The definition of a regression tree, split by split."""
    base = y.sum() ** 2 / (len(y) + shrink)
    best, at = base, None
    for f in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, f])
        for low, high in zip(values, values[1:]):
            left = x[:, f] <= low
            gain = y[left].sum() ** 2 / (left.sum() + shrink) + y[~left].sum() ** 2 / ((~left).sum() + shrink)
            if gain > best + 1e-9 * (1 + base):
                best, at = gain, (f, (low + high) / 2)
    if at is None:
        return np.full(len(asked), y.sum() / (len(y) + shrink))
    left, to_left, out = x[:, at[0]] <= at[1], asked[:, at[0]] <= at[1], np.empty(len(asked))
    out[to_left] = plain_tree(x[left], y[left], asked[to_left], depth - 1, shrink)
    out[~to_left] = plain_tree(x[~left], y[~left], asked[~to_left], depth - 1, shrink)
    return out


def test_refits_and_live_errors(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    obs = made_up(spark, [(1, code, days(12), [float(i) for i in range(12)], None) for code in ("new", "stale", "current")])
    # The last two rows of each series arrive after the run of 1 March.
    obs = obs.withColumn("ingested_at", F.when(F.col("row_no") > 9, F.lit(noon + dt.timedelta(days=1))).otherwise(F.lit(noon)))
    runs = spark.createDataFrame(
        [(1, 1, 1, "stale", "arima", "success", None, None, 3, {}, noon), (2, 2, 1, "current", "LSTM", "success", None, None, 3, {}, noon + dt.timedelta(days=1)),
         (3, 3, 1, "new", "ARIMA", "failed", "stopped", None, 3, {}, noon)],
        "run_id long, job_id long, dataset_id long, series_code string, model_name string, status string, error_message string, "
        "fit_seconds double, horizon int, params map<string,string>, created_at timestamp")
    plan = {r.series_code: (r.points, r.new_points, r.state) for r in series.refit_plan(obs, runs).collect()}
    assert plan == {"new": (12, 12, "new"), "stale": (12, 2, "stale"), "current": (12, 0, "current")}

    day = dt.datetime(2024, 1, 11)
    points = spark.createDataFrame(
        [(1, "test", 1, day, None, 4.0, 7.0)] + [(1, "future", k + 1, day + dt.timedelta(days=k), None, None, p) for k, p in enumerate((12.0, 10.0, 9.0))],
        "run_id long, split string, step int, period_at timestamp, period_index long, actual double, predicted double")
    live = {r.job_id: r for r in scoring.forecast_monitor(runs, points, series.points(obs)).collect()}
    # Observed were 10 and 11 on the first two days and nothing on the third.
    assert set(live) == {1, 2} and (live[1].pairs, live[1].mae, live[1].rmse, live[1].test_rmse) == (2, 1.5, 1.5811, 3.0)
    assert (live[2].pairs, live[2].rmse, live[2].test_rmse) == (0, None, None)
