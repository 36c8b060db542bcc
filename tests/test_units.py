"""Small hand-built cases: detection rules, metrics, splits, ranking and model fits.

Every frame here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from profcast.functions.dates import parse_date_text
from profcast.operators import scoring, series

OBS_SCHEMA = (
    "obs_id long, dataset_id long, row_no long, series_code string, obs_date string, category string, sales double, "
    "price double, list_price double, quantity long, discount double, promo boolean, note string"
)


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


def _row(i, ds=1, code="S", date=None, sales=None, price=None, quantity=None):
    return (i, ds, i, code, date, None, sales, price, price, quantity, None, None, None)


def test_date_text_layouts(spark):
    cases = [
        ("2024-01-05", dt.datetime(2024, 1, 5)), ("  2024-01-05 ", dt.datetime(2024, 1, 5)),
        ("2006-04-01 00:00:00.000 +0200", dt.datetime(2006, 3, 31, 22)), ("2023-01-04T00:00:00.000+0200", dt.datetime(2023, 1, 3, 22)),
        ("01/02/2024", dt.datetime(2024, 1, 2)), ("2024/03/09", dt.datetime(2024, 3, 9)), ("07 apr 2023", dt.datetime(2023, 4, 7)),
        ("2023-02-30", None), ("13:30", None), ("12", None), ("n/a", None), ("", None), ("0000-00-00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string").select("s", parse_date_text(F.col("s")).alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got == dict(cases)


def test_date_column_share_threshold(spark):
    good = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "junk"]
    poor = ["2024-01-01", "2024-01-02", "x", "y", "z"]
    rows = [_row(i, 1, date=d, sales=1.0) for i, d in enumerate(good)]
    rows += [_row(10 + i, 2, date=d, sales=1.0) for i, d in enumerate(poor)]
    got = {r.dataset_id: (r.date_column, r.parse_ratio) for r in series.detect_date_column(_obs(spark, rows)).collect()}
    assert got == {1: ("obs_date", 0.8), 2: (None, None)}


def test_epoch_columns(spark):
    def frame(values):
        return [(i, 1, i, "S", None, None, float(v), None, None, None, None, None, None) for i, v in enumerate(values)]

    # Six-hourly readings from 15 March 2023 on, in seconds and milliseconds, and plain amounts.
    readings = [1678838400 + 21600 * k for k in range(7)]
    for values, expected in ((readings, "sales"), ([1000 * v for v in readings], "sales"), ([310, 42, 77, 1500], None)):
        got = series.detect_date_column(_obs(spark, frame(values))).collect()[0]
        assert got.date_column == expected


def test_target_is_largest_variance(spark):
    rows = [(i, 1, i, "S", "2024-01-{:02d}".format(i + 1), None, float(i + 1), 1.0, 1.0, None, None, None, None)
            for i in range(10)]
    got = series.detect_target(_obs(spark, rows)).collect()[0]
    assert got.target == "sales" and math.isclose(got.variance, np.var(np.arange(1, 11), ddof=1))


def _runs(spark, preds, status="success"):
    runs = spark.createDataFrame(
        [(i + 1, 7, 1, "S", name, status, None, None, 30, {}, dt.datetime(2024, 1, 1)) for i, (name, _) in enumerate(preds)],
        "run_id long, job_id long, dataset_id long, series_code string, model_name string, status string, "
        "error_message string, fit_seconds double, horizon int, params map<string,string>, created_at timestamp",
    )
    y = [12.0, 9.0, 15.0, 20.0, 14.0]
    pts = spark.createDataFrame(
        [(i + 1, "test", s + 1, None, s, y[s], p[s]) for i, (_, p) in enumerate(preds) for s in range(5)],
        "run_id long, split string, step int, period_at timestamp, period_index long, actual double, predicted double",
    )
    return runs, pts


def test_metrics_and_perfect_prediction(spark):
    runs, pts = _runs(spark, [("ARIMA", [13.0, 9.0, 13.0, 21.0, 14.0]), ("SARIMA", [12.0, 9.0, 15.0, 20.0, 14.0])])
    got = {r.model: r for r in scoring.model_comparison(runs, pts).collect()}
    # Errors 1, 0, 2, 1, 0: mean 4/5, mean square 6/5; squared deviations of the actuals sum to 66.
    assert (got["ARIMA"].mae, got["ARIMA"].rmse, got["ARIMA"].r2) == (0.8, 1.0954, 0.9091)
    assert (got["SARIMA"].mae, got["SARIMA"].rmse, got["SARIMA"].r2) == (0.0, 0.0, 1.0)
    assert got["SARIMA"].rank == 1 and got["ARIMA"].rank == 2


def test_insights_on_the_spread_of_errors(spark):
    exact = [12.0, 9.0, 15.0, 20.0, 14.0]
    off = lambda by: [v + by for v in exact]
    # The spread is (largest - least) / mean of the errors 1.0, 1.05 and 1.0, 1.2, 1.8.
    for errors, told in (((1.0, 1.05), "consistent"), ((1.0, 1.2, 1.8), "vary widely"), ((1.0, 1.3), None)):
        names = ("ARIMA", "SARIMA", "LinearRegression")
        lines = [r.insight for r in scoring.compare_insights(*_runs(spark, [(n, off(e)) for n, e in zip(names, errors)])).collect()]
        assert [t for t in ("consistent", "vary widely") if any(t in line for line in lines)] == ([told] if told else [])


def test_ranking_tie_breaks_and_categories(spark):
    same = [11.0, 11.0, 14.0, 18.0, 17.0]
    runs, pts = _runs(spark, [(" xgboost", same), ("LinearRegression", same), ("arima", same), ("Prophet", same)])
    got = scoring.model_comparison(runs, pts).orderBy("rank").collect()
    assert [r.model for r in got] == ["ARIMA", "LinearRegression", "XGBoost", "Prophet"]
    assert [r.category for r in got] == ["Traditional", "Machine Learning", "Machine Learning", "Unknown"]


def test_split_sizes_and_future_dates(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [_row(i, date=(start + dt.timedelta(days=i)).strftime("%Y-%m-%d"), sales=float(i)) for i in range(100)]
    built = series.build_series(_obs(spark, rows))
    for ratio, train in ((0.2, 80), (0.3, 70)):
        split = series.train_test_split(built, ratio).groupBy("split").count().collect()
        assert {r.split: r["count"] for r in split} == {"train": train, "test": 100 - train}
    fut = series.future_dates(built, 7).orderBy("step").collect()
    assert [r.t for r in fut] == [start + dt.timedelta(days=99 + k) for k in range(1, 8)]
    with pytest.raises(ValueError):
        series.future_dates(built, 10)


def test_short_series_reported_not_dropped(spark):
    rows = [_row(i, date="2024-01-{:02d}".format(i + 1), sales=1.0) for i in range(9)]
    status = series.series_status(_obs(spark, rows)).collect()[0]
    assert status.status == "failed" and "at least 10" in status.reason
    assert series.build_series(_obs(spark, rows)).count() == 0


def _synthetic(spark, n=200, seed=42):
    rng = np.random.default_rng(seed)
    i = np.arange(n)
    # A falling level with small shocks and a pattern of twelve steps, the models' season.
    season = np.array([0.0, 1.0, 3.0, 5.0, 4.0, 2.0, 1.0, -1.0, -3.0, -5.0, -4.0, -3.0])
    value = 140 - 30 * i / n + season[i % 12] + rng.uniform(-1, 1, n)
    start = dt.datetime(2019, 5, 6)
    rows = [(int(k), 1, int(k), "S", (start + dt.timedelta(days=int(k))).strftime("%Y-%m-%d"), "A", float(v),
             float(rng.normal(5, 2)), None, int(rng.integers(1, 9)), None, None, None) for k, v in zip(i, value)]
    return _obs(spark, rows), value


def test_frequency_labels(spark):
    start = dt.datetime(2024, 1, 1)

    def make(code, stamps):
        return [(0, 1, i, code, s, None, 1.0, None, None, None, None, None, None) for i, s in enumerate(stamps)]

    rows = []
    rows += make("daily", [(start + dt.timedelta(days=i)).strftime("%Y-%m-%d") for i in range(5)])
    rows += make("weekly", [(start + dt.timedelta(days=7 * i)).strftime("%Y-%m-%d") for i in range(5)])
    rows += make("twoday", [(start + dt.timedelta(days=2 * i)).strftime("%Y-%m-%d") for i in range(5)])
    rows += make("hourly", [(start + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S") for i in range(5)])
    rows += make("quarter", [(start + dt.timedelta(minutes=15 * i)).strftime("%Y-%m-%d %H:%M:%S") for i in range(5)])
    rows += make("dup", ["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03"])
    rows += make("gap", ["2024-01-01", "2024-01-02", "2024-01-04"])
    rows += make("short", ["2024-01-01", "2024-01-02"])
    rows = [(i,) + r[1:] for i, r in enumerate(rows)]
    got = {r.series_code: r.frequency for r in series.ts_frequency(_obs(spark, rows)).collect()}
    assert got == {"daily": "D", "weekly": "W", "twoday": "2D", "hourly": "h", "quarter": "15min",
                   "dup": "Irregular", "gap": "Irregular", "short": "Irregular"}


def test_validation_findings_on_hand_built_rows(spark):
    from profcast.operators import validation

    nan = float("nan")
    # Made-up rows: list_price mirrors price (NaN and NULL count as the same gap), note is
    # always empty, category repeats series_code, and the last row repeats the first.
    rows = [
        (1, 1, 0, "A", "2024-01-01", "A", 1.0, 2.0, 2.0, 1, None, True, None),
        (2, 1, 1, "B", "2024-01-02", "B", 2.0, nan, None, 2, None, False, None),
        (3, 1, 2, "C", "01/03/2024", "C", None, 3.0, 3.0, 3, None, None, None),
        (4, 1, 3, "A", "2024-01-01", "A", 1.0, 2.0, 2.0, 1, None, True, None),
    ]
    run = validation.validation_run(_obs(spark, rows)).collect()[0]
    assert run.total_rows == 4 and run.duplicate_rows == 1
    assert run.empty_columns == ["discount", "note"]
    assert run.missing_columns == ["sales", "price", "list_price", "discount", "promo", "note"]
    assert run.date_columns == ["obs_date"]
    # Twin sets: (series_code, category), (price, list_price), (discount, note are different types).
    assert run.twin_groups == 2 and run.score == round((10 - 2 - 2) * 10.0, 1)
    issues = validation.validation_issues(_obs(spark, rows)).orderBy("seq").collect()
    messages = [r.message for r in issues]
    assert "Duplicate columns detected: series_code, category" in messages
    assert "Duplicate columns detected: price, list_price" in messages
    assert "Column 'price' has 1 missing values (25.0%)" in messages
    assert [r.type for r in issues][-4:] == ["recommendation"] * 4


def test_catalog_second_page(spark):
    from profcast.operators import reports

    # Made-up catalog: user 5 has 45 datasets uploaded one day apart, user 6 has 3.
    base = dt.datetime(2024, 1, 1)
    rows = [(i, 5, "f{}.csv".format(i), "p", 10, 1, base + dt.timedelta(days=i)) for i in range(45)]
    rows += [(100 + i, 6, "g{}.csv".format(i), "p", 10, 1, base) for i in range(3)]
    datasets = spark.createDataFrame(rows, "dataset_id long, user_id long, file_name string, file_path string, "
                                           "file_size long, workflow_step int, upload_date timestamp")
    page2 = reports.catalog_page(datasets, page=2, per_page=20).orderBy("user_id", "pos").collect()
    assert [(r.user_id, r.pos, r.dataset_id) for r in page2] == [(5, 21 + k, 24 - k) for k in range(20)]
    assert all(r.total == 45 for r in page2)
    page1 = {r.dataset_id for r in reports.catalog_page(datasets).where("user_id = 6").collect()}
    assert page1 == {100, 101, 102}


def test_payload_types_and_quarantine(spark):
    from profcast.operators import reports

    # Made-up report documents covering each field rule.
    docs = [
        (1, '{"total_rows": 10, "duplicate_rows": 2, "missing_values": [{"column": "a", "count": 3}, {"count": 4}], '
            '"empty_columns": ["x"], "model_name": "", "rmse": 1}'),
        (2, '{"total_rows": "10", "duplicate_rows": 2.0, "missing_values": [], "empty_columns": [1, 2], '
            '"model_name": 5, "rmse": "1.5", "forecast_horizon": 30}'),
        (3, '{}'),
        (4, '{"total_rows": 10'),
    ]
    df = spark.createDataFrame(
        [(i, 7, " Validation ", "Completed", None, dt.datetime(2024, 1, 1), p) for i, p in docs],
        "report_id long, dataset_id long, kind string, status string, mode string, created_at timestamp, payload string",
    )
    good, bad = reports.report_payload_parse(df)
    got = {r.report_id: r for r in good.collect()}
    assert set(got) == {1, 2, 3} and [r.report_id for r in bad.collect()] == [4]
    assert (got[1].total_rows, got[1].duplicate_rows, got[1].missing_total) == (10, 2, 7)
    assert (got[1].empty_columns, got[1].model_name, got[1].rmse) == (["x"], "", 1.0)
    assert (got[2].total_rows, got[2].duplicate_rows, got[2].missing_total) == (None, None, 0)
    assert (got[2].empty_columns, got[2].model_name, got[2].rmse, got[2].forecast_horizon) == (None, None, None, 30)
    assert (got[3].missing_total, got[3].empty_columns) == (None, [])
    assert (got[1].kind, got[1].status) == ("validation", "completed")


def test_fill_report_counts_unfillable_gaps(spark):
    from profcast.operators import prep

    # Made-up rows: sales missing first and last, price missing in the middle, discount
    # missing everywhere; the other data columns are complete.
    rows = [
        (1, 1, 0, "S", "2024-01-01", "A", None, 1.0, 1.0, 1, None, True, "n"),
        (2, 1, 1, "S", "2024-01-02", "A", 5.0, None, 1.0, 1, None, True, "n"),
        (3, 1, 2, "S", "2024-01-03", "A", float("nan"), 2.0, 1.0, 1, None, True, "n"),
    ]
    got = {r.method: (r.before, r.after, r.removed) for r in prep.fill_report(_obs(spark, rows)).collect()}
    assert got == {
        "drop": (6, 0, 6), "mean": (6, 3, 3), "median": (6, 3, 3), "mode": (6, 3, 3),
        "ffill": (6, 4, 2), "bfill": (6, 4, 2),
    }
