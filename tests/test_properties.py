"""Properties of the jobs whose output layout is free: cleaning chains and analyses."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from profcast.functions.columns import DATA_COLUMNS, NUMERIC_COLUMNS
from profcast.operators import insights, prep
from profcast.sources.tables import observations

ALL = ["dataset_id", "row_no", *DATA_COLUMNS]


@pytest.fixture(scope="module")
def obs(spark, tables_odd):
    return observations(spark, tables_odd, ALL)


@pytest.mark.parametrize("fill", ["mean", "median", "mode", "ffill", "bfill", "drop"])
def test_fills_leave_only_unfillable_gaps(obs, fill):
    out = prep.preprocess(obs, fill=fill, outliers="none", encoding="none", scaling="none", date_features=False)
    numeric_any = obs.groupBy("dataset_id").agg(*[F.count(F.col(c)).alias(c) for c in NUMERIC_COLUMNS])
    j = out.join(numeric_any.select("dataset_id", *[F.col(c).alias("has_" + c) for c in NUMERIC_COLUMNS]), "dataset_id")
    for c in NUMERIC_COLUMNS:
        if fill in ("ffill", "bfill"):
            continue
        assert j.where(F.col(c).isNull() & (F.col("has_" + c) > 0)).count() == 0, c
    if fill == "drop":
        assert out.where(F.greatest(*[F.col(c).isNull() for c in DATA_COLUMNS])).count() == 0


def test_iqr_clip_stays_within_fences(obs):
    out = prep.preprocess(obs, fill="none", outliers="iqr", encoding="none", scaling="none", date_features=False)
    before = prep.working_frame(obs)
    for c in NUMERIC_COLUMNS:
        pdf = before.select("dataset_id", c).toPandas().dropna()
        after = out.select("dataset_id", c).toPandas().dropna()
        for ds, g in pdf.groupby("dataset_id"):
            x = g[c].to_numpy()
            if len(x) < 4:
                continue
            q1, q3 = np.quantile(x, [0.25, 0.75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            y = after.loc[after["dataset_id"] == ds, c].to_numpy()
            assert y.min() >= lo - 1e-9 and y.max() <= hi + 1e-9


def test_standard_scaling_moments(obs):
    out = prep.preprocess(obs, fill="median", outliers="none", encoding="label", scaling="standard", date_features=True)
    stats = out.groupBy("dataset_id").agg(*[F.avg(c).alias("m_" + c) for c in NUMERIC_COLUMNS],
                                           *[F.stddev_samp(c).alias("s_" + c) for c in NUMERIC_COLUMNS],
                                           *[F.countDistinct(c).alias("d_" + c) for c in NUMERIC_COLUMNS]).collect()
    for r in stats:
        for c in NUMERIC_COLUMNS:
            if r["d_" + c] and r["d_" + c] > 1:
                assert abs(r["m_" + c]) < 1e-9 and math.isclose(r["s_" + c], 1.0, rel_tol=1e-9)
    assert {"category_code", "obs_year", "obs_weekday"} <= set(out.columns) and "category" not in out.columns


def test_onehot_map_keeps_case_distinct_values(spark):
    # Made-up rows: category values that differ only in case and spaces.
    rows = [(i, 1, i, "S", None, v, 1.0, 1.0, 1.0, 1, 0.1, True, None) for i, v in enumerate(["a", "A", "a ", None, "b"])]
    df = spark.createDataFrame(rows, "obs_id long, dataset_id long, row_no long, series_code string, obs_date string, "
                                     "category string, sales double, price double, list_price double, quantity long, "
                                     "discount double, promo boolean, note string")
    out = prep.preprocess(df, fill="none", outliers="none", encoding="onehot", scaling="none", date_features=False)
    got = {r.obs_id: r.category_onehot for r in out.collect()}
    assert set(got[0]) == {"category_a", "category_a ", "category_b"}
    assert got[0]["category_a"] and not got[1]["category_a"] and not any(got[3].values())


def test_onehot_of_many_categories(spark):
    # Made-up rows: more category values than fit a list of literal columns.
    df = spark.range(10_050).selectExpr(
        "id AS obs_id", "1L AS dataset_id", "id AS row_no", "'S' AS series_code", "string(null) AS obs_date",
        "format_string('c%05d', id) AS category", "1D AS sales", "1D AS price", "1D AS list_price", "1L AS quantity",
        "0.1D AS discount", "true AS promo", "string(null) AS note")
    out = prep.preprocess(df, fill="none", outliers="none", encoding="onehot", scaling="none", date_features=False)
    row = out.where("obs_id = 10049").first()
    assert len(row.category_onehot) == 10_049 and [k for k, v in row.category_onehot.items() if v] == ["category_c10049"]


def test_auto_eda_sections(obs):
    from profcast.session import materialize

    sections = {r.section for r in insights.auto_eda(materialize(obs)).select("section").distinct().collect()}
    assert {"statistics", "missing", "correlation", "outliers_iqr", "frequencies", "time_series", "quality",
            "insights", "chart_histogram", "chart_bar"} <= sections
