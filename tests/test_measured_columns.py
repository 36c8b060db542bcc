"""Analyses that share one set of column statistics."""

from __future__ import annotations

import pandas as pd

from profcast.operators import profile
from profcast.plans import eda


def test_shared_statistics_give_the_same_analyses(spark):
    """Made-up numbers with outliers, nulls, a constant column and a row without dataset."""
    rows = [(i % 2, float(i * i % 23), 900.0 if i == 7 else float(i % 5), 3.0, i % 4 or None, None) for i in range(60)]
    obs = spark.createDataFrame(
        [*rows, (None, 1.0, 2.0, 3.0, 4, 5.0)],
        "dataset_id bigint, sales double, price double, list_price double, quantity int, discount double")
    measured = profile.measured_columns(obs)
    for analysis in (profile.profile_stats, profile.outliers_iqr, profile.outliers_zscore, profile.histogram, profile.box_stats):
        own, shared = analysis(obs).toPandas(), analysis(obs, measured=measured).toPandas()
        key = [c for c in ("dataset_id", "column_name", "bin") if c in own]
        own, shared = (frame.sort_values(key, ignore_index=True) for frame in (own, shared))
        assert len(own) > 0
        pd.testing.assert_frame_equal(own, shared, rtol=1e-12)


def test_insights_count_and_measure_the_columns_once(spark, tmp_path):
    """Made-up observations with nulls, a repeated one and two without dataset."""
    rows = [(i, i % 2, i, float(i * i % 23), 900.0 if i % 13 == 7 else float(i % 5), 3.0, i % 4 or None, None) for i in range(60)]
    obs = spark.createDataFrame(
        [*rows, rows[7], (60, None, 1, 1.0, 2.0, 3.0, 4, 5.0), (61, None, 2, 2.0, 4.0, 6.0, 8, 9.0)],
        "obs_id bigint, dataset_id bigint, ingested_at int, sales double, price double, list_price double, quantity int, discount double")
    obs.write.parquet(str(tmp_path / "observations.parquet"))
    got = eda.feature_insights(spark, str(tmp_path))
    assert "percentile(" not in got._jdf.queryExecution().optimizedPlan().toString()
    once = obs.dropDuplicates(["obs_id"])
    expected = profile.feature_insights(
        profile.profile_stats(once), profile.corr_high_pairs(profile.corr_matrix(once)), profile.outliers_iqr(once), profile.datasets_of(once))
    found = {row.dataset_id: row for row in got.collect()}
    assert found == {row.dataset_id: row for row in expected.collect()}
    assert set(found) == {0, 1, None} and found[None].top_variance == [] and found[0].outlier_heavy == ["price"]
