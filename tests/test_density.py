"""Density curves of small and of large datasets, and how observations are stored for them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from profcast.operators import profile
from profcast.sources.tables import observations


def test_density_of_a_large_dataset_is_that_of_a_small_one(spark):
    """Made-up numbers with nulls, NaN, a constant column and one of two values."""
    rng = np.random.default_rng(5)
    rows = [
        (i % 3, float(x), None if i % 4 else float(i), 2.0, i % 7, float("nan") if i > 1 else 1.0 * i)
        for i, x in enumerate(rng.normal(50, 9, 300))
    ] + [(None, 1.0 * i, None, None, None, None) for i in range(5)]
    obs = spark.createDataFrame(
        rows, "dataset_id bigint, sales double, price double, list_price double, quantity int, discount double")
    key = ["dataset_id", "column_name", "point"]
    whole = profile.density(obs).toPandas().sort_values(key, ignore_index=True)
    split = profile.density(obs, limit=10).toPandas().sort_values(key, ignore_index=True)
    assert len(whole) == 3 * 3 * 200
    pd.testing.assert_frame_equal(whole, split, rtol=1e-9)


def test_stored_observations_lie_by_dataset(spark, tables_mid):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        stored = observations(spark, tables_mid, ["dataset_id", "sales"]).select("dataset_id", F.input_file_name().alias("file"))
        files, datasets, both = (stored.select(*c).distinct().count() for c in (["file"], ["dataset_id"], ["dataset_id", "file"]))
    finally:
        spark.conf.unset(coalesce)
    assert files > 1
    assert both < datasets + files
