"""The skew-safe ordering helpers agree with plain single-task windows, including when
one group dominates and spreads over many partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from profcast.operators import ordering


@pytest.fixture(scope="module")
def skewed(spark):
    """Synthetic frame made up for the test: group 1 holds 6,000 of 6,900 rows."""
    rng = np.random.default_rng(7)
    hot = pd.DataFrame({"g": 1, "o": rng.permutation(6000), "v": rng.normal(size=6000)})
    small = pd.DataFrame({"g": rng.integers(2, 40, 900), "o": rng.integers(0, 50, 900), "v": rng.normal(size=900)})
    df = pd.concat([hot, small], ignore_index=True)
    df["k"] = np.arange(len(df))
    # Gaps and repeated values, as in real columns.
    df.loc[df.index % 7 == 0, "v"] = np.nan
    df.loc[df.index % 11 == 0, "v"] = 0.5
    sdf = spark.createDataFrame(df).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    return sdf.repartition(16)


def test_hot_group_spans_partitions(skewed):
    parts = skewed.repartitionByRange(12, "g", "o", "k").where(F.col("g") == 1).select(F.spark_partition_id()).distinct()
    assert parts.count() > 1


# None: every group ordered in one task; 0: every group split; 100: only the hot group split.
LIMITS = [None, 0, 100]


@pytest.mark.parametrize("limit", LIMITS)
def test_positions_match_row_number(skewed, limit):
    got = ordering.positions(skewed, ["g"], ["o", "k"], limit=limit).select("k", "pos", "_n").toPandas()
    got = got.set_index("k").sort_index()
    w = Window.partitionBy("g").orderBy("o", "k")
    want = skewed.select("k", F.row_number().over(w).alias("pos"), F.count("*").over(Window.partitionBy("g")).alias("_n"))
    want = want.toPandas().set_index("k").sort_index()
    assert (got["pos"] == want["pos"]).all() and (got["_n"] == want["_n"]).all()


@pytest.mark.parametrize("limit", LIMITS)
@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_ordered_fill_matches_pandas(skewed, direction, limit):
    got = ordering.ordered_fill(skewed, ["g"], ["o", "k"], ["v"], direction, limit=limit).select("k", "v").toPandas()
    pdf = skewed.toPandas().sort_values(["g", "o", "k"])
    filler = pdf.groupby("g")["v"].ffill() if direction == "forward" else pdf.groupby("g")["v"].bfill()
    want = pd.DataFrame({"k": pdf["k"], "v": filler}).set_index("k").sort_index()
    got = got.set_index("k").sort_index()
    assert np.allclose(got["v"].astype(float), want["v"].astype(float), equal_nan=True)


@pytest.mark.parametrize("limit", LIMITS)
def test_quantiles_match_numpy(skewed, limit):
    counts = ordering.value_counts(skewed, ["g"], "v")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p9": 0.9}
    got = ordering.quantiles_from_counts(counts, ["g"], "v", probs, limit=limit).toPandas()
    pdf = skewed.toPandas().dropna(subset=["v"])
    for _, row in got.iterrows():
        vals = pdf.loc[pdf["g"] == row["g"], "v"].to_numpy()
        assert row["n"] == len(vals)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75), ("p9", 0.9)):
            assert abs(row[name] - np.quantile(vals, p)) < 1e-12


def test_modes_smallest_on_ties(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 2.0), (1, 3.0), (1, 2.0), (1, 5.0), (2, None), (2, 4.0)], "g int, v double")
    got = ordering.modes_from_counts(ordering.value_counts(df, ["g"], "v"), ["g"], "v").orderBy("g").collect()
    assert [(r.g, r.mode) for r in got] == [(1, 2.0), (2, 4.0)]


def test_intermediate_tables_are_removed(spark):
    from profcast import session

    before = len(session._WRITTEN)
    df = session.materialize(spark.range(10))
    assert df.count() == 10
    assert len(session._WRITTEN) == before + 1
    folder = session._WRITTEN[-1]
    assert session.drop_intermediates(spark) >= 1
    assert session._WRITTEN == []
    import os
    assert not os.path.exists(folder.replace("file:", ""))


@pytest.mark.parametrize("limit", [None, 0])
def test_backward_fill_reads_no_row_twice(skewed, limit):
    # A frame up to the last row of its group is read anew for every row.
    rows = skewed.groupBy("g", "o").agg(F.max("v").alias("v"))
    plan = ordering.ordered_fill(rows, ["g"], ["o"], ["v"], "backward", limit=limit)._jdf.queryExecution().optimizedPlan().toString()
    assert "currentrow$(), unboundedfollowing$()" not in plan and "unboundedpreceding$(), currentrow$()" in plan
