"""Observations that were delivered several times, laid out by dataset."""

import datetime as dt

import numpy as np
import pandas as pd

from profcast.functions.columns import DATA_COLUMNS
from profcast.operators import ordering, profile
from profcast.sources.tables import observations_by_dataset, unique_observations


def test_whole_rows_are_shuffled_once(spark):
    first = dt.datetime(2024, 1, 1)
    rows = [(i, i % 5, i, float(i), first) for i in range(300)]
    rows += rows[:40] + [(i, i % 5, i, -1.0, first + dt.timedelta(days=1)) for i in range(20, 80)]
    for moved in (False, True):
        # Some observations may come again for another dataset.
        more = [(i, 7, i, -2.0, first + dt.timedelta(days=i % 3 - 1)) for i in range(100, 160) if i % 3 != 1] if moved else []
        obs = spark.createDataFrame(rows + more, "obs_id long, dataset_id long, row_no long, sales double, ingested_at timestamp")
        found, known = (of(obs, ["dataset_id", "row_no", "sales"]) for of in (observations_by_dataset, unique_observations))
        tables = [one.select("obs_id", "dataset_id", "row_no", "sales", "ingested_at").orderBy("obs_id").toPandas() for one in (found, known)]
        pd.testing.assert_frame_equal(*tables)
        assert len(tables[0]) == 300
        if not moved:
            assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_missing_matrix_orders_small_rows(spark, monkeypatch):
    positions, ordered = ordering.positions, []
    monkeypatch.setattr(ordering, "positions", lambda rows, *more, **named: ordered.append(rows.columns) or positions(rows, *more, **named))
    missing = np.random.default_rng(2).random((30, len(DATA_COLUMNS))) < 0.3
    numbers = {"sales", "price", "list_price", "quantity", "discount"}
    rows = [(k, 1, k, *[None if gone else 1.5 if c in numbers else "a" for c, gone in zip(DATA_COLUMNS, row)]) for k, row in enumerate(missing)]
    schema = ", ".join(["obs_id long, dataset_id long, row_no long", *[f"{c} {'double' if c in numbers else 'string'}" for c in DATA_COLUMNS]])
    found = {(r.row_no, r.column_name): r.is_missing for r in profile.missing_heatmap(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(k, c): bool(missing[k, i]) for k in range(30) for i, c in enumerate(DATA_COLUMNS)}
    assert len(ordered[0]) == 4
