"""The long table of all analyses against the analyses themselves."""

from __future__ import annotations

import datetime as dt

import pytest

from profcast.operators import long_table
from profcast.plans import eda, series
from profcast.session import materialize

#: Sections with the columns that tell their rows apart within a dataset.
KEYS = {
    eda.dataset_overview: [], eda.profile_stats: ["column_name"], eda.corr_high_pairs: ["x", "y"], eda.feature_insights: [],
    eda.categorical_freq: ["column_name", "rank"], eda.missing_heatmap: ["row_no", "column_name"], eda.pie_top8: ["rank"],
    series.ts_overview: ["series_code"], series.rolling_avg: ["series_code", "pos"],
}


def _cell(value):
    """A value as the pair of number and text that the table holds."""
    if isinstance(value, list):
        return None, ",".join(value)
    if isinstance(value, str):
        return None, value
    if isinstance(value, dt.datetime):
        return value.timestamp(), None
    return None if value is None else float(value), None


@pytest.fixture(scope="module")
def table(spark, tables_small):
    return materialize(eda.auto_eda_layout(spark, tables_small))


def test_sections_hold_whole_results(spark, tables_small, table):
    assert table.select("section").distinct().count() == 20
    assert table.count() == table.select("dataset_id", "section", "item", "metric").distinct().count()
    for job, key in KEYS.items():
        expected = {}
        for row in (r.asDict() for r in job(spark, tables_small).toLocalIterator()):
            item = "|".join(str(row[name]) for name in key)
            for name in row.keys() - {"dataset_id", *key}:
                expected[row["dataset_id"], item, name] = _cell(row[name])
        found = {(r.dataset_id, r.item, r.metric): r for r in table.where(table.section == job.__name__).collect()}
        assert found.keys() == expected.keys(), job.__name__
        for place, (value, text) in expected.items():
            row = found[place]
            assert row.text == text and (row.value is None) == (value is None), row
            assert value is None or row.value == pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True), row


def test_cells_of_every_type(spark):
    rows = spark.sql("select 1L dataset_id, 7 k, 'a' name, true flag, timestamp '1970-01-02' at, array('x', 'y') list, cast(null as double) gap")
    got = {r.metric: (r.item, r.value, r.text) for r in long_table.unpivoted(rows, "s", ["k", "name"]).collect()}
    assert got == {"flag": ("7|a", 1.0, None), "at": ("7|a", 86400.0, None), "list": ("7|a", None, "x,y"), "gap": ("7|a", None, None)}
