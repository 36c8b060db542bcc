"""Parameters of the automatic preprocessing, compared with direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from profcast.operators import ordering, prep


@pytest.fixture(scope="module")
def made(spark):
    """Made-up datasets: one with gaps, outliers, values far from 0, constant columns and an empty one,
    one of a single row, and a row without dataset."""
    draw = np.random.default_rng(3)
    sales = [None if i % 7 == 0 else 9000.0 if i == 5 else float(v) for i, v in enumerate(draw.normal(size=90))]
    price = [1e9 + i % 4 * 1e-3 for i in range(90)]
    quantity = [None if i % 2 else i % 11 for i in range(90)]
    rows = [(i, 1, i, "ab"[i % 2], sales[i], price[i], 0.1, quantity[i], None) for i in range(90)]
    rows += [(90, 2, 0, None, 4.0, None, float("nan"), 3, 1.0), (91, None, 0, "a", 1.0, 2.0, 3.0, 4, 5.0)]
    numbers = {"sales": sales, "price": price, "list_price": [0.1] * 90, "quantity": quantity}
    return numbers, spark.createDataFrame(
        rows, "obs_id long, dataset_id long, row_no long, category string, sales double, price double, list_price double, quantity long, discount double")


def test_parameters_equal_step_by_step_results(made):
    numbers, obs = made
    found = {(r.dataset_id, r.column_name): r for r in prep.auto_parameters(obs).collect()}
    assert set(found) == {*[(1, c) for c in numbers], (2, "sales"), (2, "quantity"), (2, "discount")}
    for name, values in numbers.items():
        x, got = np.array(values, float), found[1, name]
        median = np.nanmedian(x)
        x = np.where(np.isnan(x), median, x)
        q1, q3 = np.quantile(x, [0.25, 0.75])
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        x = np.clip(x, lower, upper)
        assert (got.median, got.filled_n) == (pytest.approx(median), 90)
        assert (got.lower, got.upper, got.mean) == (pytest.approx(lower), pytest.approx(upper), pytest.approx(x.mean()))
        if x.min() == x.max():
            assert got.std is None and not got.scaled
        else:
            assert got.std == pytest.approx(x.std(ddof=1), rel=1e-6) and got.scaled
    alone = found[2, "sales"]
    assert (alone.median, alone.mean, alone.lower, alone.std, alone.scaled) == (4.0, 4.0, None, None, False)


def test_large_columns_have_the_same_parameters(made, monkeypatch):
    """With a small limit the quantiles come from rank ranges."""
    _, obs = made
    whole = {(r.dataset_id, r.column_name): r for r in prep.auto_parameters(obs).collect()}
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", 20)
    split = prep.auto_parameters(obs).collect()
    assert len(split) == len(whole)
    for row in split:
        for got, expected in zip(row[2:], whole[row.dataset_id, row.column_name][2:]):
            assert got == (expected if expected is None else pytest.approx(expected, rel=1e-9))


def test_values_are_read_once_for_fences_and_once_for_deviations(made):
    """The third table holds the medians."""
    _, obs = made
    plan = prep.auto_parameters(obs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3


def test_small_groups_are_not_counted(made, monkeypatch):
    _, obs = made
    counts = ordering.value_counts(obs, ["dataset_id"], "sales")
    expected = ordering.quantiles_from_counts(counts, ["dataset_id"], "sales", {"q": 0.4}).collect()
    monkeypatch.setattr(ordering, "_large_groups", None)
    got = ordering.quantiles_from_counts(counts, ["dataset_id"], "sales", {"q": 0.4}, most=92)
    assert sorted(got.collect(), key=str) == sorted(expected, key=str)
    with pytest.raises(TypeError):
        ordering.quantiles_from_counts(counts, ["dataset_id"], "sales", {"q": 0.4}, limit=50, most=92)
