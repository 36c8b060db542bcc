"""Streaming jobs give the batch answer whatever the micro-batch split, the arrival
order and a restart in the middle of the stream."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows, duck
from profcast.plans import streams
from profcast.plans.sql import reference_sql
from profcast.streaming import jobs


def _write_parts(table: pa.Table, folder: str, name: str, parts: int, start: int = 0) -> None:
    """Writes ``table`` as ``parts`` files that keep its exact Parquet schema."""
    if table.num_rows == 0:
        return
    size = -(-table.num_rows // parts)
    for i, offset in enumerate(range(0, table.num_rows, size)):
        pq.write_table(table.slice(offset, size), os.path.join(folder, "{}-{:04d}.parquet".format(name, start + i)))


@pytest.fixture()
def stream_dir():
    folder = tempfile.mkdtemp(prefix="profcast-stream-")
    yield folder
    shutil.rmtree(folder)


def _shuffled(path: str, seed: int) -> pa.Table:
    """The stored table with its rows in a random arrival order."""
    table = pq.read_table(path)
    return table.take(np.random.default_rng(seed).permutation(table.num_rows))


@pytest.mark.parametrize("parts,seed", [(1, 0), (7, 1), (13, 2)])
def test_observation_stream_matches_batch(spark, tables_small, stream_dir, parts, seed):
    obs = _shuffled(os.path.join(tables_small, "observations.parquet"), seed)
    half = obs.num_rows // 2
    _write_parts(obs.slice(0, half), stream_dir, "observations", max(1, parts // 2))
    run = jobs.new_run_folder(spark, "test-observations")
    jobs.run_observation_ingest(jobs.table_stream(spark, stream_dir, "observations"), run)
    # A restart: more files arrive and the same checkpoint resumes.
    _write_parts(obs.slice(half), stream_dir, "observations", max(1, parts - parts // 2), start=1000)
    jobs.run_observation_ingest(jobs.table_stream(spark, stream_dir, "observations"), run)
    got = jobs.daily_arrivals(jobs.clean_observations(spark, run)).toPandas()
    want = duck(tables_small, reference_sql("observation_stream_dedupe"))
    assert_same_rows(got, want[list(got.columns)], ["dataset_id", "series_code", "arrival_day"], tol=1e-9)
    quarantine = jobs.quarantined_deliveries(spark, run).toPandas()
    raw = pd.read_parquet(os.path.join(tables_small, "observations.parquet"))
    assert len(quarantine) == len(raw) - raw["obs_id"].nunique()


@pytest.mark.parametrize("parts", [1, 9])
def test_activity_stream_matches_batch(spark, tables_small, stream_dir, parts):
    log = _shuffled(os.path.join(tables_small, "activity_log.parquet"), parts)
    _write_parts(log, stream_dir, "activity_log", parts)
    run = jobs.new_run_folder(spark, "test-activity")
    jobs.run_activity_tracking(jobs.table_stream(spark, stream_dir, "activity_log"), run)
    got = jobs.workflow_durations(spark, run).toPandas()
    want = duck(tables_small, reference_sql("activity_stream_workflow"))
    assert_same_rows(got, want[list(got.columns)], ["user_id", "dataset_id"], tol=1e-9)


def _by_arrival(path: str) -> pa.Table:
    """The stored table in ``ingested_at`` order, as profile batches arrive."""
    table = pq.read_table(path)
    return table.take(pa.compute.sort_indices(table, sort_keys=[("ingested_at", "ascending"), ("obs_id", "ascending")]))


@pytest.mark.parametrize("parts", [1, 5, 11])
def test_profile_stream_matches_batch(spark, tables_small, stream_dir, parts):
    obs = _by_arrival(os.path.join(tables_small, "observations.parquet"))
    first = max(1, parts // 2)
    size = -(-obs.num_rows // parts)
    _write_parts(obs.slice(0, first * size), stream_dir, "observations", first)
    run = jobs.new_run_folder(spark, "test-profile")
    jobs.run_profile_refresh(jobs.table_stream(spark, stream_dir, "observations"), run)
    # A restart: the remaining batches arrive later and the same checkpoint resumes.
    _write_parts(obs.slice(first * size), stream_dir, "observations", max(1, parts - first), start=1000)
    jobs.run_profile_refresh(jobs.table_stream(spark, stream_dir, "observations"), run)
    got = jobs.column_profile(spark, run).toPandas()
    want = duck(tables_small, reference_sql("profile_store_refresh"))
    assert_same_rows(got, want[list(got.columns)], ["dataset_id", "column_name"], tol=1e-9)


def _write_folder(table: pa.Table, folder: str, name: str, parts: int) -> None:
    """Writes ``table`` as a folder of part files, as Spark stores tables."""
    target = os.path.join(folder, name + ".parquet")
    os.mkdir(target)
    _write_parts(table, target, "part", parts)


def test_activity_of_a_table_in_part_files(spark, tables_small, stream_dir):
    _write_folder(_shuffled(os.path.join(tables_small, "activity_log.parquet"), 3), stream_dir, "activity_log", 3)
    got = streams.activity_stream_workflow(spark, stream_dir).toPandas()
    want = duck(tables_small, reference_sql("activity_stream_workflow"))
    assert_same_rows(got, want[list(got.columns)], ["user_id", "dataset_id"], tol=1e-9)


def test_quarantine_of_a_table_in_part_files(spark, tables_small, stream_dir):
    table = _shuffled(os.path.join(tables_small, "observations.parquet"), 4)
    _write_folder(table, stream_dir, "observations", 3)
    got = streams.observation_quarantine(spark, stream_dir).toPandas()
    seen = table.select(["obs_id", "ingested_at"]).to_pandas().sort_values(["obs_id", "ingested_at"])
    want = seen[seen.duplicated("obs_id")]
    assert sorted(got["obs_id"]) == sorted(want["obs_id"]) and len(want)


@pytest.mark.parametrize("job,keys", [
    ("observation_stream_dedupe", ["dataset_id", "series_code", "arrival_day"]), ("profile_store_refresh", ["dataset_id", "column_name"])])
def test_observations_of_a_table_in_part_files(spark, tables_small, stream_dir, job, keys):
    _write_folder(_by_arrival(os.path.join(tables_small, "observations.parquet")), stream_dir, "observations", 3)
    got = getattr(streams, job)(spark, stream_dir).toPandas()
    want = duck(tables_small, reference_sql(job))
    assert_same_rows(got, want[list(got.columns)], keys, tol=1e-9)
