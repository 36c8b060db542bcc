"""Stored runs: together, once, and again after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profcast.plans import reports, stored
from profcast.sources.results import Change, ResultStore, without_deleted

TABLES = ["datasets", "observations", "run_reports"]


@pytest.fixture
def store(spark, tables_small, tmp_path):
    return ResultStore(spark, tables_small, str(tmp_path / "results"))


def test_purge_removes_what_it_counts_and_resumes(spark, tables_mid, tmp_path):
    store = ResultStore(spark, tables_mid, str(tmp_path))
    before = {name: store.table(name) for name in TABLES}
    counted = reports.deleted_dataset_purge(spark, tables_mid)
    total = counted.agg(F.sum(F.col("registered").cast("int")), F.sum("observation_rows"), F.sum("validation_reports")).first()
    assert counted.count() > 0 and total[0] > 0

    def stopped(current):
        changes = without_deleted(current)
        # Made up for this test: the second table can't be written.
        broken = changes["observations"].rows.withColumn("row_no", F.raise_error(F.lit("stopped")).cast("long"))
        return changes | {"observations": Change(broken, whole=True)}

    with pytest.raises(Exception, match="stopped"):
        store.run("purge", stopped)
    assert store.runs() == [] and store.table("datasets").count() == before["datasets"].count()
    assert store.run("purge", without_deleted) and not store.run("purge", without_deleted)
    gone = counted.select("dataset_id")
    for name, removed in zip(TABLES, total):
        after = store.table(name)
        assert before[name].count() - after.count() == removed
        kept = before[name].join(gone, "dataset_id", "left_anti").select(*after.columns)
        assert before[name].columns == after.columns
        assert kept.exceptAll(after).count() == 0
    again = reports.deleted_content(*[store.table(name) for name in ("activity_log", *TABLES)])
    assert again.where("registered or observation_rows > 0 or validation_reports > 0").count() == 0


@pytest.mark.parametrize("job, kind, step", [("validations", "validation", 2), ("analyses", "eda", 3), ("full_reports", "report", 6)])
def test_step_stores_reports_and_workflow_once(store, job, kind, step):
    reports_before, catalog = store.table("run_reports"), store.table("datasets")
    for name, first in (("one", True), ("one", False)):
        assert store.run(name, stored.JOBS[job]) is first
        added = store.table("run_reports").join(reports_before, "report_id", "left_anti")
        assert added.count() == added.select("dataset_id").distinct().count() == added.where(F.col("kind") == kind).count() > 0
        assert store.table("run_reports").count() == reports_before.count() + added.count()
        reached = store.table("datasets").join(added, "dataset_id", "left_semi")
        assert reached.where(F.col("workflow_step") < step).count() == 0
        assert store.table("datasets").count() == catalog.count()


def test_uploads_comparisons_history_and_quarantine(spark, store, tmp_path):
    count = lambda name: store.table(name).count()
    datasets, entries = count("datasets"), count("analysis_history")
    for name in ("uploads", "history", "comparisons", "unreadable_reports"):
        assert store.run(name, stored.JOBS[name])
    added, histories = count("datasets") - datasets, count("analysis_history") - entries
    assert added > 0 and histories > 0 and store.table("datasets").select("dataset_id").distinct().count() == datasets + added
    # What is registered or has a history row isn't added by a later run either.
    assert store.run("uploads-2", stored.uploads) and store.run("history-2", stored.history)
    assert (count("datasets"), count("analysis_history")) == (datasets + added, entries + histories)
    jobs = store.table("comparison_reports").count()
    assert jobs > 0 and len(list((tmp_path / "results" / "comparison_files").glob("*/job_id=*"))) == jobs
    assert count("report_quarantine") > 0


def test_lookup_tells_nothing_of_others(spark):
    datasets = spark.sql("select 1L dataset_id, 1L user_id, 'a' file_name, 'p' file_path, timestamp'2024-01-01' upload_date union all select 2L, 2L, 'b', 'q', timestamp'2024-01-01'")
    stored_reports = spark.createDataFrame([(1,), (1,), (2,), (3,)], "dataset_id long")
    got = {r.dataset_id: tuple(r)[1:] for r in reports.reports.lookup_owned(datasets, stored_reports, 1).collect()}
    assert got[1][:3] == (True, "a", "p") and got[1][4:] == (2, None)
    assert got[2] == got[3] == (False, None, None, None, None, "Dataset not found")
