"""Report, catalog, dashboard and history jobs over the stored record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profcast.operators import reports
from profcast.session import use_utc
from profcast.sources.results import deleted_content
from profcast.sources.store import current_catalog
from profcast.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def latest_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest report of each kind per dataset, with the number of reports."""
    return reports.latest_per_dataset(_t(spark, tables_dir, "run_reports"))


def full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One assembled report row per dataset."""
    return reports.full_report(_t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "run_reports"))


def catalog_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest validation status of every dataset."""
    return reports.catalog_status(_t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "run_reports"))


def step_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed workflow steps of every dataset."""
    return reports.step_exists(_t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "run_reports"))


def steps_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six workflow steps with details per dataset."""
    return reports.steps_summary(_t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "run_reports"))


def report_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-language insight lines per dataset report."""
    return reports.report_insights(_t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "run_reports"))


def report_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed report rows (documents that are not valid JSON are left out)."""
    good, _ = reports.report_payload_parse(_t(spark, tables_dir, "run_reports"))
    return good


def report_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose payload is not valid JSON, with the reason."""
    _, bad = reports.report_payload_parse(_t(spark, tables_dir, "run_reports"))
    return bad


def history_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five newest history entries per user."""
    return reports.history_recent(_t(spark, tables_dir, "analysis_history"))


def dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figures per user."""
    return reports.dashboard_counts(
        _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "run_reports"), _t(spark, tables_dir, "analysis_history"),
    )


def best_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each model was best per user."""
    return reports.best_model_leaderboard(_t(spark, tables_dir, "analysis_history"))


def recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten latest activity entries per user."""
    return reports.recent_activity(_t(spark, tables_dir, "activity_log"))


def catalog_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First catalog page (20 datasets, newest first) per user."""
    return reports.catalog_page(_t(spark, tables_dir, "datasets"), page=1, per_page=20)


def history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished workflows that still need a history row."""
    return reports.history_append(
        _t(spark, tables_dir, "analysis_history"), _t(spark, tables_dir, "activity_log"), _t(spark, tables_dir, "datasets")
    )


def workflow_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from first upload to last report view per user and dataset (batch form)."""
    return reports.workflow_minutes(_t(spark, tables_dir, "activity_log"))


def latest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, whether the next step reads its processed output or the raw upload,
    and where (processed outputs under ``<tables_dir>/processed``)."""
    import os

    return reports.latest_source(
        _t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "run_reports"), os.path.join(tables_dir, "processed")
    )


def deleted_dataset_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is stored of every dataset that its user has deleted.  The stored job
    ``deleted_datasets`` removes it."""
    return deleted_content(*[_t(spark, tables_dir, name) for name in ("activity_log", "datasets", "observations", "run_reports")])


def lookup_owned(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """Every dataset with stored reports, as far as ``user_id`` may know of it."""
    return reports.lookup_owned(_t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "run_reports"), user_id)


def align_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset catalog with the columns of the current schema."""
    return current_catalog(_t(spark, tables_dir, "datasets"))
