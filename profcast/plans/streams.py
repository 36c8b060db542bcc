"""Streaming jobs run to completion over the stored tables.

Each call streams the table's files through the job in a fresh run folder under the
session's shared checkpoint folder and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profcast.session import use_utc
from profcast.streaming import jobs

# Files of a stored table in one micro-batch; each batch costs seconds whatever its size.
FILES_AT_ONCE = 16


def observation_stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries of the observation stream, counted per series and arrival day."""
    use_utc(spark)
    run = jobs.new_run_folder(spark, "observations")
    jobs.run_observation_ingest(jobs.table_stream(spark, tables_dir, "observations", FILES_AT_ONCE), run)
    return jobs.daily_arrivals(jobs.clean_observations(spark, run))


def activity_stream_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from first upload to last report view per user and dataset, from the
    activity stream."""
    use_utc(spark)
    run = jobs.new_run_folder(spark, "activity")
    jobs.run_activity_tracking(jobs.table_stream(spark, tables_dir, "activity_log", FILES_AT_ONCE), run)
    return jobs.workflow_durations(spark, run)


def profile_store_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile table kept current by merging each batch of new observations."""
    use_utc(spark)
    run = jobs.new_run_folder(spark, "profile")
    jobs.run_profile_refresh(jobs.table_stream(spark, tables_dir, "observations", FILES_AT_ONCE), run)
    return jobs.column_profile(spark, run)


def observation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries of the observation stream: every delivery after the first."""
    use_utc(spark)
    run = jobs.new_run_folder(spark, "observations")
    jobs.run_observation_ingest(jobs.table_stream(spark, tables_dir, "observations", FILES_AT_ONCE), run)
    return jobs.quarantined_deliveries(spark, run)
