"""Structured Streaming jobs over arriving observations and activity rows.

All three jobs share one pattern:

* a **stateful streaming aggregation** keyed by the identity of what is tracked
  (``obs_id`` or ``(user_id, dataset_id)``) keeps the running state in Spark's state
  store.  Its aggregates (``min``, ``max``, ``min_by``, ``collect_set``) are
  commutative and idempotent, so the state after any split into micro-batches, any
  arrival order and any repeated delivery is the same;
* the query runs in **update** mode and a ``foreachBatch`` sink writes the keys changed
  by micro-batch N to the folder ``batch_id=N`` with overwrite.  The checkpoint replays
  an unfinished batch with the same input after a stop, and the replay replaces its own
  folder, so nothing is lost or counted twice;
* the result tables are views over those folders that keep the newest version of
  every key.

The sink folders live under the run folder passed by the caller, which must be shared
by all executors (for example under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from profcast.functions.columns import DATA_COLUMNS, NUMERIC_COLUMNS, finite
from profcast.functions.dates import parsed_obs_date
from profcast.session import ensure_checkpoint_dir

OBS_COLUMNS = ["dataset_id", "row_no", *DATA_COLUMNS]


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` in ``folder``.

    ``<name>.parquet`` and ``<name>-*.parquet`` (appended parts), each a file or a folder of
    files, are read in arrival order, ``files_per_trigger`` files per micro-batch.  The
    schema comes from the files present when the stream starts.
    """
    paths = os.path.join(folder, "{{{0}.parquet,{0}-*.parquet}}".format(name))
    schema = spark.read.parquet(paths).schema
    reader: DataStreamReader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(paths)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "{}-{}".format(job, uuid.uuid4().hex))


def _versioned_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(target, "batch_id={}".format(batch_id))
        )

    return write


def _run(updates: DataFrame, run_folder: str, name: str, available_now: bool = True) -> None:
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_versioned_writer(os.path.join(run_folder, name)))
        .option("checkpointLocation", os.path.join(run_folder, "checkpoint-" + name))
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    query.start().awaitTermination()


def _latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Newest version (greatest batch_id) of every key among the versioned folders."""
    df = spark.read.parquet(folder)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return g.select(*keys, "_v.*")


# --- observations: first deliveries, repeated deliveries, daily arrivals --------------

def observation_updates(stream: DataFrame) -> DataFrame:
    """Running state per ``obs_id``: its earliest delivery and all delivery times."""
    return stream.groupBy("obs_id").agg(
        F.min_by(F.struct(*OBS_COLUMNS, "ingested_at"), "ingested_at").alias("first"),
        F.collect_list("ingested_at").alias("deliveries"),
    )


def run_observation_ingest(stream: DataFrame, run_folder: str, available_now: bool = True) -> None:
    """Runs the observation ingest stream until its input is consumed."""
    _run(observation_updates(stream), run_folder, "observations", available_now)


def clean_observations(spark: SparkSession, run_folder: str) -> DataFrame:
    """First delivery of every observation seen so far."""
    v = _latest(spark, os.path.join(run_folder, "observations"), ["obs_id"])
    return v.select("obs_id", "first.*")


def quarantined_deliveries(spark: SparkSession, run_folder: str) -> DataFrame:
    """Repeated deliveries: all of an observation but its first, exact copies included."""
    v = _latest(spark, os.path.join(run_folder, "observations"), ["obs_id"])
    return v.select("obs_id", F.posexplode(F.array_sort("deliveries")).alias("_at", "ingested_at")).where("_at > 0").select(
        "obs_id", "ingested_at", F.lit("repeated delivery").alias("reason")
    )


def daily_arrivals(clean: DataFrame, late_days: int = 7) -> DataFrame:
    """Per series and UTC arrival day: observations, sales total and late rows."""
    late = F.col("ingested_at") > F.expr("timestampadd(DAY, {}, _t)".format(late_days))
    return clean.withColumn("_t", parsed_obs_date()).groupBy(
        "dataset_id", "series_code", F.to_date("ingested_at").alias("arrival_day")
    ).agg(
        F.count("*").alias("rows"),
        F.sum(finite("sales")).alias("sales_total"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


# --- activity: workflow duration per user and dataset --------------------------------

def activity_updates(stream: DataFrame) -> DataFrame:
    """Running first upload and last report view per (user_id, dataset_id)."""
    s = stream.where(F.col("dataset_id").isNotNull())
    return s.groupBy("user_id", "dataset_id").agg(
        F.min(F.when(F.col("action") == "uploaded_dataset", F.col("logged_at"))).alias("first_upload"),
        F.max(F.when(F.col("action") == "viewed_report", F.col("logged_at"))).alias("last_view"),
    )


def run_activity_tracking(stream: DataFrame, run_folder: str, available_now: bool = True) -> None:
    """Runs the activity stream until its input is consumed."""
    _run(activity_updates(stream), run_folder, "workflows", available_now)


def workflow_durations(spark: SparkSession, run_folder: str) -> DataFrame:
    """Current first upload, last view and minutes between them per (user, dataset)."""
    v = _latest(spark, os.path.join(run_folder, "workflows"), ["user_id", "dataset_id"])
    minutes = F.round((F.unix_micros("last_view") - F.unix_micros("first_upload")) / 60_000_000.0, 1)
    return v.select("user_id", "dataset_id", "first_upload", "last_view", minutes.alias("minutes"))


# --- column profile store --------------------------------------------------------------

def profile_partials(rows: DataFrame) -> DataFrame:
    """Mergeable profile parts per (dataset_id, column_name) of a set of observations."""
    per_dataset = rows.groupBy("dataset_id").agg(
        F.count("*").alias("rows"),
        F.max("ingested_at").alias("last_ingested_at"),
        *[F.count(finite(F.col(c).cast("double"))).alias("n_" + c) for c in NUMERIC_COLUMNS],
        *[F.sum(finite(F.col(c).cast("double"))).alias("s_" + c) for c in NUMERIC_COLUMNS],
        *[F.min(finite(F.col(c).cast("double"))).alias("lo_" + c) for c in NUMERIC_COLUMNS],
        *[F.max(finite(F.col(c).cast("double"))).alias("hi_" + c) for c in NUMERIC_COLUMNS],
    )
    arr = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_" + c).alias("present"), F.col("s_" + c).alias("total"),
                 F.col("lo_" + c).alias("min_value"), F.col("hi_" + c).alias("max_value"))
        for c in NUMERIC_COLUMNS
    ])
    return per_dataset.select("dataset_id", "rows", "last_ingested_at", F.inline(arr))


def merge_partials(parts: DataFrame) -> DataFrame:
    """Combines profile parts into the profile table."""
    g = parts.groupBy("dataset_id", "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("present").alias("present"), F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return g.select(
        "dataset_id", "column_name", F.col("present").cast("long").alias("present"),
        (F.col("rows") - F.col("present")).cast("long").alias("missing"), "min_value", "max_value",
        F.when(F.col("present") > 0, F.col("total") / F.col("present")).alias("mean_value"), "last_ingested_at",
    )


def _profile_writer(run_folder: str):
    parts_dir = os.path.join(run_folder, "profile_parts")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("obs_id", "first.*")
        parts = profile_partials(new).withColumn("batch_id", F.lit(batch_id).cast("long"))
        parts.write.mode("overwrite").parquet(os.path.join(parts_dir, "batch_id={}".format(batch_id)))

    return write


def run_profile_refresh(stream: DataFrame, run_folder: str, available_now: bool = True) -> None:
    """Runs the profile refresh stream until its input is consumed.

    The state per ``obs_id`` records the micro-batch time of its first and last
    sighting (``current_timestamp()`` is the batch time in a streaming query and is
    replayed unchanged after a stop).  Every key updated by a batch carries that
    batch's time as its last sighting, so a first sighting equal to it marks an
    observation seen for the first time.  Each batch stores the mergeable profile parts
    of its new observations only, so a batch costs work in proportion to its own size.
    Batches arrive in ``ingested_at`` order, so a new observation's first delivery is
    its earliest.
    """
    seen = stream.withColumn("_seen", F.current_timestamp())
    updates = seen.groupBy("obs_id").agg(
        F.min_by(F.struct("dataset_id", *NUMERIC_COLUMNS, "ingested_at"), "ingested_at").alias("first"),
        F.min("_seen").alias("first_seen"),
        F.max("_seen").alias("last_seen"),
    )
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_profile_writer(run_folder))
        .option("checkpointLocation", os.path.join(run_folder, "checkpoint-profile"))
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    query.start().awaitTermination()


def column_profile(spark: SparkSession, run_folder: str) -> DataFrame:
    """The profile table: the parts of every batch so far, merged per (dataset, column)."""
    return merge_partials(spark.read.parquet(os.path.join(run_folder, "profile_parts")))

