"""Reading the stored tables of the service.

Every job receives the folder that holds the tables and reads ``<folder>/<name>.parquet``.
Parquet scans get column pruning and filter pushdown from Catalyst, so jobs select only
the columns they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profcast.functions.columns import DATA_COLUMNS
from profcast.session import materialize


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, name + ".parquet"))


def _wanted(columns: list[str] | None) -> list[str]:
    """The columns to carry beside ``obs_id`` and ``ingested_at``."""
    return [c for c in columns or ["dataset_id", "row_no", *DATA_COLUMNS] if c not in ("obs_id", "ingested_at")]


def unique_observations(obs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``obs_id``: the earliest delivery of each observation.

    The same observation may be stored several times (exact copies, or the row re-sent
    later with a new ``ingested_at``).  The first delivery is kept.  The aggregate
    combines map-side, so the shuffle carries at most one row per id and map task.
    ``columns`` limits the carried columns (default: dataset_id, row_no, the ten data
    columns and ingested_at), which Catalyst prunes down to the Parquet scan.
    """
    wanted = _wanted(columns)
    # One min_by per column: rows sharing (obs_id, ingested_at) are copies, so every
    # column comes from the same delivery, and a projection of fixed-width columns keeps
    # a hash aggregate (a struct buffer would force a sort-based one).
    firsts = [F.min_by(c, "ingested_at").alias(c) for c in wanted]
    return obs.groupBy("obs_id").agg(*firsts, F.min("ingested_at").alias("ingested_at"))


def observations_by_dataset(obs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The rows of :func:`unique_observations`, with those of a dataset together.

    Deliveries of an observation meet where the rows of their dataset do, so whole rows are
    shuffled once only.  Should a later delivery name another dataset, it is left out before.
    """
    dataset = F.coalesce("dataset_id", F.lit(-(2**63)))
    moved = obs.groupBy("obs_id").agg(F.min(dataset).alias("_low"), F.max(dataset).alias("_high")).where("_low != _high")
    if moved.limit(1).count() > 0:
        owner = F.min_by(dataset, "ingested_at").alias("_owner")
        owners = obs.groupBy(F.col("obs_id").alias("_id")).agg(owner, F.min(dataset).alias("_low"), F.max(dataset).alias("_high"))
        obs = obs.join(owners.where("_low != _high"), F.col("obs_id").eqNullSafe(F.col("_id")), "left").where(
            F.col("_owner").isNull() | (dataset == F.col("_owner")))
    rows = obs.select("obs_id", *dict.fromkeys(["dataset_id", *_wanted(columns)]), "ingested_at").repartitionByRange("dataset_id", "obs_id")
    delivery = F.row_number().over(Window.partitionBy("dataset_id", "obs_id").orderBy(F.col("ingested_at").asc_nulls_last()))
    return rows.withColumn("_delivery", delivery).where("_delivery = 1").select("obs_id", *_wanted(columns), "ingested_at")


def observations(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None, shared: bool = True
) -> DataFrame:
    """Deduplicated observations of ``tables_dir``.

    With ``shared`` the deduplicated projection is written once to the shared
    checkpoint folder, so a job whose plan reads it in several branches scans that table
    instead of repeating the deduplicating shuffle in every branch.  Jobs that read it
    once pass ``shared=False``.

    The written rows lie by dataset, a large one over several files, so that a task
    reading them sums up whole datasets before it passes anything on.
    """
    table = read_table(spark, tables_dir, "observations")
    return materialize(observations_by_dataset(table, columns)) if shared else unique_observations(table, columns)


def dataset_observations(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None, dataset_id: int | None = None
) -> DataFrame:
    """Deduplicated observations of one dataset, by default the one with the most.

    The choice reads two columns; the filter reaches the Parquet scan, so only the chosen
    dataset is deduplicated and written."""
    table = read_table(spark, tables_dir, "observations")
    if dataset_id is None:
        sizes = table.groupBy("dataset_id").agg(F.count_distinct("obs_id").alias("n"))
        largest = sizes.orderBy(F.col("n").desc(), "dataset_id").first()
        dataset_id = largest["dataset_id"] if largest else None
    return materialize(unique_observations(table.where(F.col("dataset_id") == F.lit(dataset_id)), columns))
