"""Results that are stored in whole runs.

A job changes several tables together: its result, the report row that points to it, and the
workflow step of the dataset.  Each run writes new folders and then one small record that
names them.  Readers take only what a record names, so a run counts in full or not at all.
A run that was stopped is repeated under the same name: it writes new folders and leaves the
unfinished ones, which nothing reads.  A run that has its record does nothing when repeated.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profcast.sources.tables import read_table


class Change(NamedTuple):
    """What a run does to a table: rows to add or, if ``whole``, its new content.  With ``by``
    the rows are written as one CSV folder for each value of that column."""

    rows: DataFrame
    whole: bool = False
    by: str | None = None


class ResultStore:
    """The stored tables of ``tables_dir`` with the changes of all finished runs in ``folder``,
    which every executor must be able to reach."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        self.spark, self.tables_dir, self.folder = spark, tables_dir, folder.rstrip("/")

    def _path(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def runs(self) -> list[dict]:
        """Records of the finished runs, in order."""
        path, files = self._path("runs")
        if not files.exists(path):
            return []
        records = self.spark.read.option("pathGlobFilter", "*.json").text(f"{self.folder}/runs", wholetext=True).collect()
        return sorted((json.loads(row.value) for row in records), key=lambda record: record["number"])

    def table(self, name: str) -> DataFrame:
        """The present content of a table: that of its last whole version, or of ``tables_dir``,
        and the rows added since."""
        found: list[str] = []
        base = True
        for record in self.runs():
            for change in record["changes"]:
                if change["table"] == name and not change["files"]:
                    found, base = ([], False) if change["whole"] else (found, base)
                    found.append(f"{self.folder}/{change['folder']}")
        parts = [self.spark.read.parquet(folder) for folder in found]
        if base and self._stored(name):
            parts.insert(0, read_table(self.spark, self.tables_dir, name))
        if not parts:
            raise ValueError(f"no table {name} is stored")
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part, allowMissingColumns=True)
        return rows

    def _stored(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.tables_dir, name + ".parquet"))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def run(self, name: str, job: Callable[[ResultStore], dict[str, Change]]) -> bool:
        """Carries out ``job`` as the run ``name``; false if that run was finished before.

        Runs that change the same tables must follow each other."""
        done = self.runs()
        if any(record["run"] == name for record in done):
            return False
        changes = []
        for table, change in job(self).items():
            folder = f"{table}/{uuid.uuid4().hex}"
            if change.by:
                rows = change.rows.repartition(change.by).write.partitionBy(change.by).option("header", True)
                rows.mode("errorifexists").csv(f"{self.folder}/{folder}")
            else:
                change.rows.write.mode("errorifexists").parquet(f"{self.folder}/{folder}")
            changes.append({"table": table, "folder": folder, "whole": change.whole, "files": change.by is not None})
        self._record({"run": name, "number": len(done) + 1, "changes": changes})
        return True

    def _record(self, record: dict) -> None:
        """Writes a record beside its place and then moves it there, so it is never seen in part."""
        target, files = self._path("runs", record["run"] + ".json")
        draft, _ = self._path("drafts", uuid.uuid4().hex)
        out = files.create(draft, False)
        out.write(json.dumps(record).encode())
        out.close()
        files.mkdirs(target.getParent())
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another process has finished the run {record['run']}")


def without_deleted(store: ResultStore) -> dict[str, Change]:
    """Removes catalog record, uploaded rows and validation reports of deleted datasets."""
    gone = deleted_datasets(store.table("activity_log"))
    kept = {}
    for name in ("datasets", "observations"):
        rows = store.table(name)
        kept[name] = rows.join(gone, "dataset_id", "left_anti").select(*rows.columns)
    reports = store.table("run_reports")
    kept["run_reports"] = reports.join(gone.withColumnRenamed("dataset_id", "_gone"), (F.col("dataset_id") == F.col("_gone")) & (F.col("kind") == "validation"), "left_anti")
    return {name: Change(rows, whole=True) for name, rows in kept.items()}


def deleted_datasets(activity: DataFrame) -> DataFrame:
    """Ids of the datasets that their users have deleted."""
    return activity.where((F.col("action") == "deleted_dataset") & F.col("dataset_id").isNotNull()).select("dataset_id").distinct()


def deleted_content(activity: DataFrame, datasets: DataFrame, observations: DataFrame, reports: DataFrame) -> DataFrame:
    """What is stored of every deleted dataset: whether it is ``registered``, its number of
    ``observation_rows``, repeated deliveries included, and of ``validation_reports``."""
    gone = deleted_datasets(activity)
    count = lambda rows, name: rows.join(gone, "dataset_id", "left_semi").groupBy("dataset_id").agg(F.count("*").alias(name))
    found = gone.join(count(datasets, "_records"), "dataset_id", "left").join(count(observations, "observation_rows"), "dataset_id", "left").join(
        count(reports.where(F.col("kind") == "validation"), "validation_reports"), "dataset_id", "left")
    return found.select("dataset_id", F.col("_records").isNotNull().alias("registered"), F.coalesce("observation_rows", F.lit(0)).cast("long").alias("observation_rows"),
                        F.coalesce("validation_reports", F.lit(0)).cast("long").alias("validation_reports"))
