"""Writing results back: processed tables, step reports, forecast files, histories.

Results are Parquet (or CSV where a file per job is the product) partitioned by the key
they belong to, written with dynamic partition overwrite: rewriting the results of some
datasets replaces exactly those partitions and leaves the others untouched, so a job
that is rerun after a failure converges to the same table.  Appends that must happen
once per key (history rows, activity entries) are anti-joined against what is already
stored before they are written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from profcast.functions.columns import DATA_COLUMNS
from profcast.operators.ordering import positions


def numbered_after(rows: DataFrame, existing: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Adds ``id_col`` numbering ``rows`` after the greatest id in ``existing``.

    Positions come from the skew-safe position helper over a constant key, so the
    numbering is spread over many tasks instead of one global window.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = positions(rows.withColumn("_all", F.lit(1)), ["_all"], order, name="_pos")
    return numbered.withColumn(id_col, (F.lit(top) + F.col("_pos")).cast("long")).drop("_all", "_pos", "_n")


def write_partitioned(df: DataFrame, path: str, key: str, fmt: str = "parquet") -> None:
    """Writes ``df`` partitioned by ``key``, replacing only the partitions it contains.
    A key with many rows is written by several tasks."""
    (
        df.hint("rebalance", F.col(key)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(key).format(fmt).save(path)
    )


def write_step_reports(reports: DataFrame, path: str, kind: str) -> None:
    """Stores one report row per dataset for a workflow step, stamped with its creation
    time, under ``<path>/kind=<kind>/dataset_id=<id>``."""
    stamped = reports.withColumn("created_at", F.current_timestamp())
    write_partitioned(stamped, os.path.join(path, "kind=" + kind), "dataset_id")


def advance_workflow(datasets: DataFrame, completed: DataFrame, step: int) -> DataFrame:
    """The datasets table with ``workflow_step`` raised to ``step`` for the datasets in
    ``completed`` (a frame with ``dataset_id``); steps never move back."""
    done = completed.select("dataset_id").distinct().withColumn("_done", F.lit(True))
    j = datasets.join(done, "dataset_id", "left")
    raised = F.when(F.col("_done"), F.greatest(F.col("workflow_step"), F.lit(step))).otherwise(F.col("workflow_step"))
    return j.withColumn("workflow_step", raised.cast("int")).drop("_done").select(*datasets.columns)


def preprocessing_reports(raw: DataFrame, processed: DataFrame, steps: dict[str, str], mode: str) -> DataFrame:
    """One report per dataset: mode, steps applied and shapes ``rows x columns`` before
    and after."""
    before = raw.groupBy("dataset_id").agg(F.count("*").alias("_rb"))
    after = processed.groupBy("dataset_id").agg(F.count("*").alias("_ra"))
    ncols_before, ncols_after = len(DATA_COLUMNS), len(processed.columns) - 2
    step_map = F.create_map(*[x for k, v in steps.items() for x in (F.lit(k), F.lit(v))])
    return before.join(after, "dataset_id", "left").select(
        "dataset_id", F.lit(mode).alias("mode"), step_map.alias("steps_applied"),
        F.format_string("%dx%d", F.col("_rb"), F.lit(ncols_before)).alias("original_shape"),
        F.format_string("%dx%d", F.coalesce(F.col("_ra"), F.lit(0)), F.lit(ncols_after)).alias("processed_shape"),
        F.lit("completed").alias("status"),
    )


def write_processed(processed: DataFrame, path: str) -> None:
    """Stores the processed table of each dataset, replacing an earlier one."""
    write_partitioned(processed, path, "dataset_id")


def comparison_reports(comparison: DataFrame) -> DataFrame:
    """One comparison report per job: best model and the ordered ranking."""
    ranked = comparison.where(F.col("rank").isNotNull())
    best = ranked.where(F.col("rank") == 1).select("job_id", F.col("model").alias("best_model"))
    ranking = comparison.groupBy("job_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                F.coalesce(F.col("rank"), F.lit(1 << 30)).alias("k"), "run_id", "model", "category", "status", "mae",
                "rmse", "mape", "r2", "rank", "reason",
            ))),
            lambda e: e.dropFields("k"),
        ).alias("ranking"),
        F.count("*").alias("models_compared"),
    )
    return ranking.join(best, "job_id", "left")


def write_forecast_files(output: DataFrame, folder: str) -> DataFrame:
    """Writes one CSV file per job (header, ``period`` and ``forecast`` columns, steps in
    order) and returns ``job_id, output_path`` for the job's forecast report."""
    period = F.coalesce(F.date_format("period_at", "yyyy-MM-dd HH:mm:ss"), F.col("period_index").cast("string"))
    rows = output.select("job_id", "step", period.alias("period"), "forecast")
    (
        rows.repartition("job_id").sortWithinPartitions("job_id", "step").drop("step")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
        .partitionBy("job_id").csv(folder)
    )
    return output.select("job_id").distinct().select(
        "job_id", F.concat(F.lit(folder.rstrip("/") + "/job_id="), F.col("job_id").cast("string")).alias("output_path")
    )


def append_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History rows to append: finished workflows without an entry for the same
    (dataset_id, user_id), numbered after the greatest existing ``history_id``.

    Computing the rows against the stored history makes a rerun (also after a stop)
    append nothing twice.
    """
    fresh = new_rows.join(history.select("dataset_id", "user_id"), ["dataset_id", "user_id"], "left_anti")
    numbered = numbered_after(fresh, history, "history_id", ["completed_at", "dataset_id", "user_id"])
    return numbered.select("history_id", "dataset_id", "user_id", "dataset_name", F.col("completed_at").alias("created_at"))


def viewed_report_entries(full_report: DataFrame, log: DataFrame, user_id: int) -> DataFrame:
    """Activity rows recording that ``user_id`` viewed each dataset's report, numbered
    after the greatest existing ``log_id``."""
    rows = full_report.select("dataset_id")
    numbered = numbered_after(rows, log, "log_id", ["dataset_id"])
    return numbered.select(
        "log_id", F.lit(user_id).cast("long").alias("user_id"), "dataset_id", F.lit("viewed_report").alias("action"),
        F.lit("report").alias("entity_type"), F.lit(None).cast("string").alias("details"),
        F.current_timestamp().alias("logged_at"),
    )


def register_datasets(accepted: DataFrame, datasets: DataFrame) -> DataFrame:
    """Dataset rows for accepted landing files not yet registered (matched by path),
    numbered after the greatest existing ``dataset_id``, at workflow step 1."""
    fresh = accepted.join(datasets.select("file_path"), "file_path", "left_anti")
    numbered = numbered_after(fresh, datasets, "dataset_id", ["upload_date", "file_id"])
    return numbered.select(
        "dataset_id", "user_id", "file_name", "file_path", "file_size", F.lit(1).alias("workflow_step"), "upload_date",
        "rows_count", "columns_count",
    )


#: Columns of the dataset catalog with their types, and the defaults of those that have one.
CATALOG_COLUMNS = {"dataset_id": LongType(), "user_id": LongType(), "file_name": StringType(), "file_path": StringType(), "file_size": LongType(),
                   "rows_count": LongType(), "columns_count": IntegerType(), "workflow_step": IntegerType(), "upload_date": TimestampType()}
CATALOG_DEFAULTS = {"file_size": 0, "rows_count": 0, "columns_count": 0, "workflow_step": 1}


def align_schema(df: DataFrame, target: StructType, defaults: dict | None = None) -> DataFrame:
    """An older stored table brought to the current schema ``target``: missing columns
    are added with their typed default (or NULL), existing ones are cast and keep their
    values, NULLs included.  Extra columns are dropped."""
    defaults = defaults or {}
    value = lambda name: F.col(name) if name in df.columns else F.lit(defaults.get(name))
    return df.select(*[value(field.name).cast(field.dataType).alias(field.name) for field in target.fields])


def current_catalog(datasets: DataFrame) -> DataFrame:
    """The dataset catalog in its current schema."""
    return align_schema(datasets, StructType([StructField(*column) for column in CATALOG_COLUMNS.items()]), CATALOG_DEFAULTS)
