"""Workflow steps that store what they find.

Each job takes a :class:`profcast.sources.results.ResultStore` and returns the changes of one
run: result rows, a report row for each dataset and the raised workflow step go together.

    store = ResultStore(spark, "/data/service", "/data/results")
    store.run("validation-2024-06-01", stored.validation)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profcast.functions.columns import DATA_COLUMNS, NUMERIC_COLUMNS
from profcast.operators import forecast, ingest, insights, long_table, prep, reports, scoring, validation
from profcast.plans.forecast import POINT_COLUMNS
from profcast.session import materialize, use_utc
from profcast.sources import store as rows_of
from profcast.sources.results import Change, ResultStore, without_deleted
from profcast.sources.tables import unique_observations

#: Workflow steps of a dataset.
VALIDATED, ANALYSED, PREPROCESSED, FORECAST, REPORTED = 2, 3, 4, 5, 6


def _observations(store: ResultStore, columns: list[str]) -> DataFrame:
    use_utc(store.spark)
    return materialize(unique_observations(store.table("observations"), columns))


def _with_reports(store: ResultStore, results: DataFrame, kind: str, step: int, mode: str = "auto") -> dict[str, Change]:
    """A report row for each row of ``results`` (dataset_id and anything else, which becomes
    the payload), and the catalog with the step that their datasets have reached."""
    stored = store.table("run_reports")
    status = F.col("status") if "status" in results.columns else F.lit("completed")
    payload = F.to_json(F.struct(*[c for c in results.columns if c not in ("dataset_id", "status")]))
    fresh = results.select("dataset_id", F.lit(kind).alias("kind"), status.alias("status"), F.lit(mode).alias("mode"),
                           F.current_timestamp().alias("created_at"), payload.alias("payload"))
    numbered = rows_of.numbered_after(fresh, stored, "report_id", ["dataset_id"])
    return {"run_reports": Change(numbered.select(*stored.columns)),
            "datasets": Change(rows_of.advance_workflow(store.table("datasets"), results, step), whole=True)}


def uploads(store: ResultStore) -> dict[str, Change]:
    """Registers accepted landing files that have no dataset yet."""
    files, catalog = store.table("upload_files"), store.table("datasets")
    accepted = ingest.registered_datasets(ingest.upload_ingest(files, store.table("upload_lines")), files)
    return {"datasets": Change(rows_of.register_datasets(accepted, catalog))}


def validations(store: ResultStore) -> dict[str, Change]:
    """Validates every dataset and stores its report."""
    found = materialize(validation.validation_run(_observations(store, ["dataset_id", "row_no", *DATA_COLUMNS])))
    return {"validation_run": Change(found)} | _with_reports(store, found, "validation", VALIDATED)


def analyses(store: ResultStore) -> dict[str, Change]:
    """Analyses every dataset: all results in one long table, the insight cards beside it,
    and a report that counts both."""
    obs = _observations(store, ["dataset_id", "row_no", *DATA_COLUMNS])
    found, cards = materialize(long_table.all_analyses(obs)), materialize(insights.smart_insights(obs))
    report = found.groupBy("dataset_id").agg(F.count("*").alias("results")).join(
        cards.groupBy("dataset_id").agg(F.count("*").alias("insights")), "dataset_id", "left")
    return {"analyses": Change(found, whole=True), "insight_cards": Change(cards, whole=True)} | _with_reports(
        store, materialize(report), "eda", ANALYSED)


def preprocessing(store: ResultStore) -> dict[str, Change]:
    """Cleans every dataset and stores the processed table with its report."""
    raw = _observations(store, ["dataset_id", "row_no", "obs_date", "category", *NUMERIC_COLUMNS])
    processed = materialize(prep.auto_preprocess(raw))
    steps = {"missing": "median", "outliers": "iqr", "encoding": "label", "scaling": "standard"}
    report = materialize(rows_of.preprocessing_reports(raw, processed, steps, "auto").drop("mode"))
    return {"processed": Change(processed, whole=True)} | _with_reports(store, report, "preprocessing", PREPROCESSED)


def forecasts(store: ResultStore, models: list[str] | None = None) -> dict[str, Change]:
    """Fits the models to every series and stores runs and points for the comparison."""
    obs = _observations(store, [*POINT_COLUMNS, "category", "note"])
    runs, points = forecast.run_tables(materialize(forecast.forecast_runs(obs, models=models)))
    done = materialize(runs.where("status = 'success'").groupBy("dataset_id").agg(F.count_distinct("series_code").alias("series")))
    return {"model_runs": Change(materialize(runs)), "forecast_points": Change(points)} | _with_reports(store, done, "forecast", FORECAST)


def comparisons(store: ResultStore) -> dict[str, Change]:
    """Ranks the models of every job: a report, the table for display and the forecast, the
    last two as CSV files by job."""
    runs, points = store.table("model_runs"), store.table("forecast_points")
    return {
        "comparison_reports": Change(rows_of.comparison_reports(scoring.model_comparison(runs, points)), whole=True),
        "comparison_files": Change(scoring.comparison_export(runs, points), by="job_id"),
        "forecast_files": Change(scoring.forecast_output(runs, points), by="job_id"),
    }


def full_reports(store: ResultStore, user_id: int = 1) -> dict[str, Change]:
    """Assembles the report of every dataset and notes that ``user_id`` has viewed it."""
    found = materialize(reports.full_report(store.table("datasets"), store.table("run_reports")))
    log = store.table("activity_log")
    return {"full_reports": Change(found, whole=True), "activity_log": Change(rows_of.viewed_report_entries(found, log, user_id))} | _with_reports(
        store, found.select("dataset_id"), "report", REPORTED)


def history(store: ResultStore) -> dict[str, Change]:
    """Adds a history row for every finished workflow that has none."""
    stored = store.table("analysis_history")
    new = reports.history_append(stored, store.table("activity_log"), store.table("datasets"))
    return {"analysis_history": Change(rows_of.append_history(stored, new))}


def unreadable_reports(store: ResultStore) -> dict[str, Change]:
    """Puts reports that can't be read into a table of their own."""
    return {"report_quarantine": Change(reports.report_payload_parse(store.table("run_reports"))[1], whole=True)}


#: By name, for the command line.
JOBS = {
    "uploads": uploads, "validations": validations, "analyses": analyses, "preprocessing": preprocessing, "forecasts": forecasts, "comparisons": comparisons,
    "full_reports": full_reports, "history": history, "unreadable_reports": unreadable_reports, "deleted_datasets": without_deleted,
}
