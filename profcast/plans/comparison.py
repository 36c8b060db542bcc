"""Model comparison and forecast output jobs over the stored model runs and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profcast.operators import scoring
from profcast.session import use_utc
from profcast.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables_dir, "model_runs"), read_table(spark, tables_dir, "forecast_points")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics, category and rank of every run, with failure reasons."""
    return scoring.model_comparison(*_inputs(spark, tables_dir))


def forecast_output_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best model's value for every horizon step of each job (NULL-padded)."""
    return scoring.forecast_output(*_inputs(spark, tables_dir))


def comparison_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-column display table of each job's ranking."""
    return scoring.comparison_export(*_inputs(spark, tables_dir))


def actual_vs_pred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test actuals and predictions of successful runs."""
    return scoring.actual_vs_pred(*_inputs(spark, tables_dir))


def history_plus_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed test values followed by the best forecast per job."""
    return scoring.history_plus_forecast(*_inputs(spark, tables_dir))


def metric_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and fit time of ranked runs in long form."""
    return scoring.metric_bars(*_inputs(spark, tables_dir))


def rank_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason text of each ranked run."""
    return scoring.rank_reasons(*_inputs(spark, tables_dir))


def best_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the best model of each job won."""
    return scoring.best_explanation(*_inputs(spark, tables_dir))


def compare_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based insight lines about each job's comparison."""
    return scoring.compare_insights(*_inputs(spark, tables_dir))


def model_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry model's predictions per job, or why they cannot be shown."""
    return scoring.model_lookup(*_inputs(spark, tables_dir))


def forecast_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and growth of the best forecast per job."""
    return scoring.forecast_trend(*_inputs(spark, tables_dir))


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs tried, succeeded, failed and best metrics per job."""
    return scoring.forecast_summary(*_inputs(spark, tables_dir))


def forecast_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best forecast as numbered periods per job."""
    return scoring.forecast_periods(*_inputs(spark, tables_dir))


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines of every dataset's report export (ranking, else forecast periods),
    limited to datasets with a stored report."""
    runs, points = _inputs(spark, tables_dir)
    lines = scoring.report_csv_lines(runs, points)
    reported = read_table(spark, tables_dir, "run_reports").select("dataset_id").distinct()
    return lines.join(reported, "dataset_id", "left_semi")
