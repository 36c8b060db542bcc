"""Validation jobs over the stored observations (every dataset at once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profcast.functions.columns import DATA_COLUMNS
from profcast.operators import validation
from profcast.session import use_utc
from profcast.sources.tables import observations


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return observations(spark, tables_dir, ["dataset_id", "row_no", *DATA_COLUMNS])


def validation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation report per dataset: missing values, duplicate rows, empty and twin
    columns, date and numeric columns, score and status."""
    return validation.validation_run(_obs(spark, tables_dir))


def validation_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered warning, error and recommendation rows per dataset."""
    return validation.validation_issues(_obs(spark, tables_dir))


def column_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count and first value of every data column per dataset."""
    return validation.column_details(_obs(spark, tables_dir))


def column_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role, missing share, distinct count, example and severity per column."""
    return validation.column_health(_obs(spark, tables_dir))
