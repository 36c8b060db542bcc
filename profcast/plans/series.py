"""Time-series jobs over the stored observations (every series at once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profcast.functions.columns import DATA_COLUMNS
from profcast.operators import analysis, series
from profcast.session import materialize, use_utc
from profcast.sources.tables import observations

POINT_COLUMNS = ["dataset_id", "series_code", "row_no", "obs_date", "sales"]


def _obs(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, shared: bool = True) -> DataFrame:
    use_utc(spark)
    return observations(spark, tables_dir, columns or POINT_COLUMNS, shared)


def build_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated sales points of every series with at least 10 points, in time order."""
    return series.build_series(_obs(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronological 80/20 split of every series."""
    return series.train_test_split(series.build_series(_obs(spark, tables_dir)), ratio=0.2)


def future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 days after the last point of every series."""
    return series.future_dates(series.build_series(_obs(spark, tables_dir)), horizon=30)


def ts_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and date range of every series."""
    return series.ts_overview(_obs(spark, tables_dir))


def ts_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular frequency of every series, or Irregular."""
    return series.ts_frequency(_obs(spark, tables_dir))


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of forecastable series."""
    return series.series_catalog(_obs(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated sales points of every series in time order, for trend lines."""
    return series.trend_series(_obs(spark, tables_dir))


def rolling_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-point trailing mean of every series."""
    return series.rolling_avg(_obs(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features of each observation's date."""
    return series.calendar_features(_obs(spark, tables_dir, ["dataset_id", "obs_date"], shared=False))


def datetime_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC timestamp of each observation's date where its dataset holds dates."""
    return series.datetime_coerce(_obs(spark, tables_dir, ["dataset_id", "row_no", "obs_date"]))


def detect_date_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date column chosen for forecasting per dataset."""
    return series.detect_date_column(_obs(spark, tables_dir, ["dataset_id", *DATA_COLUMNS]))


def detect_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast target per dataset: the numeric column with the largest variance."""
    return series.detect_target(
        _obs(spark, tables_dir, ["dataset_id", "sales", "price", "list_price", "quantity", "discount"], shared=False)
    )


def series_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series with its dated point count and, when it has fewer than 10 points,
    a failed status with the reason, so short series are reported, not dropped."""
    return series.series_status(_obs(spark, tables_dir))


def forecast_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate target, categorical and date columns per dataset for the forecast form."""
    return series.forecast_choices(_obs(spark, tables_dir, ["dataset_id", *DATA_COLUMNS]))


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, seasonal part (period 12) and remainder of every series with 24 points or more."""
    return analysis.seasonal_decomposition(_numbered(spark, tables_dir))


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation and partial autocorrelation of every series at up to 24 lags."""
    return analysis.autocorrelation(_numbered(spark, tables_dir))


def stationarity_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every series."""
    return analysis.stationarity_test(_numbered(spark, tables_dir))


def resample_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series on a regular hourly, daily or weekly grid without gaps."""
    return analysis.resample_series(_numbered(spark, tables_dir))


def _numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered points of every series.

    Series are measured before their points are numbered, so the observations are written
    once instead of being deduplicated for both."""
    return series.build_series(materialize(_obs(spark, tables_dir, shared=False).drop("ingested_at")))
