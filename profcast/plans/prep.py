"""Preprocessing jobs over the stored observations (every dataset at once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profcast.functions.columns import DATA_COLUMNS, NUMERIC_COLUMNS
from profcast.operators import prep
from profcast.session import use_utc
from profcast.sources.tables import dataset_observations, observations


def _obs(spark: SparkSession, tables_dir: str, columns: list[str], shared: bool = True) -> DataFrame:
    use_utc(spark)
    return observations(spark, tables_dir, columns, shared)


ALL = ["dataset_id", "row_no", *DATA_COLUMNS]
NUM = ["dataset_id", "row_no", *NUMERIC_COLUMNS]


def fill_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without any missing data value."""
    return prep.fill_drop(_obs(spark, tables_dir, ALL, shared=False))


def fill_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns with missing values replaced by the dataset's column mean."""
    return prep.fill_mean(_obs(spark, tables_dir, NUM))


def fill_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data columns with missing values replaced by the dataset's column mode."""
    return prep.fill_mode(_obs(spark, tables_dir, ALL))


def fill_ffill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data columns forward-filled in file order within each dataset."""
    return prep.fill_ffill(_obs(spark, tables_dir, ALL))


def fill_bfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data columns backward-filled in file order within each dataset."""
    return prep.fill_bfill(_obs(spark, tables_dir, ALL))


def fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells before and after each fill method per dataset."""
    return prep.fill_report(_obs(spark, tables_dir, ALL))


def cap_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns clipped to mean ± 3 sample deviations where z-outliers exist."""
    return prep.cap_zscore(_obs(spark, tables_dir, NUM))


def encode_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long one-hot indicators of the category values (first value dropped)."""
    return prep.encode_onehot(_obs(spark, tables_dir, ["dataset_id", "category"]))


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns scaled to [0, 1] per dataset."""
    return prep.scale_minmax(_obs(spark, tables_dir, NUM))


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns scaled by median and IQR per dataset."""
    return prep.scale_robust(_obs(spark, tables_dir, NUM))


def scale_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and deviation the automatic preprocessing scales with."""
    return prep.scale_params(_obs(spark, tables_dir, NUM))


def auto_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fill, IQR clip, category codes, standard scaling and date parts."""
    return prep.auto_preprocess(_obs(spark, tables_dir, ["dataset_id", "row_no", "obs_date", "category", *NUMERIC_COLUMNS]))


def manual_preprocess(
    spark: SparkSession,
    tables_dir: str,
    dataset_id: int | None = None,
    fill: str = "mean",
    outliers: str = "zscore",
    encoding: str = "onehot",
    scaling: str = "minmax",
    date_features: bool = True,
) -> DataFrame:
    """One dataset cleaned with the chosen fill, outlier, encoding, scaling and date
    options, in that fixed order.  Without a ``dataset_id`` the busiest dataset is used."""
    obs = dataset_observations(use_utc(spark), tables_dir, ALL, dataset_id)
    return prep.preprocess(obs, fill, outliers, encoding, scaling, date_features)


def fill_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns with missing values replaced by the dataset's exact median."""
    return prep.fill_median(_obs(spark, tables_dir, NUM))


def cap_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns clipped to their 1.5 × IQR fences per dataset."""
    return prep.cap_iqr(_obs(spark, tables_dir, NUM))


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes by first appearance in file order per dataset."""
    return prep.encode_label(_obs(spark, tables_dir, ["dataset_id", "row_no", "category"]))


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns standardised by mean and sample deviation per dataset."""
    return prep.scale_standard(_obs(spark, tables_dir, NUM))
