"""Exploratory analysis jobs over the stored observations.

Each function takes a Spark session and the folder holding the service's tables and
returns a lazy DataFrame covering every dataset at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profcast.functions.columns import DATA_COLUMNS, NUMERIC_COLUMNS
from profcast.operators import insights, long_table, profile
from profcast.session import use_utc
from profcast.sources.tables import dataset_observations, observations


def _obs(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, shared: bool = True) -> DataFrame:
    use_utc(spark)
    return observations(spark, tables_dir, columns, shared)


def profile_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, mode, deviation, extremes, quartiles, skewness and kurtosis
    of every numeric column of each dataset."""
    return profile.profile_stats(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS]))


def missing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column missing counts and shares, with totals over all cells of each dataset."""
    return profile.missing_summary(_obs(spark, tables_dir, ["dataset_id", *DATA_COLUMNS], shared=False))


def corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric columns per dataset."""
    return profile.corr_matrix(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS], shared=False))


def corr_high_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column pairs with |r| of at least 0.7 per dataset, strongest first."""
    return profile.corr_high_pairs(corr_matrix(spark, tables_dir))


def outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the 1.5 × IQR fences of each numeric column per dataset."""
    return profile.outliers_iqr(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS]))


def outliers_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values with population z-score above 3 of each numeric column per dataset."""
    return profile.outliers_zscore(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS]))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot quartiles, whiskers and flier counts per numeric column and dataset."""
    return profile.box_stats(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS]))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bin counts per numeric column and dataset."""
    return profile.histogram(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS]))


def density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density at 200 points per numeric column and dataset."""
    return profile.density(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS]))


def categorical_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten values and distinct counts of the text columns per dataset."""
    return profile.categorical_freq(
        _obs(spark, tables_dir, ["dataset_id", "series_code", "obs_date", "category", "note"], shared=False)
    )


def bar_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent category values per dataset, for bar charts."""
    return profile.category_top(_obs(spark, tables_dir, ["dataset_id", "category"], shared=False), 10)


def pie_top8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight most frequent category values per dataset with their share, for pie charts."""
    return profile.pie_shares(_obs(spark, tables_dir, ["dataset_id", "category"], shared=False), 8)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and column-type counts per dataset."""
    return profile.dataset_overview(_obs(spark, tables_dir, ["dataset_id", "row_no", "obs_date"]))


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness, outlier term, score and letter grade per dataset."""
    return profile.quality_score(_obs(spark, tables_dir, ["dataset_id", *DATA_COLUMNS]))


def feature_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-variance columns, strong pairs, outlier-heavy columns and targets per dataset."""
    obs = _obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS])
    measured = profile.measured_columns(obs)
    stats = profile.profile_stats(obs, measured)
    pairs = profile.corr_high_pairs(profile.corr_matrix(obs))
    iqr = profile.outliers_iqr(obs, measured)
    return profile.feature_insights(stats, pairs, iqr, profile.datasets_of(obs))


def missing_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value matrix over up to 2,000 evenly spaced rows per dataset."""
    return profile.missing_heatmap(_obs(spark, tables_dir, ["dataset_id", "row_no", *DATA_COLUMNS]))


def smart_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based insight cards per dataset."""
    return insights.smart_insights(_obs(spark, tables_dir))


def auto_eda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All automatic analyses of every dataset as one long result table.

    One row per (dataset, section, item, metric) with a numeric and a text value:
    statistics, missing values, correlations, outliers, frequencies, time-series
    overview, quality score, insights and chart tables share one deduplicated scan.
    """
    return insights.auto_eda(_obs(spark, tables_dir))


def auto_eda_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole results of twenty analyses of every dataset in one long table, a row for
    each of their rows and columns, from which any of them can be rebuilt."""
    return long_table.all_analyses(_obs(spark, tables_dir))


def manual_eda(
    spark: SparkSession,
    tables_dir: str,
    dataset_id: int | None = None,
    statistics: list[str] | None = None,
    analyses: list[str] | None = None,
    charts: list[str] | None = None,
) -> DataFrame:
    """Only the selected statistics, analyses and charts for one dataset.

    Without a ``dataset_id`` the busiest dataset is analysed.  Defaults select mean,
    median and standard deviation, the missing-value and correlation analyses and the
    histogram chart.
    """
    obs = dataset_observations(use_utc(spark), tables_dir, dataset_id=dataset_id)
    return insights.manual_eda(obs, dataset_id, statistics, analyses, charts)


def approx_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles and distinct counts of every numeric column per dataset."""
    return profile.approx_profile(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS]))


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total IQR outliers, affected columns and outliers per column of each dataset."""
    return profile.outlier_summary(profile.outliers_iqr(_obs(spark, tables_dir, ["dataset_id", *NUMERIC_COLUMNS])))
