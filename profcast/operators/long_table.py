"""All automatic analyses of every dataset in one long table.

Each section holds the whole result of one analysis, a row for each of its rows and
columns, so a client can store, filter or rebuild any of them from a single table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profcast.operators import profile, series
from profcast.session import materialize


def unpivoted(result: DataFrame, section: str, key: list[str]) -> DataFrame:
    """``result`` with one row per row and column outside ``key``.

    ``item`` joins the key's values, without ``dataset_id``, by ``|``.  Numbers, booleans
    (1 or 0) and timestamps (seconds since 1970 in UTC) stand in ``value``; strings and
    lists, joined by commas, in ``text``.  A null keeps its row with both null.
    """

    def cell(field: T.StructField) -> F.Column:
        column, value, text = F.col(field.name), F.lit(None), F.lit(None)
        if isinstance(field.dataType, T.ArrayType):
            text = F.array_join(column, ",")
        elif isinstance(field.dataType, T.StringType):
            text = column
        else:
            value = column
        return F.struct(F.lit(field.name).alias("metric"), value.cast("double").alias("value"), text.cast("string").alias("text"))

    names = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in key]
    cells = [cell(field) for field in result.schema.fields if field.name not in ("dataset_id", *key)]
    return result.select("dataset_id", F.lit(section).alias("section"), F.concat_ws("|", *names).alias("item"), F.inline(F.array(*cells)))


def all_analyses(obs: DataFrame) -> DataFrame:
    """Statistics, analyses and chart tables of every dataset: ``dataset_id, section, item,
    metric, value, text``, as :func:`unpivoted` lays them out.

    All sections read ``obs``; pass a materialized frame, so that they share one scan.
    Statistics, correlations and outliers, which several sections use, are computed once.
    """
    measured = profile.measured_columns(obs)
    stats = materialize(profile.profile_stats(obs, measured))
    correlations = materialize(profile.corr_matrix(obs))
    outliers = materialize(profile.outliers_iqr(obs, measured))
    pairs = profile.corr_high_pairs(correlations)
    by_column, by_series = ["column_name"], ["series_code"]
    sections = [
        ("dataset_overview", profile.dataset_overview(obs), []),
        ("profile_stats", stats, by_column),
        ("missing_summary", profile.missing_summary(obs), by_column),
        ("corr_matrix", correlations, ["x", "y"]),
        ("corr_high_pairs", pairs, ["x", "y"]),
        ("outliers_iqr", outliers, by_column),
        ("outliers_zscore", profile.outliers_zscore(obs, measured=measured), by_column),
        ("categorical_freq", profile.categorical_freq(obs), [*by_column, "rank"]),
        ("ts_overview", series.ts_overview(obs), by_series),
        ("ts_frequency", series.ts_frequency(obs), by_series),
        ("feature_insights", profile.feature_insights(stats, pairs, outliers, profile.datasets_of(obs)), []),
        ("quality_score", profile.quality_score(obs), []),
        ("histogram", profile.histogram(obs, measured=measured), [*by_column, "bin"]),
        ("density", profile.density(obs), [*by_column, "point"]),
        ("box_stats", profile.box_stats(obs, measured), by_column),
        ("missing_heatmap", profile.missing_heatmap(obs), ["row_no", *by_column]),
        ("bar_top10", profile.category_top(obs, 10), ["rank"]),
        ("pie_top8", profile.pie_shares(obs, 8), ["rank"]),
        ("trend_series", series.trend_series(obs), [*by_series, "pos"]),
        ("rolling_avg", series.rolling_avg(obs), [*by_series, "pos"]),
    ]
    return reduce(DataFrame.unionByName, [unpivoted(result, name, key) for name, result, key in sections])
