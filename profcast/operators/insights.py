"""Rule-based insight cards and the combined automatic / manual analysis tables.

The combined analyses return one long table ``(dataset_id, section, item, metric,
value, text)`` so that every statistic, analysis and chart table of a dataset lives in
one typed result that can be stored partitioned by ``dataset_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profcast.operators import profile, series

STAT_NAMES = [
    "count", "mean", "median", "mode", "std", "variance", "min", "max", "q1", "q2", "q3", "iqr", "skewness", "kurtosis",
]
ANALYSES = ["missing", "correlation", "outlier", "trend", "seasonality"]
CHARTS = ["histogram", "box", "density", "bar", "pie", "line", "heatmap", "missing"]

LONG_COLUMNS = ["dataset_id", "section", "item", "metric", "value", "text"]


def _long(df: DataFrame, section: str, item: Column, metrics: dict[str, Column], text: dict[str, Column] | None = None) -> DataFrame:
    """Unpivots ``metrics`` (numbers) and ``text`` (strings) into the long layout."""
    entries = [
        F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
        for k, v in metrics.items()
    ]
    entries += [
        F.struct(F.lit(k).alias("metric"), F.lit(None).cast("double").alias("value"), v.cast("string").alias("text"))
        for k, v in (text or {}).items()
    ]
    return df.select("dataset_id", F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(F.array(*entries)))


def smart_insights(obs: DataFrame, measured: profile.Measured | None = None) -> DataFrame:
    """Insight cards per dataset: overview, missing values, outliers, correlations,
    skew, cardinality, time series, and a fallback card when nothing stands out.

    Columns: ``dataset_id, seq, title, level, message``; levels are info, warning,
    danger and success.
    """
    ms = profile.missing_summary(obs)
    worst_missing = ms.groupBy("dataset_id").agg(
        F.max_by("column_name", F.struct("missing_pct", F.col("column_name"))).alias("mcol"),
        F.max("missing_pct").alias("mpct"),
        F.first("total_pct").alias("total_pct"),
    )
    iqr = profile.outliers_iqr(obs, measured)
    worst_out = iqr.where(F.col("outlier_count") > 0).groupBy("dataset_id").agg(
        F.max_by("column_name", F.struct("outlier_pct", F.col("column_name"))).alias("ocol"),
        F.max("outlier_pct").alias("opct"),
    )
    pairs = profile.corr_high_pairs(profile.corr_matrix(obs)).groupBy("dataset_id").agg(F.count("*").alias("npairs"))
    stats = profile.profile_stats(obs, measured)
    skew = stats.where(F.abs("skewness") > 1).groupBy("dataset_id").agg(
        F.count("*").alias("nskew"), F.max_by("column_name", F.abs("skewness")).alias("scol")
    )
    card = profile.categorical_freq(obs).groupBy("dataset_id", "column_name").agg(F.first("unique_count").alias("u"))
    card = card.where(F.col("u") > 50).groupBy("dataset_id").agg(F.count("*").alias("nhigh"))
    ts = series.ts_overview(obs).groupBy("dataset_id").agg(
        F.count_if(F.col("status") == "ok").alias("nseries"), F.min("date_min").alias("tmin"), F.max("date_max").alias("tmax")
    )
    base = obs.groupBy("dataset_id").agg(F.count("*").alias("rows"))
    j = reduce(lambda a, b: a.join(b, "dataset_id", "left"), [worst_missing, worst_out, pairs, skew, card, ts], base)

    def card_of(cond: Column, title: str, level: Column | str, message: Column) -> Column:
        lv = F.lit(level) if isinstance(level, str) else level
        return F.when(cond, F.struct(F.lit(title).alias("title"), lv.alias("level"), message.alias("message")))

    missing_level = F.when(F.col("mpct") > 20, "danger").when(F.col("mpct") > 5, "warning").otherwise("info")
    specific = [
        card_of(F.col("mcol").isNotNull(), "Missing values", missing_level,
                F.format_string("%s%% of all cells are missing; '%s' is the most affected column (%s%%).",
                                F.col("total_pct").cast("string"), F.col("mcol"), F.col("mpct").cast("string"))),
        card_of(F.col("ocol").isNotNull(), "Outliers", "warning",
                F.format_string("'%s' has the most outliers (%s%% of its values).", F.col("ocol"), F.col("opct").cast("string"))),
        card_of(F.col("npairs") > 0, "Correlations", "info",
                F.format_string("%d strongly correlated column pair(s) found.", F.col("npairs"))),
        card_of(F.col("nskew") > 0, "Skewed columns", "info",
                F.format_string("%d column(s) are highly skewed; '%s' the most.", F.col("nskew"), F.col("scol"))),
        card_of(F.col("nhigh") > 0, "High cardinality", "info",
                F.format_string("%d text column(s) have more than 50 distinct values.", F.col("nhigh"))),
        card_of(F.col("nseries") > 0, "Time series", "success",
                F.format_string("%d series with dates from %s to %s.", F.col("nseries"),
                                F.date_format("tmin", "yyyy-MM-dd"), F.date_format("tmax", "yyyy-MM-dd"))),
    ]
    overview = card_of(F.lit(True), "Overview", "info", F.format_string("%d rows and 10 columns analysed.", F.col("rows")))
    found = F.filter(F.array(*specific), lambda x: x.isNotNull())
    fallback = F.array(card_of(F.lit(True), "No issues", "success", F.lit("No notable data issues were found.")))
    cards = F.concat(F.array(overview), F.when(F.size(found) > 0, found).otherwise(fallback))
    return j.select("dataset_id", F.posexplode(cards).alias("_i", "_c")).select(
        "dataset_id", (F.col("_i") + 1).cast("int").alias("seq"),
        F.col("_c.title").alias("title"), F.col("_c.level").alias("level"), F.col("_c.message").alias("message"),
    )


def _stat_section(obs: DataFrame, names: list[str], measured: profile.Measured | None = None) -> DataFrame:
    s = profile.profile_stats(obs, measured).withColumn("q2", F.col("median"))
    return _long(s, "statistics", F.col("column_name"), {n: F.col(n) for n in names})


def _missing_section(obs: DataFrame) -> DataFrame:
    m = profile.missing_summary(obs)
    return _long(m, "missing", F.col("column_name"),
                 {"missing_count": F.col("missing_count"), "missing_pct": F.col("missing_pct"), "total_pct": F.col("total_pct")})


def _corr_section(obs: DataFrame) -> DataFrame:
    c = profile.corr_matrix(obs)
    return _long(c, "correlation", F.concat_ws("~", "x", "y"), {"r": F.col("r")})


def _outlier_section(obs: DataFrame, measured: profile.Measured | None = None) -> DataFrame:
    i = profile.outliers_iqr(obs, measured)
    z = profile.outliers_zscore(obs, measured=measured)
    return _long(i, "outliers_iqr", F.col("column_name"),
                 {"lower": F.col("lower"), "upper": F.col("upper"), "count": F.col("outlier_count"), "pct": F.col("outlier_pct")}
                 ).unionByName(_long(z, "outliers_zscore", F.col("column_name"),
                                     {"count": F.col("outlier_count"), "pct": F.col("outlier_pct")}))


def _trend_section(obs: DataFrame) -> DataFrame:
    t = series.ts_overview(obs).join(series.ts_frequency(obs), ["dataset_id", "series_code"])
    return _long(t, "time_series", F.col("series_code"), {"points": F.col("points")},
                 {"date_min": F.col("date_min"), "date_max": F.col("date_max"), "status": F.col("status"),
                  "frequency": F.col("frequency")})


def _chart_sections(obs: DataFrame, charts: list[str], measured: profile.Measured | None = None) -> list[DataFrame]:
    out = []
    if "histogram" in charts:
        h = profile.histogram(obs, measured=measured)
        out.append(_long(h, "chart_histogram", F.concat_ws("#", "column_name", F.col("bin").cast("string")),
                         {"lower": F.col("lower"), "upper": F.col("upper"), "count": F.col("count")}))
    if "box" in charts:
        b = profile.box_stats(obs, measured)
        out.append(_long(b, "chart_box", F.col("column_name"),
                         {k: F.col(k) for k in ("q1", "median", "q3", "whisker_low", "whisker_high", "fliers")}))
    if "density" in charts:
        d = profile.density(obs)
        out.append(_long(d, "chart_density", F.concat_ws("#", "column_name", F.col("point").cast("string")),
                         {"x": F.col("x"), "density": F.col("density")}))
    if "bar" in charts:
        b = profile.category_top(obs, 10)
        out.append(_long(b, "chart_bar", F.col("rank"), {"count": F.col("count")}, {"value": F.col("value")}))
    if "pie" in charts:
        p = profile.pie_shares(obs, 8)
        out.append(_long(p, "chart_pie", F.col("rank"), {"count": F.col("count"), "share": F.col("share")},
                         {"value": F.col("value")}))
    if "line" in charts:
        r = series.rolling_avg(obs)
        out.append(_long(r, "chart_line", F.concat_ws("#", "series_code", F.col("pos").cast("string")),
                         {"y": F.col("y"), "rolling": F.col("rolling")}, {"t": F.col("t")}))
    if "heatmap" in charts or "missing" in charts:
        m = profile.missing_heatmap(obs)
        out.append(_long(m, "chart_missing", F.concat_ws("#", F.col("row_no").cast("string"), "column_name"),
                         {"is_missing": F.col("is_missing").cast("int")}))
    return out


def auto_eda(obs: DataFrame) -> DataFrame:
    """Every automatic analysis of every dataset in one long table.

    All sections read ``obs``; pass a materialized frame (see
    :func:`profcast.session.materialize`) so they share one scan instead of recomputing it.
    """
    base, measured = obs, profile.measured_columns(obs)
    parts = [
        _stat_section(base, STAT_NAMES, measured),
        _missing_section(base),
        _corr_section(base),
        _outlier_section(base, measured),
        _long(profile.categorical_freq(base), "frequencies", F.concat_ws("#", "column_name", F.col("rank").cast("string")),
              {"freq": F.col("freq"), "unique_count": F.col("unique_count")}, {"value": F.col("value")}),
        _trend_section(base),
        _long(profile.quality_score(base), "quality", F.lit("dataset"),
              {"completeness": F.col("completeness"), "outlier_score": F.col("outlier_score"), "score": F.col("score")},
              {"grade": F.col("grade")}),
        _long(smart_insights(base, measured), "insights", F.col("seq"), {}, {"title": F.col("title"), "level": F.col("level"),
                                                                  "message": F.col("message")}),
        *_chart_sections(base, ["histogram", "box", "bar", "pie"], measured),
    ]
    return reduce(DataFrame.unionByName, parts).select(*LONG_COLUMNS)


def manual_eda(
    obs: DataFrame,
    dataset_id: int | None,
    statistics: list[str] | None,
    analyses: list[str] | None,
    charts: list[str] | None,
) -> DataFrame:
    """Only the selected statistics, analyses and charts of one dataset.

    Without a ``dataset_id`` the dataset with the most rows is taken.  Seasonality is accepted but only noted, as the service
    never computed it.
    """
    stats = statistics if statistics is not None else ["mean", "median", "std"]
    analyses = analyses if analyses is not None else ["missing", "correlation"]
    charts = charts if charts is not None else ["histogram"]
    unknown = (set(stats) - set(STAT_NAMES)) | (set(analyses) - set(ANALYSES)) | (set(charts) - set(CHARTS))
    if unknown:
        raise ValueError("unknown selections: {}".format(sorted(unknown)))
    if dataset_id is None:
        top = obs.groupBy("dataset_id").count().orderBy(F.col("count").desc(), "dataset_id").limit(1)
        one = obs.join(top.select("dataset_id"), "dataset_id", "left_semi")
    else:
        one = obs.where(F.col("dataset_id") == dataset_id)
    parts = []
    if stats:
        parts.append(_stat_section(one, stats))
    if "missing" in analyses:
        parts.append(_missing_section(one))
    if "correlation" in analyses:
        parts.append(_corr_section(one))
    if "outlier" in analyses:
        parts.append(_outlier_section(one))
    if "trend" in analyses:
        parts.append(_trend_section(one))
    if "seasonality" in analyses:
        note = one.select("dataset_id").distinct()
        parts.append(_long(note, "seasonality", F.lit("note"), {}, {"note": F.lit("Seasonality is noted but not computed.")}))
    parts += _chart_sections(one, charts)
    if not parts:
        return one.sparkSession.createDataFrame([], "dataset_id bigint, section string, item string, metric string, value double, text string")
    return reduce(DataFrame.unionByName, parts).select(*LONG_COLUMNS)

