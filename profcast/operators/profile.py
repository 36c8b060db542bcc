"""Statistical profiling of uploaded datasets, computed for all datasets at once.

Input everywhere is the deduplicated observations frame (one row per ``obs_id``).
Statistics run per ``(dataset_id, column_name)`` on a long frame of numeric values:

* moments, extremes and counts are one hash aggregate (partial aggregation map-side);
* exact quartiles and modes start from distinct-value counts, whose aggregate key
  includes the value, then go through the skew-safe rank ranges of
  :mod:`profcast.operators.ordering`;
* second-pass figures (outliers, whiskers, histograms, densities) read the distinct
  value counts joined with the per-column parameters, not the raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profcast.functions.columns import (
    DATA_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    finite,
    is_missing,
)
from profcast.functions.dates import parsed_obs_date
from profcast.operators import kernels
from profcast.operators.ordering import SINGLE_TASK_ROWS, by_size, modes_from_counts, quantiles_from_counts, value_counts
from profcast.session import materialize

KEYS = ["dataset_id", "column_name"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Value counts and parameters of every numeric column.
Measured = tuple[DataFrame, DataFrame]


def _name_index(names: list[str]) -> Column:
    """Position (1-based) of ``column_name`` in ``names``, for column-order tie-breaks."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col("column_name")).cast("int")


def numeric_long(obs: DataFrame) -> DataFrame:
    """Long frame ``(dataset_id, column_name, x)`` of the five numeric columns.

    ``x`` is the value as a finite double, NULL when missing.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), finite(F.col(c).cast("double")).alias("x"))
                      for c in NUMERIC_COLUMNS])
    return obs.select("dataset_id", F.inline(pairs))


def numeric_values(obs: DataFrame) -> DataFrame:
    """Present numeric values only."""
    return numeric_long(obs).where(F.col("x").isNotNull())


def moments(values: DataFrame) -> DataFrame:
    """Count, mean, deviations, extremes, skewness and excess kurtosis per column.

    Skewness and kurtosis are the bias-corrected sample forms G1 and G2, derived from
    Spark's population moments: ``G1 = g1·√(n(n−1))/(n−2)`` and
    ``G2 = (n−1)/((n−2)(n−3))·((n+1)·g2 + 6)``; NULL below 3 and 4 values or for a
    constant column.
    """
    g = values.groupBy(*KEYS).agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.var_samp("x").alias("variance"),
        F.stddev_pop("x").alias("std_pop"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.skewness("x").alias("_g1"),
        F.kurtosis("x").alias("_g2"),
    )
    n = F.col("count").cast("double")
    varying = F.col("min") < F.col("max")
    g1 = F.when((n >= 3) & varying, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    g2 = F.when(
        (n >= 4) & varying,
        (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * F.col("_g2") + 6),
    )
    return g.withColumn("skewness", g1).withColumn("kurtosis", g2).drop("_g1", "_g2")


def quartiles(counts: DataFrame) -> DataFrame:
    """Exact q1, median, q3 per column from value counts."""
    return quantiles_from_counts(counts, KEYS, "x", QUARTILES).drop("n")


def r4(name: str) -> Column:
    """Column rounded to 4 decimals."""
    return F.round(F.col(name), 4)


def profile_stats(obs: DataFrame, measured: Measured | None = None) -> DataFrame:
    """Descriptive statistics of every numeric column of every dataset."""
    counts, params = measured or column_parameters(obs)
    mode = modes_from_counts(counts, KEYS, "x")
    return (
        params.join(mode, KEYS)
        .select(
            "dataset_id",
            "column_name",
            "count",
            r4("mean").alias("mean"),
            r4("median").alias("median"),
            "mode",
            r4("std").alias("std"),
            r4("variance").alias("variance"),
            r4("min").alias("min"),
            r4("max").alias("max"),
            r4("q1").alias("q1"),
            r4("q3").alias("q3"),
            F.round(F.col("q3") - F.col("q1"), 4).alias("iqr"),
            r4("skewness").alias("skewness"),
            r4("kurtosis").alias("kurtosis"),
        )
    )


def missing_flags(obs: DataFrame) -> DataFrame:
    """Per dataset: rows and missing cells of each data column (one aggregate)."""
    return obs.groupBy("dataset_id").agg(
        F.count("*").alias("rows"),
        *[F.sum(is_missing(c).cast("long")).alias("m_" + c) for c in DATA_COLUMNS],
    )


def missing_summary(obs: DataFrame) -> DataFrame:
    """Per-column missing counts and shares plus totals, for columns with a missing value."""
    m = missing_flags(obs)
    total = sum((F.col("m_" + c) for c in DATA_COLUMNS), F.lit(0))
    per = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("m_" + c).alias("missing_count"))
                    for c in DATA_COLUMNS])
    cells = F.col("rows") * len(DATA_COLUMNS)
    return (
        m.select("dataset_id", "rows", total.alias("total_missing"), cells.alias("total_cells"), F.inline(per))
        .where(F.col("missing_count") > 0)
        .select(
            "dataset_id",
            "column_name",
            "missing_count",
            F.round(F.col("missing_count") / F.col("rows") * 100, 2).alias("missing_pct"),
            "total_missing",
            "total_cells",
            F.round(F.col("total_missing") / F.col("total_cells") * 100, 2).alias("total_pct"),
        )
    )


def corr_matrix(obs: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns per dataset.

    Each pair uses the rows where both values are present (pairwise complete).  The
    stable co-moment aggregates ``covar_pop``/``stddev_pop`` run on those rows, and
    ``try_divide`` yields NULL for a constant column instead of failing under ANSI mode.
    """
    x = {c: finite(F.col(c).cast("double")) for c in NUMERIC_COLUMNS}
    aggs = [F.count(x[c]).alias("n_" + c) for c in NUMERIC_COLUMNS]
    pairs = []
    for i, a in enumerate(NUMERIC_COLUMNS):
        for b in NUMERIC_COLUMNS[i:]:
            both = x[a].isNotNull() & x[b].isNotNull()
            xa, xb = F.when(both, x[a]), F.when(both, x[b])
            key = "{}__{}".format(a, b)
            aggs += [
                F.count(xa).alias("c_" + key),
                F.covar_pop(xa, xb).alias("cv_" + key),
                F.stddev_pop(xa).alias("sa_" + key),
                F.stddev_pop(xb).alias("sb_" + key),
            ]
            pairs.append((a, b, key))
    g = obs.groupBy("dataset_id").agg(*aggs)
    rows = []
    for a, b, key in pairs:
        r = F.when(
            F.col("c_" + key) >= 2,
            F.try_divide(F.col("cv_" + key), F.col("sa_" + key) * F.col("sb_" + key)),
        )
        r = F.when(F.col("sa_" + key) * F.col("sb_" + key) > 0, r)
        present = (F.col("n_" + a) > 0) & (F.col("n_" + b) > 0)
        for x_, y_ in {(a, b), (b, a)}:
            rows.append(F.struct(F.lit(x_).alias("x"), F.lit(y_).alias("y"), F.round(r, 4).alias("r"),
                                 present.alias("_present")))
    return g.select("dataset_id", F.inline(F.array(*rows))).where("_present").drop("_present")


def corr_high_pairs(corr: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Unordered pairs with ``|r| >= threshold`` ranked by strength within each dataset."""
    ix = F.array(*[F.lit(c) for c in NUMERIC_COLUMNS])
    pos_x = F.array_position(ix, F.col("x"))
    pos_y = F.array_position(ix, F.col("y"))
    strong = corr.where((pos_x < pos_y) & F.col("r").isNotNull() & (F.abs("r") >= threshold))
    w = Window.partitionBy("dataset_id").orderBy(F.abs("r").desc(), pos_x, pos_y)
    return strong.select("dataset_id", "x", "y", "r", F.row_number().over(w).cast("int").alias("pos"))


def _parameters(values: DataFrame, counts: DataFrame) -> DataFrame:
    params = moments(values).join(quartiles(counts), KEYS)
    iqr = F.col("q3") - F.col("q1")
    return params.withColumn("lower", F.col("q1") - 1.5 * iqr).withColumn("upper", F.col("q3") + 1.5 * iqr)


def column_parameters(obs: DataFrame) -> Measured:
    """Value counts and per-column parameters (moments, quartiles, IQR fences)."""
    values = numeric_values(obs)
    counts = value_counts(values, KEYS, "x")
    return counts, _parameters(values, counts)


def measured_columns(obs: DataFrame) -> Measured:
    """:func:`column_parameters`, written once for several analyses of the same ``obs``.

    The counts lie by dataset and column, a large one over several files."""
    values = numeric_values(obs)
    counts = materialize(value_counts(values, KEYS, "x").repartitionByRange(*KEYS, "x"))
    return counts, materialize(_parameters(values, counts))


def outliers_iqr(obs: DataFrame, measured: Measured | None = None) -> DataFrame:
    """Values outside the 1.5·IQR fences per numeric column."""
    counts, params = measured or column_parameters(obs)
    out = (F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))
    g = counts.join(params.select(*KEYS, "count", "lower", "upper"), KEYS).groupBy(*KEYS).agg(
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
        F.first("count").alias("n"),
        F.sum(F.when(out, F.col("_c")).otherwise(0)).alias("outlier_count"),
        F.min(F.when(out, F.col("x"))).alias("min_outlier"),
        F.max(F.when(out, F.col("x"))).alias("max_outlier"),
    )
    return g.select(
        *KEYS,
        F.round("lower", 4).alias("lower"),
        F.round("upper", 4).alias("upper"),
        F.col("outlier_count").cast("long").alias("outlier_count"),
        F.round(F.col("outlier_count") / F.col("n") * 100, 2).alias("outlier_pct"),
        "min_outlier",
        "max_outlier",
    )


def outliers_zscore(obs: DataFrame, limit: float = 3.0, measured: Measured | None = None) -> DataFrame:
    """Values whose population z-score exceeds ``limit`` in absolute value."""
    if measured:
        counts, m = measured
    else:
        values = numeric_values(obs)
        counts, m = value_counts(values, KEYS, "x"), moments(values)
    m = m.select(*KEYS, "count", "mean", "std_pop")
    z = F.try_divide(F.abs(F.col("x") - F.col("mean")), F.col("std_pop"))
    out = (F.col("std_pop") > 0) & (z > limit)
    g = counts.join(m, KEYS).groupBy(*KEYS).agg(
        F.first("count").alias("n"),
        F.sum(F.when(out, F.col("_c")).otherwise(0)).cast("long").alias("outlier_count"),
        F.min(F.when(out, F.col("x"))).alias("min_outlier"),
        F.max(F.when(out, F.col("x"))).alias("max_outlier"),
    )
    return g.select(
        *KEYS,
        "outlier_count",
        F.round(F.col("outlier_count") / F.col("n") * 100, 2).alias("outlier_pct"),
        "min_outlier",
        "max_outlier",
    )


def box_stats(obs: DataFrame, measured: Measured | None = None) -> DataFrame:
    """Quartiles, whisker ends and flier counts for box plots."""
    counts, params = measured or column_parameters(obs)
    inside_lo = F.col("x") >= F.col("lower")
    inside_hi = F.col("x") <= F.col("upper")
    g = counts.join(params.select(*KEYS, "q1", "median", "q3", "lower", "upper"), KEYS).groupBy(*KEYS).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside_lo, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside_hi, F.col("x"))).alias("whisker_high"),
        F.sum(F.when(~inside_lo | ~inside_hi, F.col("_c")).otherwise(0)).cast("long").alias("fliers"),
    )
    return g


def _bin_lower(b: Column) -> Column:
    return F.col("min") + (b - 1) * F.col("w")


def _bin_upper(b: Column) -> Column:
    return F.col("min") + b * F.col("w")


def histogram(obs: DataFrame, bins: int = 30, measured: Measured | None = None) -> DataFrame:
    """Equal-width bin counts on ``[min, max]`` for columns with two or more distinct values.

    A value's bin is computed from ``(x − min)/w`` and then corrected against the exact
    floating-point edges ``min + (bin−1)·w`` and ``min + bin·w``, so every value lands in
    the bin whose published edges contain it; the maximum goes to the last bin.
    """
    counts, params = measured or column_parameters(obs)
    p = params.where(F.col("min") < F.col("max")).select(
        *KEYS, "min", "max", ((F.col("max") - F.col("min")) / bins).alias("w")
    )
    b0 = F.least(F.greatest(F.floor((F.col("x") - F.col("min")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    b1 = F.when((F.col("x") < _bin_lower(b0)) & (b0 > 1), b0 - 1).when(
        (F.col("x") >= _bin_upper(b0)) & (b0 < bins), b0 + 1
    ).otherwise(b0)
    binned = (
        counts.join(p, KEYS)
        .withColumn("bin", b1.cast("int"))
        .groupBy(*KEYS, "bin")
        .agg(F.sum("_c").alias("count"))
    )
    spine = p.select(*KEYS, "min", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(binned, [*KEYS, "bin"], "left").select(
        *KEYS,
        "bin",
        _bin_lower(F.col("bin")).alias("lower"),
        _bin_upper(F.col("bin")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density(obs: DataFrame, points: int = 200, limit: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced x between min and max.

    Bandwidth h = s·n^(−1/5) (Scott's rule, s the sample deviation).  The curves of a
    dataset of up to ``limit`` rows are computed where its rows meet.  Larger ones are
    summed up batch by batch, and Spark adds the sums of each grid point.
    """
    numbers = obs.where(F.col("dataset_id").isNotNull()).select(
        "dataset_id", *[finite(F.col(c).cast("double")).alias(c) for c in NUMERIC_COLUMNS])
    schema = "dataset_id bigint, column_name string, point int, x double, density double"

    def whole(d: DataFrame) -> DataFrame:
        return d.groupBy("dataset_id").applyInArrow(lambda table: kernels.curves(table, NUMERIC_COLUMNS, points), schema)

    def split(d: DataFrame) -> DataFrame:
        values = numeric_values(d)
        p = moments(values).where((F.col("count") >= 3) & (F.col("min") < F.col("max"))).select(
            *KEYS, "min", "max", "count", (F.col("std") * F.pow(F.col("count").cast("double"), -0.2)).alias("h"))
        sums = values.join(F.broadcast(p), KEYS).select(*KEYS, "x", "min", "max", "h").mapInArrow(
            lambda batches: kernels.partial_sums(batches, points), "dataset_id bigint, column_name string, point int, k double")
        total = sums.groupBy(*KEYS, "point").agg(F.sum("k").alias("k")).join(F.broadcast(p), KEYS)
        return total.select(
            *KEYS,
            "point",
            (F.col("min") + F.col("point") * (F.col("max") - F.col("min")) / (points - 1)).alias("x"),
            (F.col("k") / (F.col("count") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
        )

    return by_size(numbers, ["dataset_id"], limit, whole, split)


def text_long(obs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Long frame ``(dataset_id, column_name, value)`` of non-null text values."""
    cols = columns or TEXT_COLUMNS
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return obs.select("dataset_id", F.inline(arr)).where(F.col("value").isNotNull())


def top_values(long: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Top ``k`` values per group by frequency, ties by value in code-point order.

    Frequencies come from a map-side combined aggregate; the ``row_number() <= k``
    filter lets Spark apply a partial group limit before the shuffle.
    """
    freq = long.groupBy(*keys, "value").agg(F.count("*").alias("freq"))
    w = Window.partitionBy(*keys).orderBy(F.col("freq").desc(), F.col("value"))
    return freq.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def categorical_freq(obs: DataFrame, k: int = 10) -> DataFrame:
    """Top values and distinct counts of the text columns of every dataset."""
    long = text_long(obs)
    distinct = long.groupBy(*KEYS, "value").agg(F.count("*").alias("freq"))
    uniq = distinct.groupBy(*KEYS).agg(F.count("*").alias("unique_count"))
    w = Window.partitionBy(*KEYS).orderBy(F.col("freq").desc(), F.col("value"))
    top = distinct.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(uniq, KEYS).select(*KEYS, "rank", "value", "freq", "unique_count")


def category_top(obs: DataFrame, k: int) -> DataFrame:
    """Top ``k`` category values per dataset: ``dataset_id, rank, value, count``."""
    long = obs.select("dataset_id", F.col("category").alias("value")).where(F.col("value").isNotNull())
    top = top_values(long, ["dataset_id"], k)
    return top.select("dataset_id", "rank", "value", F.col("freq").alias("count"))


def pie_shares(obs: DataFrame, k: int = 8) -> DataFrame:
    """Top ``k`` category values with their share of the shown total (1 decimal)."""
    top = category_top(obs, k)
    shown = top.groupBy("dataset_id").agg(F.sum("count").alias("_shown"))
    return top.join(shown, "dataset_id").select(
        "dataset_id", "rank", "value", "count", F.round(F.col("count") / F.col("_shown") * 100, 1).alias("share")
    )


def date_likeness(obs: DataFrame, sample: int = 100, share: float = 0.8) -> DataFrame:
    """Whether each dataset's ``obs_date`` holds dates.

    The first ``sample`` non-null values by ``row_no`` are tried; the column is date-like
    when at least ``share`` of them parse.  ``row_number() <= sample`` becomes a partial
    group limit, so a big dataset sends only ``sample`` rows per map task.
    """
    w = Window.partitionBy("dataset_id").orderBy("row_no", "obs_id")
    first = (
        obs.where(F.col("obs_date").isNotNull())
        .select("dataset_id", "obs_date", F.row_number().over(w).alias("_k"))
        .where(F.col("_k") <= sample)
    )
    g = first.groupBy("dataset_id").agg(
        F.count("*").alias("sampled"),
        F.sum(parsed_obs_date().isNotNull().cast("long")).alias("parsed"),
    )
    return g.select(
        "dataset_id", "sampled", "parsed", (F.col("parsed") >= share * F.col("sampled")).alias("date_like")
    )


def datasets_of(obs: DataFrame) -> DataFrame:
    """Distinct dataset ids present in the observations."""
    return obs.select("dataset_id").distinct()


def dataset_overview(obs: DataFrame) -> DataFrame:
    """Rows and column-type counts per dataset."""
    rows = obs.groupBy("dataset_id").agg(F.count("*").alias("rows"))
    dl = date_likeness(obs).select("dataset_id", "date_like")
    j = rows.join(dl, "dataset_id", "left")
    date_count = F.when(F.coalesce(F.col("date_like"), F.lit(False)), 1).otherwise(0)
    return j.select(
        "dataset_id",
        "rows",
        F.lit(len(DATA_COLUMNS)).alias("columns"),
        F.lit(len(NUMERIC_COLUMNS)).alias("numeric_count"),
        (F.lit(len(TEXT_COLUMNS)) - date_count).cast("int").alias("categorical_count"),
        date_count.cast("int").alias("date_count"),
        F.lit(1).alias("boolean_count"),
    )


def quality_score(obs: DataFrame) -> DataFrame:
    """Completeness, outlier term, score and grade per dataset.

    The outlier term counts the analysed numeric columns (those with a value), as the
    service always did.
    """
    m = missing_flags(obs)
    total = sum((F.col("m_" + c) for c in DATA_COLUMNS), F.lit(0))
    analysed = sum(
        (F.when(F.col("n_" + c) > 0, 1).otherwise(0) for c in NUMERIC_COLUMNS), F.lit(0)
    )
    counts = obs.groupBy("dataset_id").agg(
        *[F.count(finite(F.col(c).cast("double"))).alias("n_" + c) for c in NUMERIC_COLUMNS]
    )
    j = m.join(counts, "dataset_id")
    completeness = F.round(100 - total / (F.col("rows") * len(DATA_COLUMNS)) * 100, 1)
    outlier_score = F.round(F.greatest(F.lit(0.0), 100 - analysed / len(DATA_COLUMNS) * 100), 1)
    j = j.select("dataset_id", completeness.alias("completeness"), outlier_score.alias("outlier_score"))
    score = F.round(0.6 * F.col("completeness") + 0.4 * F.col("outlier_score"), 1)
    j = j.withColumn("score", score)
    grade = (
        F.when(F.col("score") >= 90, "A").when(F.col("score") >= 75, "B").when(F.col("score") >= 60, "C").otherwise("D")
    )
    return j.withColumn("grade", grade)


def feature_insights(
    stats: DataFrame, high_pairs: DataFrame, iqr: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Variance leaders, strong pairs, outlier-heavy columns and candidate targets."""
    order = _name_index(NUMERIC_COLUMNS)
    s = stats.where(F.col("variance") > 0).select("dataset_id", "column_name", "variance", order.alias("ix"))
    top_var = s.groupBy("dataset_id").agg(
        F.slice(
            F.transform(
                F.array_sort(F.collect_list(F.struct((-F.col("variance")).alias("k"), F.col("ix"), F.col("column_name")))),
                lambda e: e["column_name"],
            ),
            1,
            5,
        ).alias("top_variance"),
        F.slice(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col("ix"), F.col("column_name")))),
                        lambda e: e["column_name"]),
            1,
            5,
        ).alias("targets"),
    )
    hc = high_pairs.where(F.col("pos") <= 10).groupBy("dataset_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", F.concat_ws("~", "x", "y").alias("p")))), lambda e: e["p"]
        ).alias("high_corr")
    )
    oh = iqr.where(F.col("outlier_pct") > 5).select(
        "dataset_id", "column_name", "outlier_pct", order.alias("ix")
    ).groupBy("dataset_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("outlier_pct")).alias("k"), F.col("ix"), F.col("column_name")))),
            lambda e: e["column_name"],
        ).alias("outlier_heavy")
    )
    empty = F.array().cast("array<string>")
    return (
        datasets.join(top_var, "dataset_id", "left")
        .join(hc, "dataset_id", "left")
        .join(oh, "dataset_id", "left")
        .select(
            "dataset_id",
            F.coalesce("top_variance", empty).alias("top_variance"),
            F.coalesce("high_corr", empty).alias("high_corr"),
            F.coalesce("outlier_heavy", empty).alias("outlier_heavy"),
            F.coalesce("targets", empty).alias("targets"),
        )
    )


def missing_heatmap(obs: DataFrame, max_rows: int = 2000) -> DataFrame:
    """0/1 missing matrix on up to ``max_rows`` evenly spaced rows of each dataset.

    Rows are numbered 0..n−1 by ``row_no`` with the skew-safe position helper.  For
    n > max_rows, position p is chosen when some j in 0..max_rows−1 has
    ``floor(j·(n−1)/(max_rows−1)) = p``; that j is ``ceil(p·(max_rows−1)/(n−1))``, so the
    test is exact integer arithmetic per row.  Datasets without a missing cell are
    skipped.
    """
    from profcast.operators.ordering import positions

    # One bit for each column, so that the rows to order stay small.
    bits = sum((F.when(is_missing(c), 1 << i).otherwise(0) for i, c in enumerate(DATA_COLUMNS)), F.lit(0))
    flags = obs.select("dataset_id", "row_no", "obs_id", bits.alias("_bits"))
    any_missing = flags.groupBy("dataset_id").agg(F.max("_bits").alias("_any")).where(F.col("_any") > 0).select("dataset_id")
    flags = flags.join(any_missing, "dataset_id", "left_semi")
    pos = positions(flags, ["dataset_id"], ["row_no", "obs_id"], name="_p")
    m1 = max_rows - 1
    j = "((_p - 1) * {m1} + _n - 2) div (_n - 1)".format(m1=m1)
    chosen = F.expr(
        "CASE WHEN _n <= {mr} THEN true "
        "ELSE {j} <= {m1} AND ({j}) * (_n - 1) div {m1} = _p - 1 END".format(mr=max_rows, j=j, m1=m1)
    )
    pos = pos.where(chosen)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col("_bits").bitwiseAND(1 << i) != 0).alias("is_missing"))
                    for i, c in enumerate(DATA_COLUMNS)])
    return pos.select("dataset_id", "row_no", F.inline(arr))


def approx_profile(obs: DataFrame, rank_error: float = 0.001, distinct_rsd: float = 0.02) -> DataFrame:
    """Approximate quartiles and distinct counts for very large datasets.

    ``percentile_approx`` keeps a bounded quantile sketch per column and returns stored
    values whose rank is within ``rank_error·n`` of the exact rank;
    ``approx_count_distinct`` is a HyperLogLog++ sketch with relative standard deviation
    ``distinct_rsd``.  Both merge map-side, so a huge dataset costs bounded memory.
    Count, min and max are exact.
    """
    accuracy = int(round(1.0 / rank_error))
    g = numeric_values(obs).groupBy(*KEYS).agg(
        F.count("x").alias("count"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.approx_count_distinct("x", distinct_rsd).alias("distinct"),
    )
    return g.select(
        *KEYS, "count", "min", "max",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        F.col("distinct").cast("long").alias("distinct"),
    )


def outlier_summary(iqr: DataFrame) -> DataFrame:
    """Per dataset: total IQR outliers, affected columns and outliers per analysed
    column (total / analysed columns, 2 decimals)."""
    return iqr.groupBy("dataset_id").agg(
        F.sum("outlier_count").cast("long").alias("total_outliers"),
        F.count_if(F.col("outlier_count") > 0).cast("int").alias("affected_columns"),
        F.round(F.sum("outlier_count") / F.count("*"), 2).alias("outliers_per_column"),
    )
