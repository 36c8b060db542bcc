"""Preprocessing of uploaded datasets: fills, outlier clipping, encoding, scaling and
calendar parts, for all datasets at once.

Parameters (means, medians, quartiles, deviations, modes) are computed per
``(dataset_id, column_name)`` from distinct-value counts, gathered into one row per
dataset and joined back to the rows.  That join is keyed by ``dataset_id``: AQE
broadcasts the parameter table when its runtime size is small and splits a skewed
dataset partition of a shuffle join otherwise (``spark.sql.adaptive.skewJoin``).
Chained steps whose parameters depend on earlier steps (fill → clip → scale) derive
the later parameters from the adjusted value counts, not from another pass over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profcast.functions.columns import (
    COLUMN_TYPES,
    clip,
    DATA_COLUMNS,
    NUMERIC_COLUMNS,
    finite,
    is_missing,
)
from profcast.functions.dates import parsed_obs_date
from profcast.operators.ordering import (
    modes_from_counts,
    ordered_fill,
    positions,
    quantiles_from_counts,
    value_counts,
)
from profcast.operators.profile import KEYS, numeric_long
from profcast.session import materialize

MEDIAN = {"median": 0.5}
FENCES = {"q1": 0.25, "q3": 0.75}


def numeric_frame(obs: DataFrame) -> DataFrame:
    """``obs_id, dataset_id, row_no`` and the numeric columns as finite doubles."""
    extra = [c for c in ("row_no", "obs_date", "category") if c in obs.columns]
    return obs.select(
        "obs_id", "dataset_id", *extra, *[finite(F.col(c).cast("double")).alias(c) for c in NUMERIC_COLUMNS]
    )


def wide(params: DataFrame, fields: list[str]) -> DataFrame:
    """Long per-column parameters pivoted to one row per dataset (``<column>__<field>``)."""
    aggs = [
        F.max(F.when(F.col("column_name") == c, F.col(f))).alias("{}__{}".format(c, f))
        for c in NUMERIC_COLUMNS
        for f in fields
    ]
    return params.groupBy("dataset_id").agg(*aggs)


def _p(c: str, f: str) -> Column:
    return F.col("{}__{}".format(c, f))


def fill_drop(obs: DataFrame) -> DataFrame:
    """Rows whose ten data columns all hold a value."""
    complete = ~F.greatest(*[is_missing(c) for c in DATA_COLUMNS])
    return obs.where(complete).select("obs_id", "dataset_id", "row_no")


def _counts(obs: DataFrame) -> DataFrame:
    return value_counts(numeric_long(obs).where(F.col("x").isNotNull()), KEYS, "x")


def fill_mean(obs: DataFrame) -> DataFrame:
    """Missing numeric values replaced by the column mean of their dataset."""
    num = numeric_frame(obs)
    means = num.groupBy("dataset_id").agg(*[F.avg(c).alias("{}__mean".format(c)) for c in NUMERIC_COLUMNS])
    j = num.join(means, "dataset_id")
    return j.select(
        "obs_id", "dataset_id", *[F.coalesce(F.col(c), _p(c, "mean")).alias(c) for c in NUMERIC_COLUMNS]
    )


def medians(obs: DataFrame) -> DataFrame:
    """Exact median and count of present values per numeric column."""
    return quantiles_from_counts(_counts(obs), KEYS, "x", MEDIAN)


def fill_median(obs: DataFrame) -> DataFrame:
    """Missing numeric values replaced by the exact column median of their dataset."""
    num = numeric_frame(obs)
    med = wide(medians(obs), ["median"])
    j = num.join(med, "dataset_id", "left")
    return j.select(
        "obs_id", "dataset_id", *[F.coalesce(F.col(c), _p(c, "median")).alias(c) for c in NUMERIC_COLUMNS]
    )


def _typed_modes(obs: DataFrame, names: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in names])
    long = obs.select("dataset_id", F.inline(arr))
    return modes_from_counts(value_counts(long, KEYS, "v"), KEYS, "v")


def column_modes(obs: DataFrame) -> DataFrame:
    """Mode of every data column per dataset, one row per dataset (``<column>__mode``).

    Ties go to the smallest value: numbers by value, text by code point, false first.
    """
    clean = obs.select("dataset_id", *[
        (finite(c) if COLUMN_TYPES[c] == "double" else F.col(c)).alias(c) for c in DATA_COLUMNS
    ])
    groups: dict[str, list[str]] = {}
    for c in DATA_COLUMNS:
        groups.setdefault(COLUMN_TYPES[c], []).append(c)
    out = None
    for names in groups.values():
        m = _typed_modes(clean, names)
        w = m.groupBy("dataset_id").agg(
            *[F.max(F.when(F.col("column_name") == c, F.col("mode"))).alias(c + "__mode") for c in names]
        )
        out = w if out is None else out.join(w, "dataset_id", "full")
    return out


def fill_mode(obs: DataFrame) -> DataFrame:
    """Missing values of every data column replaced by the column's mode in the dataset."""
    modes = column_modes(obs)
    j = obs.join(modes, "dataset_id", "left")
    cols = []
    for c in DATA_COLUMNS:
        v = finite(c) if COLUMN_TYPES[c] == "double" else F.col(c)
        cols.append(F.coalesce(v, F.col(c + "__mode")).alias(c))
    return j.select("obs_id", "dataset_id", *cols)


def _clean_data(obs: DataFrame) -> DataFrame:
    return obs.select(
        "obs_id", "dataset_id", "row_no",
        *[(finite(c) if COLUMN_TYPES[c] == "double" else F.col(c)).alias(c) for c in DATA_COLUMNS],
    )


def fill_ffill(obs: DataFrame) -> DataFrame:
    """Missing values replaced by the last earlier value of the column in file order."""
    filled = ordered_fill(_clean_data(obs), ["dataset_id"], ["row_no", "obs_id"], DATA_COLUMNS, "forward")
    return filled.select("obs_id", "dataset_id", *DATA_COLUMNS)


def fill_bfill(obs: DataFrame) -> DataFrame:
    """Missing values replaced by the next later value of the column in file order."""
    filled = ordered_fill(_clean_data(obs), ["dataset_id"], ["row_no", "obs_id"], DATA_COLUMNS, "backward")
    return filled.select("obs_id", "dataset_id", *DATA_COLUMNS)


def fill_report(obs: DataFrame) -> DataFrame:
    """Missing cells before and after each fill method, per dataset.

    The figures follow from per-column aggregates, without running the fills: a mean,
    median or mode fill leaves only all-missing columns missing (mean and median touch
    numeric columns only); a forward fill leaves the missing cells before a column's
    first value, a backward fill those after its last value; a drop leaves none.
    """
    base = obs.select("dataset_id", "row_no", *[is_missing(c).alias("m_" + c) for c in DATA_COLUMNS])
    bounds = base.groupBy("dataset_id").agg(
        F.count("*").alias("rows"),
        *[F.sum(F.col("m_" + c).cast("long")).alias("n_" + c) for c in DATA_COLUMNS],
        *[F.min(F.when(~F.col("m_" + c), F.col("row_no"))).alias("first_" + c) for c in DATA_COLUMNS],
        *[F.max(F.when(~F.col("m_" + c), F.col("row_no"))).alias("last_" + c) for c in DATA_COLUMNS],
    )
    edges = base.join(bounds.select("dataset_id", *[F.col(p + c) for p in ("first_", "last_") for c in DATA_COLUMNS]),
                      "dataset_id").groupBy("dataset_id").agg(
        *[F.sum((F.col("m_" + c) & (F.col("first_" + c).isNull() | (F.col("row_no") < F.col("first_" + c))))
                .cast("long")).alias("lead_" + c) for c in DATA_COLUMNS],
        *[F.sum((F.col("m_" + c) & (F.col("last_" + c).isNull() | (F.col("row_no") > F.col("last_" + c))))
                .cast("long")).alias("trail_" + c) for c in DATA_COLUMNS],
    )
    j = bounds.join(edges, "dataset_id")

    def total(exprs: list[Column]) -> Column:
        return sum(exprs, F.lit(0)).cast("long")

    all_missing = {c: F.when(F.col("n_" + c) == F.col("rows"), F.col("rows")).otherwise(0) for c in DATA_COLUMNS}
    before = total([F.col("n_" + c) for c in DATA_COLUMNS])
    numeric_fill = total(
        [all_missing[c] if c in NUMERIC_COLUMNS else F.col("n_" + c) for c in DATA_COLUMNS]
    )
    methods = F.array(
        F.struct(F.lit("drop").alias("method"), F.lit(0).cast("long").alias("after")),
        F.struct(F.lit("mean").alias("method"), numeric_fill.alias("after")),
        F.struct(F.lit("median").alias("method"), numeric_fill.alias("after")),
        F.struct(F.lit("mode").alias("method"), total([all_missing[c] for c in DATA_COLUMNS]).alias("after")),
        F.struct(F.lit("ffill").alias("method"), total([F.col("lead_" + c) for c in DATA_COLUMNS]).alias("after")),
        F.struct(F.lit("bfill").alias("method"), total([F.col("trail_" + c) for c in DATA_COLUMNS]).alias("after")),
    )
    return j.select("dataset_id", before.alias("before"), F.inline(methods)).select(
        "dataset_id", "method", "before", "after", (F.col("before") - F.col("after")).alias("removed")
    )


def zscore_params(obs: DataFrame, limit: float = 3.0) -> DataFrame:
    """Per column: mean, population and sample deviation and the number of |z| > limit."""
    long = numeric_long(obs).where(F.col("x").isNotNull())
    m = long.groupBy(*KEYS).agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd_pop"), F.stddev_samp("x").alias("sd")
    )
    counts = value_counts(long, KEYS, "x")
    z = F.try_divide(F.abs(F.col("x") - F.col("mean")), F.col("sd_pop"))
    det = counts.join(m, KEYS).groupBy(*KEYS).agg(
        F.sum(F.when((F.col("sd_pop") > 0) & (z > limit), F.col("_c")).otherwise(0)).alias("detected")
    )
    return m.join(det, KEYS)


def cap_zscore(obs: DataFrame, limit: float = 3.0) -> DataFrame:
    """Clip to mean ± limit·(sample deviation) the columns where some |z| > limit."""
    num = numeric_frame(obs)
    p = wide(zscore_params(obs, limit), ["mean", "sd", "detected"])
    j = num.join(p, "dataset_id", "left")
    cols = []
    for c in NUMERIC_COLUMNS:
        lo = _p(c, "mean") - limit * _p(c, "sd")
        hi = _p(c, "mean") + limit * _p(c, "sd")
        clipped = clip(F.col(c), lo, hi)
        cols.append(F.when(F.coalesce(_p(c, "detected"), F.lit(0)) > 0, clipped).otherwise(F.col(c)).alias(c))
    return j.select("obs_id", "dataset_id", *cols)


def scale_minmax(obs: DataFrame) -> DataFrame:
    """(x − min)/(max − min) per numeric column with min < max; others unchanged."""
    num = numeric_frame(obs)
    p = num.groupBy("dataset_id").agg(
        *[F.min(c).alias(c + "__min") for c in NUMERIC_COLUMNS],
        *[F.max(c).alias(c + "__max") for c in NUMERIC_COLUMNS],
    )
    j = num.join(p, "dataset_id")
    cols = []
    for c in NUMERIC_COLUMNS:
        lo, hi = _p(c, "min"), _p(c, "max")
        cols.append(F.when(lo < hi, (F.col(c) - lo) / (hi - lo)).otherwise(F.col(c)).alias(c))
    return j.select("obs_id", "dataset_id", *cols)


def scale_robust(obs: DataFrame) -> DataFrame:
    """(x − median)/(q3 − q1) per numeric column with a positive IQR; others unchanged."""
    num = numeric_frame(obs)
    q = quantiles_from_counts(_counts(obs), KEYS, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    p = wide(q, ["q1", "median", "q3"])
    j = num.join(p, "dataset_id", "left")
    cols = []
    for c in NUMERIC_COLUMNS:
        iqr = _p(c, "q3") - _p(c, "q1")
        cols.append(F.when(iqr > 0, (F.col(c) - _p(c, "median")) / iqr).otherwise(F.col(c)).alias(c))
    return j.select("obs_id", "dataset_id", *cols)


def onehot_values(obs: DataFrame) -> DataFrame:
    """Category values that get an indicator: distinct values of a dataset in code-point
    order without the first, as ``dataset_id, value``."""
    d = obs.where(F.col("category").isNotNull()).select("dataset_id", F.col("category").alias("value")).distinct()
    firsts = d.groupBy("dataset_id").agg(F.min("value").alias("_first"))
    return d.join(firsts, "dataset_id").where(F.col("value") != F.col("_first")).select("dataset_id", "value")


def encode_onehot(obs: DataFrame) -> DataFrame:
    """Long one-hot indicators: one row per observation and remaining category value."""
    vals = onehot_values(obs)
    rows = obs.select("obs_id", "dataset_id", "category")
    return rows.join(vals, "dataset_id").select(
        "obs_id",
        "dataset_id",
        F.concat(F.lit("category_"), F.col("value")).alias("column_name"),
        F.coalesce(F.col("category") == F.col("value"), F.lit(False)).alias("flag"),
    )


def category_codes(obs: DataFrame) -> DataFrame:
    """0-based code of each category text per dataset by first appearance (row_no).

    NULL counts as the text ``nan``.  Returns ``dataset_id, _cat, category_code``.
    """
    cat = F.coalesce(F.col("category"), F.lit("nan"))
    firsts = obs.groupBy("dataset_id", cat.alias("_cat")).agg(F.min("row_no").alias("_first"))
    # Written once: the texts of a dataset are counted before they are numbered.
    pos = positions(materialize(firsts), ["dataset_id"], ["_first", "_cat"], name="_pos")
    return pos.select("dataset_id", "_cat", (F.col("_pos") - 1).cast("int").alias("category_code"))


def calendar_parts(ts: Column, prefix: str) -> list[Column]:
    """Year, month, day, ISO week, quarter and weekday (Monday 0) of a timestamp."""
    return [
        F.year(ts).alias(prefix + "year"),
        F.month(ts).alias(prefix + "month"),
        F.dayofmonth(ts).alias(prefix + "day"),
        F.weekofyear(ts).alias(prefix + "week"),
        F.quarter(ts).alias(prefix + "quarter"),
        F.weekday(ts).alias(prefix + "weekday"),
    ]


def auto_parameters(obs: DataFrame) -> DataFrame:
    """Per dataset and numeric column: median fill value, IQR fences of the filled data,
    mean and sample deviation of the clipped data, and which steps apply.

    Filled value counts are the original counts plus the missing count at the median;
    clipped moments are weighted sums over the filled distinct values.  The sum of squares is taken
    around the median, which is never more than one deviation from the mean, and then moved
    to the mean, so that one pass gives both without losing digits.
    """
    # Value counts, sizes and medians feed several parameter steps; each is written once.
    counts = materialize(value_counts(numeric_long(obs).where(F.col("x").isNotNull()), KEYS, "x"))
    rows = materialize(obs.groupBy("dataset_id").agg(F.count("*").alias("rows")))
    # A column has no more values than its dataset has rows, also when it is filled.
    most = rows.agg(F.max("rows")).first()[0] or 0
    med = quantiles_from_counts(counts, KEYS, "x", MEDIAN, most=most).join(rows, "dataset_id")
    med = materialize(med.select(*KEYS, "median", (F.col("rows") - F.col("n")).alias("missing")))
    extra = med.where(F.col("missing") > 0).select(*KEYS, F.col("median").alias("x"), F.col("missing").alias("_c"))
    filled = materialize(counts.unionByName(extra).groupBy(*KEYS, "x").agg(F.sum("_c").alias("_c")))
    fences = quantiles_from_counts(filled, KEYS, "x", FENCES, most=most)
    iqr = F.col("q3") - F.col("q1")
    fences = fences.join(med, KEYS).select(
        *KEYS,
        "median",
        F.col("n").alias("filled_n"),
        F.when(F.col("n") >= 4, F.col("q1") - 1.5 * iqr).alias("lower"),
        F.when(F.col("n") >= 4, F.col("q3") + 1.5 * iqr).alias("upper"),
    )
    clipped = filled.join(fences, KEYS).withColumn(
        "xc", F.when(F.col("lower").isNotNull(), clip(F.col("x"), F.col("lower"), F.col("upper"))).otherwise(F.col("x"))
    )
    away = F.col("xc") - F.col("median")
    sums = clipped.groupBy(*KEYS).agg(
        *[F.first(c).alias(c) for c in ("median", "filled_n", "lower", "upper")],
        (F.sum(F.col("_c") * F.col("xc")) / F.sum("_c")).alias("mean"),
        (F.min("xc") < F.max("xc")).alias("varies"),
        F.sum(F.col("_c") * away).alias("s1"),
        F.sum(F.col("_c") * away * away).alias("s2"),
    )
    # A constant column has deviation exactly 0; the weighted sum may leave rounding noise.
    n = F.col("filled_n")
    sd = F.when((n >= 2) & F.col("varies"), F.sqrt((F.col("s2") - F.col("s1") * F.col("s1") / n) / (n - 1)))
    return sums.withColumn("std", sd).select(
        *KEYS, "median", "filled_n", "lower", "upper", "mean", "std", (F.col("std").isNotNull() & (F.col("std") > 0)).alias("scaled"))


def scale_params(obs: DataFrame) -> DataFrame:
    """Mean and sample deviation used by the automatic scaling, for scaled columns."""
    p = auto_parameters(obs)
    return p.where("scaled").select(*KEYS, F.round("mean", 4).alias("mean"), F.round("std", 4).alias("std"))


def auto_preprocess(obs: DataFrame) -> DataFrame:
    """Median fill → IQR clip → category codes → standard scaling → calendar parts."""
    num = numeric_frame(obs)
    p = wide(auto_parameters(obs), ["median", "lower", "upper", "mean", "std", "scaled"])
    codes = category_codes(obs)
    j = num.join(p, "dataset_id", "left")
    cols = []
    for c in NUMERIC_COLUMNS:
        x = F.coalesce(F.col(c), _p(c, "median"))
        x = F.when(_p(c, "lower").isNotNull(), clip(x, _p(c, "lower"), _p(c, "upper"))).otherwise(x)
        x = F.when(F.coalesce(_p(c, "scaled"), F.lit(False)), (x - _p(c, "mean")) / _p(c, "std")).otherwise(x)
        cols.append(x.alias(c))
    j = j.select("obs_id", "dataset_id", "obs_date", F.coalesce(F.col("category"), F.lit("nan")).alias("_cat"), *cols)
    j = j.join(codes, ["dataset_id", "_cat"], "left")
    ts = parsed_obs_date()
    return j.select(
        "obs_id", "dataset_id", *NUMERIC_COLUMNS, "category_code", *calendar_parts(ts, "obs_")
    )


FILL_METHODS = ["none", "drop", "mean", "median", "mode", "ffill", "bfill"]
OUTLIER_METHODS = ["none", "iqr", "zscore"]
ENCODINGS = ["none", "label", "onehot"]
SCALINGS = ["none", "standard", "minmax", "robust"]


def working_frame(obs: DataFrame) -> DataFrame:
    """All data columns with numeric columns as finite doubles (missing = NULL)."""
    return obs.select(
        "obs_id", "dataset_id", "row_no",
        *[(finite(F.col(c).cast("double")) if c in NUMERIC_COLUMNS else F.col(c)).alias(c) for c in DATA_COLUMNS],
    )


def _with_params(frame: DataFrame, params: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replaces columns by expressions over per-dataset parameters (joined by dataset).

    The parameters go to the rows: a shuffle by dataset would bring all rows to one task."""
    j = frame.join(F.broadcast(params), "dataset_id", "left")
    return j.withColumns(exprs).select(*frame.columns)


def _quantile_params(frame: DataFrame, probs: dict[str, float]) -> DataFrame:
    q = quantiles_from_counts(_counts(frame), KEYS, "x", probs)
    return wide(q, [*probs, "n"])


def preprocess(
    obs: DataFrame,
    fill: str = "median",
    outliers: str = "iqr",
    encoding: str = "label",
    scaling: str = "standard",
    date_features: bool = True,
) -> DataFrame:
    """Configurable cleaning in the fixed order fill → outliers → encoding → scaling →
    date features.  Every step takes its parameters from the output of the step before.

    One-hot encoding turns the category values into a map ``category_<value>`` →
    indicator (map keys keep case, which column names cannot).  Every row has an entry for
    each value of the data at hand, so it is meant for one dataset.
    """
    for value, allowed in ((fill, FILL_METHODS), (outliers, OUTLIER_METHODS), (encoding, ENCODINGS), (scaling, SCALINGS)):
        if value not in allowed:
            raise ValueError("{} is not one of {}".format(value, allowed))
    w = working_frame(obs)
    if fill == "drop":
        w = w.where(~F.greatest(*[F.col(c).isNull() for c in DATA_COLUMNS]))
    elif fill == "mean":
        means = w.groupBy("dataset_id").agg(*[F.avg(c).alias(c + "__mean") for c in NUMERIC_COLUMNS])
        w = _with_params(w, means, {c: F.coalesce(F.col(c), _p(c, "mean")) for c in NUMERIC_COLUMNS})
    elif fill == "median":
        med = _quantile_params(w, MEDIAN)
        w = _with_params(w, med, {c: F.coalesce(F.col(c), _p(c, "median")) for c in NUMERIC_COLUMNS})
    elif fill == "mode":
        modes = column_modes(w)
        w = _with_params(w, modes, {c: F.coalesce(F.col(c), F.col(c + "__mode")) for c in DATA_COLUMNS})
    elif fill in ("ffill", "bfill"):
        direction = "forward" if fill == "ffill" else "backward"
        w = ordered_fill(w, ["dataset_id"], ["row_no", "obs_id"], DATA_COLUMNS, direction).select(*w.columns)
    if outliers == "iqr":
        q = _quantile_params(w, FENCES)
        exprs = {}
        for c in NUMERIC_COLUMNS:
            iqr = _p(c, "q3") - _p(c, "q1")
            lo, hi = _p(c, "q1") - 1.5 * iqr, _p(c, "q3") + 1.5 * iqr
            exprs[c] = F.when(_p(c, "n") >= 4, clip(F.col(c), lo, hi)).otherwise(F.col(c))
        w = _with_params(w, q, exprs)
    elif outliers == "zscore":
        z = wide(zscore_params(w), ["mean", "sd", "detected"])
        exprs = {
            c: F.when(F.coalesce(_p(c, "detected"), F.lit(0)) > 0,
                      clip(F.col(c), _p(c, "mean") - 3 * _p(c, "sd"), _p(c, "mean") + 3 * _p(c, "sd")))
            .otherwise(F.col(c))
            for c in NUMERIC_COLUMNS
        }
        w = _with_params(w, z, exprs)
    if encoding == "label":
        codes = category_codes(w)
        w = w.withColumn("_cat", F.coalesce(F.col("category"), F.lit("nan"))).join(codes, ["dataset_id", "_cat"], "left")
        w = w.drop("_cat", "category")
    elif encoding == "onehot":
        names = onehot_values(w).select("value").distinct().agg(F.sort_array(F.collect_list("value")).alias("_values"))
        flags = F.map_from_arrays(
            F.transform("_values", lambda v: F.concat(F.lit("category_"), v)),
            F.transform("_values", lambda v: F.coalesce(F.col("category") == v, F.lit(False))),
        )
        w = w.crossJoin(F.broadcast(names)).select(*[c for c in w.columns if c != "category"], flags.alias("category_onehot"))
    if scaling == "standard":
        s = w.groupBy("dataset_id").agg(
            *[F.avg(c).alias(c + "__mean") for c in NUMERIC_COLUMNS],
            *[F.stddev_samp(c).alias(c + "__sd") for c in NUMERIC_COLUMNS],
        )
        w = _with_params(w, s, {c: F.when(_p(c, "sd") > 0, (F.col(c) - _p(c, "mean")) / _p(c, "sd")).otherwise(F.col(c))
                                for c in NUMERIC_COLUMNS})
    elif scaling == "minmax":
        s = w.groupBy("dataset_id").agg(*[F.min(c).alias(c + "__min") for c in NUMERIC_COLUMNS],
                                        *[F.max(c).alias(c + "__max") for c in NUMERIC_COLUMNS])
        w = _with_params(w, s, {c: F.when(_p(c, "min") < _p(c, "max"), (F.col(c) - _p(c, "min")) / (_p(c, "max") - _p(c, "min")))
                                .otherwise(F.col(c)) for c in NUMERIC_COLUMNS})
    elif scaling == "robust":
        q = _quantile_params(w, {"q1": 0.25, "median": 0.5, "q3": 0.75})
        w = _with_params(w, q, {c: F.when(_p(c, "q3") - _p(c, "q1") > 0, (F.col(c) - _p(c, "median")) / (_p(c, "q3") - _p(c, "q1")))
                                .otherwise(F.col(c)) for c in NUMERIC_COLUMNS})
    if date_features:
        w = w.select("*", *calendar_parts(parsed_obs_date(), "obs_"))
    return w


def cap_iqr(obs: DataFrame) -> DataFrame:
    """Numeric columns with at least 4 values clipped to their 1.5·IQR fences."""
    num = numeric_frame(obs)
    q = quantiles_from_counts(_counts(obs), KEYS, "x", FENCES)
    p = wide(q, ["q1", "q3", "n"])
    j = num.join(p, "dataset_id", "left")
    cols = []
    for c in NUMERIC_COLUMNS:
        iqr = _p(c, "q3") - _p(c, "q1")
        clipped = clip(F.col(c), _p(c, "q1") - 1.5 * iqr, _p(c, "q3") + 1.5 * iqr)
        cols.append(F.when(_p(c, "n") >= 4, clipped).otherwise(F.col(c)).alias(c))
    return j.select("obs_id", "dataset_id", *cols)


def encode_label(obs: DataFrame) -> DataFrame:
    """Category codes by first appearance in file order (NULL counts as ``nan``)."""
    codes = category_codes(obs)
    rows = obs.select("obs_id", "dataset_id", F.coalesce(F.col("category"), F.lit("nan")).alias("_cat"))
    return rows.join(codes, ["dataset_id", "_cat"], "left").select("obs_id", "dataset_id", "category_code")


def scale_standard(obs: DataFrame) -> DataFrame:
    """(x − mean)/(sample deviation) per numeric column with 2+ values and a non-zero
    deviation; other columns unchanged."""
    num = numeric_frame(obs)
    s = num.groupBy("dataset_id").agg(
        *[F.avg(c).alias(c + "__mean") for c in NUMERIC_COLUMNS], *[F.stddev_samp(c).alias(c + "__sd") for c in NUMERIC_COLUMNS]
    )
    j = num.join(s, "dataset_id")
    cols = [F.when(_p(c, "sd") > 0, (F.col(c) - _p(c, "mean")) / _p(c, "sd")).otherwise(F.col(c)).alias(c) for c in NUMERIC_COLUMNS]
    return j.select("obs_id", "dataset_id", *cols)
