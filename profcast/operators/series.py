"""Time series of uploaded datasets: detection of the date column and target, series
building, hold-out split, future periods, frequency inference and chart series.

A series is one ``(dataset_id, series_code)``; its points are the rows whose
``obs_date`` parses and whose ``sales`` is finite.  Positions within a series come
from the skew-safe position helper, so one very long series does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profcast.functions.columns import NUMERIC_COLUMNS, TEXT_COLUMNS, finite
from profcast.functions.dates import parse_date_text, parsed_obs_date
from profcast.operators.ordering import positions
from profcast.operators.profile import date_likeness
from profcast.session import materialize

SERIES = ["dataset_id", "series_code"]
MIN_POINTS = 10


def points(obs: DataFrame, target: str = "sales", date_column: str | None = "obs_date", more: Sequence[Column] = ()) -> DataFrame:
    """Points of every series: ``dataset_id, series_code, obs_id, row_no, t, y`` and ``more``.

    A point has a finite ``target`` value and a date in ``date_column``, a text or a number
    since 1970 whose unit follows from the dataset's mean.  Without a date column ``t`` is
    NULL and the file order (row_no) orders the points.
    """
    if not date_column:
        t = F.lit(None).cast("timestamp")
    elif date_column in TEXT_COLUMNS:
        t = parse_date_text(F.col(date_column))
    else:
        number = finite(F.col(date_column).cast("double"))
        obs = obs.join(obs.groupBy("dataset_id").agg(F.abs(F.avg(number)).alias("_mean")), "dataset_id")
        t = _epoch_time(number, F.col("_mean"))
    p = obs.select(
        "dataset_id", "series_code", "obs_id", "row_no", t.alias("t"), finite(F.col(target).cast("double")).alias("y"), *more,
    )
    keep = F.col("y").isNotNull() & (F.col("t").isNotNull() if date_column else F.lit(True))
    return p.where(keep)


def numbered_points(obs: DataFrame, target: str = "sales", date_column: str | None = "obs_date", more: Sequence[Column] = ()) -> DataFrame:
    """Points numbered ``pos`` 1..n by time (ties by row_no) with the series size ``n``."""
    pos = positions(points(obs, target, date_column, more), SERIES, ["t", "row_no", "obs_id"], name="pos")
    return pos.withColumnRenamed("_n", "n")


def build_series(obs: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Points of every series with at least ``min_points`` points, in time order."""
    return numbered_points(obs).where(F.col("n") >= min_points).select(*SERIES, "pos", "t", "y", "n")


def series_status(obs: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Every series with its point count and whether it can be forecast, with a reason."""
    counts = points(obs).groupBy(*SERIES).agg(F.count("*").alias("points"))
    allser = obs.select(*SERIES).distinct()
    j = allser.join(counts, SERIES, "left").withColumn("points", F.coalesce("points", F.lit(0)).cast("long"))
    ok = F.col("points") >= min_points
    reason = F.when(~ok, F.format_string("only %d dated points; at least %d are needed", F.col("points"), F.lit(min_points)))
    return j.select(*SERIES, "points", F.when(ok, "ok").otherwise("failed").alias("status"), reason.alias("reason"))


def refit_plan(obs: DataFrame, model_runs: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Which series the next forecasting run should fit: ``new`` ones without a successful
    run, and ``stale`` ones with points that arrived after their last one.

    ``obs`` holds every observation once, at its first ``ingested_at``.
    """
    last = model_runs.where(F.col("status") == "success").groupBy(*SERIES).agg(F.max("created_at").alias("forecast_at"))
    dated = obs.where(parsed_obs_date().isNotNull() & finite("sales").isNotNull()).select(*SERIES, "ingested_at")
    later = F.col("forecast_at").isNull() | (F.col("ingested_at") > F.col("forecast_at"))
    counts = dated.join(last, SERIES, "left").groupBy(*SERIES).agg(
        F.count("*").alias("points"), F.max("forecast_at").alias("forecast_at"), F.sum(later.cast("long")).alias("new_points"))
    state = F.when(F.col("forecast_at").isNull(), "new").when(F.col("new_points") > 0, "stale").otherwise("current")
    return counts.where(F.col("points") >= min_points).withColumn("state", state)


def split_cut(n: Column, ratio: float) -> Column:
    """Train size: floor(n·(1 − ratio)) in double arithmetic, moved back by 2 when fewer
    than 2 test points would remain."""
    cut = F.floor(n.cast("double") * (1.0 - ratio)).cast("long")
    return F.when(n - cut < 2, cut - 2).otherwise(cut)


def train_test_split(series: DataFrame, ratio: float = 0.2) -> DataFrame:
    """Chronological split label of every point: ``train`` up to the cut, then ``test``."""
    cut = split_cut(F.col("n"), ratio)
    return series.select(*SERIES, "pos", F.when(F.col("pos") <= cut, "train").otherwise("test").alias("split"))


def future_dates(series: DataFrame, horizon: int = 30) -> DataFrame:
    """The ``horizon`` days after the last point of each series."""
    if horizon not in (7, 30, 90, 180, 365):
        raise ValueError("horizon must be one of 7, 30, 90, 180, 365")
    last = series.groupBy(*SERIES).agg(F.max("t").alias("_last"))
    steps = last.select(*SERIES, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*SERIES, F.col("step").cast("int").alias("step"),
                        F.expr("timestampadd(DAY, step, _last)").alias("t"))


def ts_overview(obs: DataFrame) -> DataFrame:
    """Points, first and last date and a status for every series of the observations."""
    agg = points(obs).groupBy(*SERIES).agg(
        F.count("*").alias("points"), F.min("t").alias("date_min"), F.max("t").alias("date_max")
    )
    allser = obs.select(*SERIES).distinct()
    j = allser.join(agg, SERIES, "left").withColumn("points", F.coalesce("points", F.lit(0)).cast("long"))
    return j.select(
        *SERIES, "points", "date_min", "date_max",
        F.when(F.col("points") < 4, "too_few_points").otherwise("ok").alias("status"),
    )


def _step_label(d: Column) -> Column:
    """Pandas-style frequency alias of a constant step given in microseconds."""
    day, hour, minute, sec = 86_400_000_000, 3_600_000_000, 60_000_000, 1_000_000

    def label(unit: int, single: str, suffix: str) -> Column:
        k = (d / unit).cast("long")
        return F.when(k == 1, F.lit(single)).otherwise(F.concat(k.cast("string"), F.lit(suffix)))

    days = (d / day).cast("long")
    return (
        F.when(d % day == 0, F.when(days == 1, "D").when(days == 7, "W").otherwise(F.concat(days.cast("string"), F.lit("D"))))
        .when(d % hour == 0, label(hour, "h", "h"))
        .when(d % minute == 0, label(minute, "min", "min"))
        .otherwise(label(sec, "s", "s"))
    )


def ts_frequency(obs: DataFrame) -> DataFrame:
    """Regular sampling frequency of each series, or ``Irregular``.

    Sorted timestamps have one common difference d exactly when they are distinct, span
    ``(max − min) = d·(n − 1)`` and every timestamp sits on the grid ``min + k·d``;
    checking that needs two aggregates and no ordering of the rows.
    """
    us = F.unix_micros("t")
    per_t = points(obs).groupBy(*SERIES, us.alias("u")).agg(F.count("*").alias("_c"))
    s = per_t.groupBy(*SERIES).agg(
        F.sum("_c").alias("n"), F.count("*").alias("distinct"), F.min("u").alias("lo"), F.max("u").alias("hi")
    )
    span = F.col("hi") - F.col("lo")
    s = s.withColumn(
        "d", F.when((F.col("n") >= 3) & (F.col("distinct") == F.col("n")) & (span % (F.col("n") - 1) == 0),
                    span / (F.col("n") - 1)).cast("long")
    )
    cand = s.where(F.col("d") > 0)
    on_grid = per_t.join(cand.select(*SERIES, "lo", "d"), SERIES).groupBy(*SERIES).agg(
        F.bool_and((F.col("u") - F.col("lo")) % F.col("d") == 0).alias("regular")
    )
    allser = obs.select(*SERIES).distinct()
    j = allser.join(s.select(*SERIES, "d"), SERIES, "left").join(on_grid, SERIES, "left")
    freq = F.when(F.coalesce(F.col("regular"), F.lit(False)), _step_label(F.col("d"))).otherwise("Irregular")
    return j.select(*SERIES, freq.alias("frequency"))


def series_catalog(obs: DataFrame, ratio: float = 0.2, min_points: int = MIN_POINTS) -> DataFrame:
    """Points, span, frequency, forecastability and test size of every series."""
    ov = ts_overview(obs)
    fr = ts_frequency(obs)
    ok = F.col("points") >= min_points
    return ov.join(fr, SERIES).select(
        *SERIES, "points", "date_min", "date_max", "frequency", ok.alias("forecastable"),
        F.when(ok, F.col("points") - split_cut(F.col("points"), ratio)).cast("long").alias("test_points"),
    )


def trend_series(obs: DataFrame) -> DataFrame:
    """Dated sales points of series with at least two points, in time order."""
    return numbered_points(obs).where(F.col("n") >= 2).select(*SERIES, "pos", "t", "y")


def rolling_avg(obs: DataFrame, width: int = 7, block: int = 100_000) -> DataFrame:
    """Trailing mean of the last ``width`` points of series with at least ``width`` points.

    The window runs per (series, block of ``block`` positions); the last ``width − 1``
    points of each block are copied into the next block as context, so blocks are
    independent and bounded in size however long a series is.
    """
    p = numbered_points(obs).where(F.col("n") >= width).select(*SERIES, "pos", "t", "y")
    blk = ((F.col("pos") - 1) / block).cast("long")
    own = p.withColumn("_blk", blk).withColumn("_ctx", F.lit(False))
    ctx = p.where((F.col("pos") - 1) % block >= block - (width - 1)).withColumn("_blk", blk + 1).withColumn(
        "_ctx", F.lit(True)
    )
    w = Window.partitionBy(*SERIES, "_blk").orderBy("pos").rowsBetween(-(width - 1), 0)
    r = own.unionByName(ctx).withColumn("rolling", F.avg("y").over(w))
    return r.where(~F.col("_ctx")).select(*SERIES, "pos", "t", "y", "rolling")


def calendar_features(obs: DataFrame) -> DataFrame:
    """Calendar features of each observation's parsed date (NULL when unparsed)."""
    ts = parsed_obs_date()
    dow = F.weekday(ts)
    return obs.select(
        "obs_id", "dataset_id",
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        dow.alias("dayofweek"), F.quarter(ts).alias("quarter"), F.dayofyear(ts).alias("dayofyear"),
        F.weekofyear(ts).alias("weekofyear"), (dow >= 5).alias("is_weekend"),
    )


def datetime_coerce(obs: DataFrame) -> DataFrame:
    """Parsed UTC timestamp of each row when its dataset's dates are recognised."""
    dl = date_likeness(obs).select("dataset_id", "date_like")
    j = obs.select("obs_id", "dataset_id", "obs_date").join(dl, "dataset_id", "left")
    return j.select("obs_id", "dataset_id", F.when(F.col("date_like"), parsed_obs_date()).alias("obs_ts"))


# Bounds of a representable nanosecond timestamp, in seconds (years 1677 to 2262).
_MIN_EPOCH_S = -9_223_372_036.854775
_MAX_EPOCH_S = 9_223_372_036.854775


def _epoch_seconds(x: Column, mean_abs: Column) -> Column:
    """Value converted to seconds with the unit chosen by the magnitude of the mean."""
    scale = (
        F.when(mean_abs < 1e11, F.lit(1.0))
        .when(mean_abs < 1e14, F.lit(1e3))
        .when(mean_abs < 1e17, F.lit(1e6))
        .otherwise(F.lit(1e9))
    )
    return x / scale


def _epoch_time(x: Column, mean_abs: Column) -> Column:
    """Timestamp of an epoch number; NULL if it can't be represented."""
    seconds = _epoch_seconds(x, mean_abs)
    valid = (seconds >= _MIN_EPOCH_S) & (seconds <= _MAX_EPOCH_S)
    return F.when(valid, F.timestamp_micros((seconds * 1e6).cast("long")))


def detect_date_column(obs: DataFrame, share: float = 0.7) -> DataFrame:
    """The date column of each dataset by priority: a text column where at least
    ``share`` of all non-null values parse (in column order), else an epoch-like numeric
    column, else none; with the parsed share of the chosen column."""
    return _date_choices(obs, share).drop("mean_abs")


def _date_choices(obs: DataFrame, share: float = 0.7) -> DataFrame:
    """As :func:`detect_date_column`, with the mean that decides the unit of epoch numbers."""
    first = _date_columns(obs, share).select("dataset_id", F.get("dates", F.lit(0)).alias("_c"))
    return first.select("dataset_id", F.col("_c.name").alias("date_column"), F.round("_c.ratio", 4).alias("parse_ratio"),
                        F.col("_c.mean").alias("mean_abs"))


def _date_columns(obs: DataFrame, share: float) -> DataFrame:
    """All date columns of each dataset by priority: ``dates``, an array of their names,
    parsed shares and, for epoch numbers, means."""
    text_aggs = []
    for c in TEXT_COLUMNS:
        text_aggs += [
            F.count(c).alias("tn_" + c),
            F.sum(parse_date_text(F.col(c)).isNotNull().cast("long")).alias("tp_" + c),
        ]
    num = {c: finite(F.col(c).cast("double")) for c in NUMERIC_COLUMNS}
    num_aggs = []
    for c in NUMERIC_COLUMNS:
        num_aggs += [F.count(num[c]).alias("nn_" + c), F.avg(num[c]).alias("nm_" + c)]
    g = obs.groupBy("dataset_id").agg(*text_aggs, *num_aggs)
    valid_aggs = []
    for c in NUMERIC_COLUMNS:
        sec = _epoch_seconds(num[c], F.abs(F.col("nm_" + c)))
        valid_aggs.append(F.sum(((sec >= _MIN_EPOCH_S) & (sec <= _MAX_EPOCH_S)).cast("long")).alias("nv_" + c))
    means = g.select("dataset_id", *["nm_" + c for c in NUMERIC_COLUMNS])
    v = obs.join(means, "dataset_id").groupBy("dataset_id").agg(*valid_aggs)
    j = g.join(v, "dataset_id")
    found = []
    for c in TEXT_COLUMNS:
        ratio = F.try_divide(F.col("tp_" + c), F.col("tn_" + c))
        cond = (F.col("tn_" + c) > 0) & (ratio >= share)
        found.append(F.when(cond, F.struct(F.lit(c).alias("name"), ratio.alias("ratio"), F.lit(None).cast("double").alias("mean"))))
    for c in NUMERIC_COLUMNS:
        ratio = F.try_divide(F.col("nv_" + c), F.col("nn_" + c))
        m = F.abs(F.col("nm_" + c))
        cond = (F.col("nn_" + c) > 0) & (m >= 1e8) & (m <= 1e16) & (ratio >= share)
        found.append(F.when(cond, F.struct(F.lit(c).alias("name"), ratio.alias("ratio"), m.alias("mean"))))
    return j.select("dataset_id", F.filter(F.array(*found), lambda column: column.isNotNull()).alias("dates"))


def detect_target(obs: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """The numeric column with the largest sample variance per dataset (earlier wins ties);
    with ``dates`` (dataset_id, date_column) never the date column."""
    g = obs.groupBy("dataset_id").agg(
        *[F.var_samp(finite(F.col(c).cast("double"))).alias("v_" + c) for c in NUMERIC_COLUMNS]
    )
    cands = F.array(*[
        F.struct(F.col("v_" + c).alias("variance"), F.lit(-i).alias("neg_ix"), F.lit(c).alias("name"))
        for i, c in enumerate(NUMERIC_COLUMNS)
    ])
    date_column = F.lit(None).cast("string")
    if dates is not None:
        g, date_column = g.join(dates.select("dataset_id", "date_column"), "dataset_id", "left"), F.col("date_column")
    best = F.array_max(F.filter(cands, lambda e: e["variance"].isNotNull() & ~e["name"].eqNullSafe(date_column)))
    return g.select("dataset_id", best["name"].alias("target"), best["variance"].alias("variance"))


def chosen_points(obs: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Points of every series by its dataset's own target and date column.

    Columns: series keys, ``target``, ``dated_by`` (text, number or row), ``t`` (NULL for
    row), ``period_index`` (file position from 0, only for row), ``y``, the position ``pos``
    of the series' ``n`` points, ``obs_id`` and ``more``.  Datasets without a target have no points.
    """
    dates = _date_choices(obs)
    chosen = detect_target(obs, dates).where(F.col("target").isNotNull()).join(dates, "dataset_id")
    date_column = F.col("date_column")
    t = y = F.lit(None)
    for c in TEXT_COLUMNS:
        t = F.when(date_column == c, parse_date_text(F.col(c))).otherwise(t)
    for c in NUMERIC_COLUMNS:
        value = finite(F.col(c).cast("double"))
        t = F.when(date_column == c, _epoch_time(value, F.col("mean_abs"))).otherwise(t)
        y = F.when(F.col("target") == c, value).otherwise(y)
    by = F.when(date_column.isNull(), "row").when(date_column.isin(TEXT_COLUMNS), "text").otherwise("number")
    rows = materialize(obs.join(chosen, "dataset_id").select(
        *SERIES, "obs_id", "row_no", "target", by.alias("dated_by"), t.cast("timestamp").alias("t"), y.cast("double").alias("y"), *more))
    undated = positions(rows.where("dated_by = 'row'"), SERIES, ["row_no", "obs_id"], name="_at")
    undated = undated.withColumn("period_index", F.col("_at").cast("long") - 1).drop("_at", "_n")
    dated = rows.where("dated_by != 'row' and t is not null").withColumn("period_index", F.lit(None).cast("long"))
    found = dated.unionByName(undated).where(F.col("y").isNotNull())
    return positions(found, SERIES, ["t", "row_no", "obs_id"], name="pos").withColumnRenamed("_n", "n")


def forecast_choices(obs: DataFrame, share: float = 0.7) -> DataFrame:
    """Columns a user may pick for a forecast per dataset: numeric targets (with at least
    one value), categorical columns (text that is not date-like) and date candidates
    (columns where at least ``share`` of the values are dates, epoch numbers included)."""
    counts = obs.groupBy("dataset_id").agg(*[F.count(finite(F.col(c).cast("double"))).alias("n_" + c) for c in NUMERIC_COLUMNS])
    g = counts.join(_date_columns(obs, share).select("dataset_id", F.col("dates.name").alias("dates")), "dataset_id")

    def names(flags: dict[str, Column]) -> Column:
        return F.filter(F.array(*[F.when(v, F.lit(k)) for k, v in flags.items()]), lambda x: x.isNotNull())

    return g.select(
        "dataset_id",
        names({c: F.col("n_" + c) > 0 for c in NUMERIC_COLUMNS}).alias("numeric_columns"),
        names({c: ~F.array_contains("dates", c) for c in TEXT_COLUMNS}).alias("categorical_columns"),
        F.col("dates").alias("date_columns"),
    )
