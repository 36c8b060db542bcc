"""Data-quality validation of uploaded datasets.

Findings per dataset: missing values, duplicate rows, empty columns, twin columns
(same type, equal on every row), date-like text columns, column roles and a pass
score.  Everything is computed for all datasets in a few aggregates:

* one aggregate for row counts, missing counts and pairwise column equality;
* one aggregate over (dataset, all data columns) for duplicate rows, whose key spreads
  a large dataset over all tasks;
* one top-k per (dataset, text column) for the date sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profcast.functions.columns import (
    COLUMN_TYPES,
    DATA_COLUMNS,
    TEXT_COLUMNS,
    VALIDATION_NUMERIC,
    finite,
    is_missing,
)
from profcast.functions.dates import parse_date_text
from profcast.functions.text import double_text

# Candidate twin pairs: same-typed data columns, in data column order.
TWIN_PAIRS = [
    (a, b)
    for i, a in enumerate(DATA_COLUMNS)
    for b in DATA_COLUMNS[i + 1:]
    if COLUMN_TYPES[a] == COLUMN_TYPES[b]
]


def _pair(a: str, b: str) -> str:
    return "eq_{}__{}".format(a, b)


def _comparable(name: str) -> Column:
    """Column value for equality tests: NaN counts as NULL, as both mean "no value"."""
    if COLUMN_TYPES[name] == "double":
        return F.when(~F.isnan(name), F.col(name))
    return F.col(name)


def column_findings(obs: DataFrame) -> DataFrame:
    """Rows, missing counts per column and equality of every same-typed column pair."""
    return obs.groupBy("dataset_id").agg(
        F.count("*").alias("rows"),
        *[F.sum(is_missing(c).cast("long")).alias("m_" + c) for c in DATA_COLUMNS],
        *[F.bool_and(_comparable(a).eqNullSafe(_comparable(b))).alias(_pair(a, b)) for a, b in TWIN_PAIRS],
    )


def duplicate_rows(obs: DataFrame) -> DataFrame:
    """Rows minus distinct rows over the data columns (NULL equals NULL) per dataset."""
    g = obs.groupBy("dataset_id", *DATA_COLUMNS).agg(F.count("*").alias("_c"))
    return g.groupBy("dataset_id").agg(F.sum(F.col("_c") - 1).alias("duplicate_rows"))


def date_columns(obs: DataFrame, sample: int = 100, share: float = 0.8) -> DataFrame:
    """Text columns whose first ``sample`` non-null values by ``row_no`` parse as dates
    at least ``share`` of the time: ``dataset_id, date_columns`` (data column order)."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_COLUMNS])
    long = obs.select("dataset_id", "row_no", "obs_id", F.inline(arr)).where(F.col("value").isNotNull())
    w = Window.partitionBy("dataset_id", "column_name").orderBy("row_no", "obs_id")
    head = long.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= sample)
    ratio = head.groupBy("dataset_id", "column_name").agg(
        F.avg(parse_date_text(F.col("value")).isNotNull().cast("double")).alias("ratio")
    )
    ix = F.array_position(F.array(*[F.lit(c) for c in DATA_COLUMNS]), F.col("column_name"))
    return ratio.where(F.col("ratio") >= share).groupBy("dataset_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(ix.alias("ix"), F.col("column_name")))), lambda e: e["column_name"]
        ).alias("date_columns")
    )


def _names_where(flags: dict[str, Column]) -> Column:
    """Array of the column names whose flag is true, in data column order."""
    return F.filter(
        F.array(*[F.when(flags[c], F.lit(c)) for c in DATA_COLUMNS if c in flags]), lambda x: x.isNotNull()
    )


def twin_sets(f: DataFrame) -> Column:
    """Array of twin sets (arrays of names); a set is led by its first column."""
    sets = []
    for c in DATA_COLUMNS:
        earlier = [_pair(a, c) for a, b in TWIN_PAIRS if b == c]
        later = [(b, _pair(c, b)) for a, b in TWIN_PAIRS if a == c]
        if not later:
            continue
        leader = F.lit(True)
        for e in earlier:
            leader = leader & ~F.coalesce(F.col(e), F.lit(False))
        members = F.filter(
            F.array(F.lit(c), *[F.when(F.coalesce(F.col(p), F.lit(False)), F.lit(b)) for b, p in later]),
            lambda x: x.isNotNull(),
        )
        sets.append(F.when(leader & (F.size(members) >= 2), members))
    return F.filter(F.array(*sets), lambda s: s.isNotNull())


def validation_findings(obs: DataFrame) -> DataFrame:
    """All findings per dataset, with arrays of column names and twin sets."""
    f = column_findings(obs)
    dup = duplicate_rows(obs)
    dates = date_columns(obs)
    missing = _names_where({c: F.col("m_" + c) > 0 for c in DATA_COLUMNS})
    empty = _names_where({c: F.col("m_" + c) == F.col("rows") for c in DATA_COLUMNS})
    j = f.join(dup, "dataset_id").join(dates, "dataset_id", "left")
    return j.select(
        "dataset_id",
        F.col("rows").alias("total_rows"),
        *["m_" + c for c in DATA_COLUMNS],
        missing.alias("missing_columns"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
        empty.alias("empty_columns"),
        twin_sets(f).alias("twin_sets"),
        F.coalesce(F.col("date_columns"), F.array().cast("array<string>")).alias("date_columns"),
    )


def validation_run(obs: DataFrame) -> DataFrame:
    """One validation report row per dataset."""
    v = validation_findings(obs)
    twins = F.size("twin_sets")
    score = F.round((10 - F.size("empty_columns") - twins) * 10.0, 1)
    return v.select(
        "dataset_id",
        "total_rows",
        "missing_columns",
        "duplicate_rows",
        "empty_columns",
        twins.cast("int").alias("twin_groups"),
        "date_columns",
        F.array(*[F.lit(c) for c in VALIDATION_NUMERIC]).alias("numeric_columns"),
        score.alias("score"),
        F.lit("completed").alias("status"),
    )


def validation_issues(obs: DataFrame) -> DataFrame:
    """Warning, error and recommendation rows per dataset, numbered in a fixed order."""
    v = validation_findings(obs)
    items = []
    for c in DATA_COLUMNS:
        cnt = F.col("m_" + c)
        pct = double_text(F.round(cnt / F.col("total_rows") * 100, 2))
        msg = F.format_string("Column '%s' has %d missing values (%s%%)", F.lit(c), cnt, pct)
        items.append(F.when(cnt > 0, F.struct(F.lit("warning").alias("type"), msg.alias("message"))))
    items.append(
        F.when(
            F.col("duplicate_rows") > 0,
            F.struct(
                F.lit("warning").alias("type"),
                F.format_string("Dataset contains %d duplicate row(s)", F.col("duplicate_rows")).alias("message"),
            ),
        )
    )
    issues = F.filter(F.array(*items), lambda x: x.isNotNull())
    empties = F.transform(
        "empty_columns",
        lambda c: F.struct(
            F.lit("error").alias("type"), F.format_string("Column '%s' is completely empty", c).alias("message")
        ),
    )
    twins = F.transform(
        "twin_sets",
        lambda s: F.struct(
            F.lit("error").alias("type"),
            F.concat(F.lit("Duplicate columns detected: "), F.array_join(s, ", ")).alias("message"),
        ),
    )
    recs = F.filter(
        F.array(
            F.when(F.size("missing_columns") > 0, F.lit("Consider filling or removing missing values during preprocessing")),
            F.when(F.col("duplicate_rows") > 0, F.lit("Consider removing duplicate rows to avoid bias")),
            F.when(F.size("empty_columns") > 0, F.lit("Consider removing empty columns as they provide no information")),
            F.when(F.size("twin_sets") > 0, F.lit("Consider removing duplicate columns to reduce redundancy")),
        ),
        lambda x: x.isNotNull(),
    )
    recs = F.transform(recs, lambda m: F.struct(F.lit("recommendation").alias("type"), m.alias("message")))
    all_rows = F.concat(issues, empties, twins, recs)
    return v.select("dataset_id", F.posexplode(all_rows).alias("_i", "_r")).select(
        "dataset_id",
        (F.col("_i") + 1).cast("int").alias("seq"),
        F.col("_r.type").alias("type"),
        F.col("_r.message").alias("message"),
    )


def value_text(name: str) -> Column:
    """Display text of a data column value: strings unchanged, integers in decimal,
    booleans ``true``/``false``, doubles as the shortest round-trip decimal."""
    t = COLUMN_TYPES[name]
    if t == "double":
        return double_text(finite(name) + F.lit(0.0))
    if t == "boolean":
        return F.when(F.col(name), F.lit("true")).when(~F.col(name), F.lit("false"))
    return F.col(name).cast("string")


def column_details(obs: DataFrame) -> DataFrame:
    """Distinct non-missing values and the first value (by ``row_no``) per data column."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(c).alias("value")) for c in DATA_COLUMNS])
    long = obs.select("dataset_id", "row_no", F.inline(arr)).where(F.col("value").isNotNull())
    uniq = (
        long.groupBy("dataset_id", "column_name", "value")
        .agg(F.min("row_no").alias("_first"))
        .groupBy("dataset_id", "column_name")
        .agg(F.count("*").alias("unique_count"), F.min_by("value", "_first").alias("example"))
    )
    spine = obs.select("dataset_id").distinct().select(
        "dataset_id", F.explode(F.array(*[F.lit(c) for c in DATA_COLUMNS])).alias("column_name")
    )
    return spine.join(uniq, ["dataset_id", "column_name"], "left").select(
        "dataset_id",
        "column_name",
        F.coalesce(F.col("unique_count"), F.lit(0)).cast("long").alias("unique_count"),
        "example",
    )


def column_health(obs: DataFrame) -> DataFrame:
    """Role, missing count and share, distinct count, example and severity per column."""
    v = validation_findings(obs)
    per = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("m_" + c).alias("missing_count")) for c in DATA_COLUMNS])
    miss = v.select("dataset_id", "total_rows", "date_columns", F.inline(per))
    details = column_details(obs)
    j = miss.join(details, ["dataset_id", "column_name"])
    present = F.col("total_rows") - F.col("missing_count")
    numeric = F.col("column_name").isin(*VALIDATION_NUMERIC)
    categorical = (F.col("unique_count") < 20) | (F.try_divide(F.col("unique_count"), present) < 0.5)
    role = (
        F.when(F.array_contains("date_columns", F.col("column_name")), "date")
        .when(numeric, "numeric")
        .when(categorical, "categorical")
        .otherwise("text")
    )
    pct = F.round(F.col("missing_count") / F.col("total_rows") * 100, 2)
    return j.select(
        "dataset_id",
        "column_name",
        role.alias("role"),
        F.col("missing_count").cast("long").alias("missing_count"),
        pct.alias("missing_pct"),
        "unique_count",
        "example",
    ).withColumn(
        "severity",
        F.when(F.col("missing_pct") > 20, "danger").when(F.col("missing_pct") > 0, "warning").otherwise("ok"),
    )
