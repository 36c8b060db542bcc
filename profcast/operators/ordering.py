"""Order-dependent work per group that stays balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task.  When one dataset or series holds a large share of all rows that task becomes the
whole job.  The helpers here split the work instead:

1. range-partition the rows by ``(group, order)``: Spark samples the keys, so a hot group
   spreads over many partitions, each holding a contiguous slice of its order;
2. reduce every (partition, group) slice to one small summary row (count, last value);
3. combine the summaries of earlier slices with a window over the small summary table;
4. finish each slice locally with a window keyed by (partition, group).

The range-partitioned rows are written once (Parquet in the shared checkpoint folder),
so the summaries and the rows always refer to the same partition boundaries, also after
a lost executor.  The summary table joins back on (partition, group); AQE turns that
join into a broadcast when the runtime size of the summary is under the broadcast
threshold, and keeps a shuffle join otherwise.

Most groups are small.  Groups with at most ``SINGLE_TASK_ROWS`` rows are handled by
Spark's own window functions and ``percentile`` aggregate, one group per task, which is
cheaper; one small aggregate over the group sizes decides which groups take the split
path, and only those go through the steps above.  Group keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from profcast.session import materialize

PART = "_part"

# Largest group (rows, or distinct values for quantiles) ordered inside one task.
SINGLE_TASK_ROWS = 1_000_000


def _large_groups(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame | None:
    """Keys of groups with more than ``limit`` rows, or None when there are none."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    large = sizes.where(F.col("_size") > limit).select(*keys)
    return large if large.limit(1).count() > 0 else None


def by_size(df: DataFrame, keys: Sequence[str], limit: int | None, small_fn, large_fn, most: int | None = None) -> DataFrame:
    """Applies ``small_fn`` to groups within the single-task limit and ``large_fn`` to
    the others.  Groups are not counted if none can have more than ``most`` rows and the
    limit allows that many."""
    limit = SINGLE_TASK_ROWS if limit is None else limit
    large = None if most is not None and most <= limit else _large_groups(df, keys, limit)
    if large is None:
        return small_fn(df)
    small_part = small_fn(df.join(large, list(keys), "left_anti"))
    large_part = large_fn(df.join(large, list(keys), "left_semi"))
    return small_part.unionByName(large_part)


def range_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``df`` range-partitioned by (keys, order), with the slice number in ``_part``,
    written once so every reader sees the same slices."""
    cols = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o for o in order]
    return materialize(df.repartitionByRange(*cols).withColumn(PART, F.spark_partition_id()))


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def rank_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    weight: str | None = None,
) -> DataFrame:
    """Adds the rank range each row covers within its group.

    With ``weight`` (a row standing for that many equal items, e.g. a value count) the
    row covers 0-based ranks ``[_lo, _hi)``; without it each row covers one rank and
    ``_hi`` is its 1-based position.  ``_n`` is the group's total weight.  Rows that tie
    on ``order`` get distinct, arbitrary ranks: add a tie-breaker to ``order`` when the
    result must be deterministic.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    r = range_slices(df.withColumn("_w", w), keys, order)
    slices = r.groupBy(PART, *keys).agg(F.sum("_w").alias("_sw"))
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        PART,
        *keys,
        F.coalesce(F.sum("_sw").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_sw").over(Window.partitionBy(*keys)).alias("_n"),
    )
    local = (
        Window.partitionBy(PART, *keys)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = r.join(slices, [PART, *keys]).withColumn("_hi", F.col("_off") + F.sum("_w").over(local))
    return out.withColumn("_lo", F.col("_hi") - F.col("_w")).drop("_off", "_w", PART)


def positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "pos", limit: int | None = None
) -> DataFrame:
    """Adds the 1-based position of each row within its group by ``order`` and the
    group size ``_n``."""

    def small(d: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
        return d.withColumn(name, F.row_number().over(w).cast("long")).withColumn(
            "_n", F.count("*").over(Window.partitionBy(*keys))
        )

    def large(d: DataFrame) -> DataFrame:
        return rank_ranges(d, keys, order).withColumnRenamed("_hi", name).drop("_lo")

    return by_size(df, keys, limit, small, large)


def value_counts(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct non-null value with its count ``_c``.

    The aggregate key includes the value, so a hot group spreads over all tasks.
    """
    return values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], limit: int | None = None, most: int | None = None
) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    ``counts`` holds one row per group and distinct value with its count ``_c`` (see
    :func:`value_counts`).  For probability p over n values the 0-based target position
    is ``p·(n−1)``; the result is ``v[lo] + (v[hi] − v[lo])·(pos − lo)`` with
    ``lo = floor(pos)`` and ``hi = ceil(pos)``.  Output: keys, ``n`` and one column per
    entry of ``probs``.  Groups with up to ``limit`` distinct values use Spark's exact
    ``percentile`` with frequencies; larger ones use the rank ranges.  ``most``, if known,
    is a number of rows that no group exceeds (see :func:`by_size`).
    """
    names = list(probs)

    def small(d: DataFrame) -> DataFrame:
        g = d.groupBy(*keys).agg(
            F.sum("_c").alias("n"), F.percentile(F.col(value), [probs[k] for k in names], F.col("_c")).alias("_q")
        )
        return g.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])

    def large(d: DataFrame) -> DataFrame:
        return _quantiles_by_ranks(d, keys, value, probs)

    return by_size(counts, keys, limit, small, large, most)


def _quantiles_by_ranks(counts: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Quantiles of large groups: pick the values whose rank ranges hold the targets."""
    rk = rank_ranges(counts, keys, [value], weight="_c")
    picks = []
    conds = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_lo") <= idx) & (idx < F.col("_hi"))
            conds.append(hit)
            picks.append(F.max(F.when(hit, F.col(value))).alias("_{}_{}".format(name, side)))
    any_hit = conds[0]
    for c in conds[1:]:
        any_hit = any_hit | c
    sel = rk.where(any_hit).groupBy(*keys).agg(F.max("_n").alias("n"), *picks)
    outs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col("_{}_lo".format(name)), F.col("_{}_hi".format(name))
        outs.append((lo + (hi - lo) * frac).alias(name))
    return sel.select(*keys, "n", *outs)


def modes_from_counts(counts: DataFrame, keys: Sequence[str], value: str, name: str = "mode") -> DataFrame:
    """Most frequent value per group, ties to the smallest value (map-side combined)."""
    best = F.min(F.struct((-F.col("_c")).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(*keys).agg(best.alias("_m")).select(*keys, F.col("_m.v").alias(name))


def ordered_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    direction: str = "forward",
    limit: int | None = None,
) -> DataFrame:
    """Fills NULLs of ``columns`` from the nearest non-null row of the same group.

    ``direction='forward'`` carries the last earlier value, ``'backward'`` the next
    later one.  Each partition slice fills locally; the value that crosses a slice
    boundary comes from a small per-slice summary table.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    fwd = direction == "forward"

    def small(d: DataFrame) -> DataFrame:
        w = _towards(Window.partitionBy(*keys), order, fwd)
        return d.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})

    def large(d: DataFrame) -> DataFrame:
        return _split_fill(d, keys, order, columns, fwd)

    return by_size(df, keys, limit, small, large)


def _towards(groups: WindowSpec, order: Sequence[str], fwd: bool) -> WindowSpec:
    """All rows up to the current one, read in ``order`` or from its end.

    Spark carries such a frame from row to row; one that ends with the last row of the
    group is read anew for every row, in time that grows with the square of the group.
    """
    columns = [F.col(o).asc() if fwd else F.col(o).desc() for o in order]
    return groups.orderBy(*columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _split_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], fwd: bool) -> DataFrame:
    """Fill across partition slices of large groups (see :func:`ordered_fill`)."""
    r = range_slices(df, keys, order)
    ordkey = F.struct(*[F.col(o) for o in order])
    pick = F.max_by if fwd else F.min_by
    edge = r.groupBy(PART, *keys).agg(
        *[pick(F.col(c), F.when(F.col(c).isNotNull(), ordkey)).alias(c) for c in columns]
    )
    if fwd:
        span = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        carry = [F.last(c, ignorenulls=True).over(span).alias("_carry_" + c) for c in columns]
    else:
        span = Window.partitionBy(*keys).orderBy(PART).rowsBetween(1, Window.unboundedFollowing)
        carry = [F.first(c, ignorenulls=True).over(span).alias("_carry_" + c) for c in columns]
    edge = edge.select(PART, *keys, *carry)
    local = _towards(Window.partitionBy(PART, *keys), order, fwd)
    filled = {c: F.last(c, ignorenulls=True).over(local) for c in columns}
    out = r.join(edge, [PART, *keys], "left")
    out = out.withColumns({c: F.coalesce(filled[c], F.col("_carry_" + c)) for c in columns})
    return out.drop(PART, *["_carry_" + c for c in columns])
