"""Sharding by weighted rendezvous hashing.

Every shard draws a score from the record's key; the record goes to the highest one.  A
new shard only takes the records whose score it wins, so nothing moves between old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profcast.llm.common import set_aside
from profcast.session import materialize


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of ``key``; shares follow the weights.

    The score of shard s is ``-weight / ln(u)``, u being a uniform number in (0, 1) that
    the key and s decide.  A null key is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("give at least one shard, each with a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.lit(float(weight)) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"] if len(scores) > 1 else F.lit(0)


def number_rows(rows: DataFrame, group: str, into: str = "slot") -> DataFrame:
    """``rows`` with gapless numbers from 0 within each value of ``group``.

    No group meets in one task: rows are written once with the number of the partition
    that wrote them, numbered within (group, partition), and shifted by the rows that
    earlier partitions hold of the group.  That last table has one row per group and
    partition."""
    rows, named_back = set_aside(rows, "_at", "_part", "_group", "_of", "_n", "_shift")
    at = F.monotonically_increasing_id()
    written = materialize(rows.withColumn("_at", at).withColumn("_part", F.shiftright("_at", 33)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = written.groupBy(group, "_part").count().select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_at")) - 1
    return named_back(
        written.withColumn("_n", within)
        .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(into, (F.col("_n") + F.col("_shift")).cast("long"))
        .drop("_at", "_part", "_group", "_of", "_n", "_shift")
    )


def shard_records(records: DataFrame, key: str, weights: list[float], next_weight: float | None = None) -> DataFrame:
    """``records`` with ``shard``, their gapless ``slot`` in it and ``grown_shard``, the
    shard after adding one more of weight ``next_weight`` (default: the last one's).

    Rows of the same key, null included, share a shard.  Columns of these three names are
    replaced.  An empty table gives an empty result."""
    grown = [*weights, weights[-1] if next_weight is None else next_weight]
    placed = records.withColumns(
        {"shard": rendezvous(F.col(key), weights), "grown_shard": rendezvous(F.col(key), grown)}
    )
    return number_rows(placed, "shard")
