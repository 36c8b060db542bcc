"""Connected components of a graph whose nodes and links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profcast.session import materialize


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Moves the links (a > b) of every node to the least node among it and its neighbours:
    the links to larger neighbours, or with ``small`` those to smaller ones."""
    if small:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    else:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = near.join(least, "u")
    if small:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    else:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for all nodes of ``links``
    but the least ones themselves.

    ``links`` has columns ``a`` and ``b``; null ends and loops count for nothing.  Stars
    are moved in turn to larger and smaller neighbours until nothing changes, which takes
    few rounds even for long chains; a node with many links is spread by its aggregate and
    a join that Spark can split."""
    links = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = lambda df: df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    before = state(links)
    while before[0]:
        links = materialize(_stars(_stars(links, small=False), small=True))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
