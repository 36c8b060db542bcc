"""URL filter: longest-prefix rules, and a cascade of Bloom filters for a list of hosts.

The cascade answers exactly for every host of the corpus.  Its first filter holds the
listed hosts, the second the unlisted ones that pass the first by mistake, the third the
listed ones that pass the second, and so on until no mistake is left.  Pages are then
judged by bit tests in the scan, without a join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profcast.llm.common import set_aside

from profcast.session import materialize

#: Bits of one bitmap of Spark's bitmap functions.
_BITMAP_BITS = 32768


class UrlRule(NamedTuple):
    """Allows or blocks the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """A struct (verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(
            fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))
        ).otherwise(found)
    return found


class BloomLevel(NamedTuple):
    """One filter: ``bits`` bits in bitmaps of equal size, tested at ``hashes`` places."""

    bitmaps: bytes
    bits: int
    hashes: int
    seed: int

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed + i)), F.lit(self.bits)) for i in range(self.hashes)]

    def might_hold(self, key: Column) -> Column:
        """Whether all places of ``key`` are set."""
        held = F.lit(True)
        for place in self.places(key):
            byte = F.substring(F.lit(self.bitmaps), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
            held = held & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7).cast("int")) == 1)
        return held


def _bloom(keys: DataFrame, count: int, bits_per_key: float, seed: int) -> BloomLevel:
    """The filter over column ``key``; every task merges its bits before the shuffle."""
    hashes = max(1, round(bits_per_key * math.log(2)))
    blocks = max(1, math.ceil(count * bits_per_key / _BITMAP_BITS))
    empty = BloomLevel(b"", blocks * _BITMAP_BITS, hashes, seed)
    places = keys.select(F.explode(F.array(*empty.places(F.col("key")))).alias("place"))
    rows = (
        places.groupBy(F.expr(f"place div {_BITMAP_BITS}").alias("block"))
        .agg(F.bitmap_construct_agg(F.col("place") % _BITMAP_BITS).alias("bitmap"))
        .collect()
    )
    held = {row["block"]: bytes(row["bitmap"]) for row in rows}
    return empty._replace(bitmaps=b"".join(held.get(i, bytes(_BITMAP_BITS // 8)) for i in range(blocks)))


def bloom_cascade(keys: DataFrame, bits_per_key: float = 10.0, max_bytes: int = 64 << 20) -> list[BloomLevel] | None:
    """The filters for ``keys``: each ``key`` once, with ``listed`` true or false.

    Returns None if the first filter, the largest, would exceed ``max_bytes``, the most
    that may be sent to every task; join then.  No listed key gives an empty list."""
    keys = materialize(keys)
    inside, levels = True, []
    while True:
        side = keys.where(F.col("listed") == inside)
        count = side.count()
        if not count:
            return levels
        if count * bits_per_key > 8 * max_bytes:
            return None
        levels.append(_bloom(side, count, bits_per_key, seed=1000 * len(levels)))
        # What this filter takes in by mistake is what the next one has to hold.
        keys = keys.where((F.col("listed") == inside) | levels[-1].might_hold(F.col("key")))
        inside = not inside


def in_cascade(key: Column, levels: list[BloomLevel]) -> Column:
    """Whether ``key`` is listed; exact for every key the cascade was built over."""
    listed = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        listed = F.when(levels[i].might_hold(key), listed).otherwise(F.lit(i % 2 == 1))
    return listed


def thin_hosts(pages: DataFrame, min_chars: int, host: str = "host", html: str = "html") -> DataFrame:
    """Every host of ``pages`` once as ``key``; ``listed`` if none of its pages has
    ``min_chars`` characters of markup and text.  The empty host is never listed."""
    longest = F.max(F.coalesce(F.length(html), F.lit(0)))
    return pages.groupBy(F.col(host).alias("key")).agg(longest.alias("_longest")).select(
        "key", ((F.col("_longest") < min_chars) & (F.col("key") != "")).alias("listed")
    )


def filter_urls(
    pages: DataFrame, rules: list[UrlRule], hosts: DataFrame, url: str = "url", max_bytes: int = 64 << 20
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block").

    The longest fitting rule decides; without one, a url is blocked if its host is listed
    in ``hosts`` (columns ``key`` and ``listed``, holding every host of ``pages``).  A null
    url, or one without ``://``, has an empty host and path.  Rows are judged one by one;
    columns of those four names are replaced.  A list too large for the filters is joined.
    """
    pages, named_back = set_aside(pages, "_key", "_listed")
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    levels = bloom_cascade(hosts, max_bytes=max_bytes)
    if levels is None:
        names = hosts.where("listed").select(F.col("key").alias("_key"), F.lit(True).alias("_listed"))
        judged = judged.join(names, F.col("host") == F.col("_key"), "left").drop("_key")
        listed = F.coalesce(F.col("_listed"), F.lit(False))
    else:
        listed = in_cascade(F.col("host"), levels)
    fits = matching_rule(F.col("host"), F.col("path"), rules)
    return named_back(judged.withColumns(
        {
            "rule": fits["rule"],
            "verdict": F.coalesce(fits["verdict"], F.when(listed, F.lit("block")).otherwise(F.lit("allow"))),
        }
    ).drop("_listed"))
