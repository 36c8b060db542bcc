"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle sends arrivals of a Poisson process, whose rate is its weight, to random
registers; each register keeps the first arrival.  A document stops as soon as the next
arrivals come later than all its registers hold.  Two documents agree in a register with
the probability Jaccard similarity of their weights.  Documents that agree in a band of
registers are compared by their shingles, and links join them into groups.

An exact join then finds the links between these groups.  In one order of all shingles,
rare ones first, two similar documents must share one of their first shingles, and its
places in both bound what they can have in common.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profcast.llm.common import set_aside
from profcast.llm.components import connected_components
from profcast.llm.rolling import Substrings, byte_chunks, mix
from profcast.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 2 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_shingles(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``words`` words; a text with fewer, but not none, has
    one shingle of them all.  A-Z count as a-z; rows are in order."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_of_rows = ends[:-1][np.diff(ends) > 0]
    first[starts_of_rows] = inside[starts_of_rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[starts_of_rows[1:] - 1] = inside[starts_of_rows[1:] - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mix(Substrings(_LOWER[data]).of(starts, stops))
    rows = np.searchsorted(ends, starts, "right") - 1
    total, whole = np.zeros(len(rows), np.uint64), np.zeros(len(rows), bool)
    for k in range(min(words, len(rows))):
        same = rows[k:] == rows[: len(rows) - k]
        total[: len(same)][same] += mix(hashes[k:][same] + np.uint64(k + 1))
        if k == words - 1:
            whole[: len(same)] = same
    opening = np.ones(len(rows), bool)
    opening[1:] = rows[1:] != rows[:-1]
    wanted = whole | opening
    return rows[wanted], mix(total[wanted])


def weighted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle of a row once, with its count."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def prob_min_hash(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, count: int, registers: int) -> np.ndarray:
    """The shingle that came first in each register, for ``count`` rows."""
    low = np.uint64(0xFFFFFFFF)
    # The time of arrival above the shingle, so that the least value is the first arrival.
    held = np.full(count * registers, np.iinfo(np.uint64).max)
    times, drawn, at_once = np.zeros(len(rows)), 0, 1
    while len(rows):
        draws = mix(hashes[:, None] + np.arange(drawn + 1, drawn + at_once + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((draws >> np.uint64(11)) + 0.5) / (1 << 53)) / weights[:, None]
        arrivals = times[:, None] + np.cumsum(gaps, axis=1)
        place = rows[:, None] * registers + (draws & np.uint64(2047)).astype(np.int64) % registers
        value = arrivals.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | (hashes & low)[:, None]
        np.minimum.at(held, place.ravel(), value.ravel())
        times = arrivals[:, -1]
        latest = (held.reshape(count, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        going = times.astype(np.float32).view(np.uint32) <= latest[rows]
        rows, hashes, weights, times = rows[going], hashes[going], weights[going], times[going]
        drawn, at_once = drawn + at_once, min(2 * at_once, 32)
    return (held & low).reshape(count, registers)


#: Entries of the table of common shingles, at most; they take a byte each.
_MOST_SLOTS = 1 << 25
#: Bytes of text whose shingles are counted together, and shingles that a task holds before.
_BUCKET, _HELD = 4 << 20, 1 << 20


def _commonness(docs: DataFrame, words: int) -> np.ndarray:
    """How common shingles are in all texts: the logarithm to the base 8 of their count if it
    is above 8, in a table by the low bits of their hash, whose length is a power of two.

    The table only sets the order of shingles.  Where two share a slot, the more common one
    counts for both, which can cost time, but never links.  For the same reason a bucket
    tells its shingles apart by the low 32 bits of their hash alone, in half the space."""

    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, (length // _BUCKET).bit_length())

    def by_bucket(shingles: list[np.ndarray]) -> pa.RecordBatch:
        """Distinct shingles with their counts, as bytes, for each range of hashes."""
        found, counts = np.unique(np.concatenate(shingles), return_counts=True)
        bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
        cut = lambda values: pa.array([values[start:end].tobytes() for start, end in zip(starts, np.append(starts[1:], len(values)))], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), cut(found.astype(np.uint32)), cut(counts.astype(np.uint32))], ["bucket", "shingles", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, data, ends in byte_chunks(batch.column(0), _CHUNK):
                held.append(word_shingles(data, ends, words)[1])
                if sum(map(len, held)) > _HELD:
                    yield by_bucket(held)
                    held = []
        if held:
            yield by_bucket(held)

    def add(bucket: pa.Table) -> pa.Table:
        shingles, counts = (np.frombuffer(b"".join(bucket.column(name).to_pylist()), np.uint32) for name in ("shingles", "counts"))
        found, at = np.unique(shingles, return_inverse=True)
        total = np.bincount(at, counts, len(found))
        many = total > 8
        return pa.table({"shingle": found[many].astype(np.int64), "level": (np.log2(total[many]) / 3).astype(np.int8)})

    counted = docs.select("text").mapInArrow(run, "bucket bigint, shingles binary, counts binary")
    common = materialize(counted.groupBy("bucket").applyInArrow(add, "shingle bigint, level byte"))
    size = min(_MOST_SLOTS, 1 << max(6, (8 * common.count()).bit_length()))
    slots = common.groupBy(F.col("shingle").bitwiseAND(F.lit(size - 1)).cast("int").alias("slot")).agg(F.max("level").alias("level")).toArrow()
    levels = np.zeros(size, np.uint8)
    levels[slots.column("slot").to_numpy()] = slots.column("level").to_numpy()
    return levels


def _rare_first(rows: np.ndarray, hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """``hashes``, in order within their rows, with the more common ones later in each row."""
    level = levels[(hashes & np.uint64(len(levels) - 1)).astype(np.int64)]
    return hashes[np.argsort(rows * 256 + level, kind="stable")]


def _band_keys(docs: DataFrame, words: int, bands: int, band_size: int, least: float) -> DataFrame:
    """``docs`` (doc_id, node, text) with ``bands``, one key each, the number of distinct
    shingles ``size``, and the first of them, ``opening``, instead of the text.  A text with
    ``least`` of its shingles in another one has at least one of its ``opening`` there."""
    levels = _commonness(docs, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(40)
        for batch in batches:
            for row, data, ends in byte_chunks(batch.column(2), _CHUNK):
                count = len(ends) - 1
                rows, hashes, counts = weighted(*word_shingles(data, ends, words))
                first = prob_min_hash(rows, hashes, 1 + np.log(counts), count, bands * band_size)
                grouped = mix(first.reshape(count, bands, band_size) + np.arange(band_size, dtype=np.uint64) * np.uint64(1 << 33))
                keys = mix(grouped.sum(axis=2, dtype=np.uint64) + salts).view(np.int64)
                lengths = np.where(np.isin(np.arange(count), rows), bands, 0)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(keys[lengths > 0].ravel())
                )
                sizes = np.bincount(rows, minlength=count)
                first_ones = np.where(sizes > 0, sizes - np.ceil(least * sizes - 1e-6).astype(np.int64) + 1, 0)
                first_ones = np.minimum(first_ones, sizes)
                place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
                opening = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(first_ones)), pa.int32()),
                    pa.array(_rare_first(rows, hashes, levels)[place < first_ones[rows]].view(np.int64)),
                )
                part = batch.slice(row, count)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), lists, pa.array(sizes, pa.int32()), opening],
                    ["doc_id", "node", "bands", "size", "opening"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "node", "text").mapInArrow(run, f"doc_id {kind}, node binary, bands array<bigint>, size int, opening array<bigint>")


def _similar(pairs: DataFrame, words: int, least: float) -> DataFrame:
    """The links among ``pairs`` (a, b, text_a, text_b) whose shingle sets have a Jaccard
    similarity of ``least`` or more."""

    def sets(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        coded = texts.dictionary_encode()
        found: list[np.ndarray] = []
        for _, data, ends in byte_chunks(coded.dictionary, _CHUNK):
            rows, hashes, _ = weighted(*word_shingles(data, ends, words))
            found += np.split(hashes, np.searchsorted(rows, np.arange(1, len(ends) - 1)))
        return coded.indices.to_numpy(), found

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Slices with about ``_CHUNK`` bytes of text, whatever the length of the texts."""
        sizes = pc.add(pc.binary_length(batch.column(2)), pc.binary_length(batch.column(3))).to_numpy().astype(np.int64)
        cuts = np.append(0, np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK)) + 1)
        for start, end in zip(cuts, np.append(cuts[1:], len(sizes))):
            yield batch.slice(start, end - start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            (at_a, sets_a), (at_b, sets_b) = sets(batch.column(2)), sets(batch.column(3))
            keep = []
            for i, j in zip(at_a, at_b):
                one, other = sets_a[i], sets_b[j]
                both = np.concatenate([one, other])
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(common >= least * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def _led(nodes: DataFrame, keys: Column, orders: int) -> DataFrame:
    """Every node with the leader of each group of equal ``keys``: distinct pairs a > b.
    Groups lead by one of a few random orders, so most members of a large group meet the
    same few leaders, and those of small ones nearly all others.  The member with the fewest
    shingles leads too: where all share one text, it is the most like each of the others."""
    keyed = nodes.select("node", "size", F.posexplode(keys).alias("at", "key")).select(
        "node", "size", F.struct("at", "key").alias("key"), F.xxhash64("node", F.col("at") % orders).alias("rank")
    )
    leaders = keyed.groupBy("key").agg(
        F.min_by("node", "rank").alias("one"), F.min(F.struct("size", "node")).alias("least"), F.count("*").alias("n")
    ).where("n > 1").select("key", F.explode(F.array_distinct(F.array("one", "least.node"))).alias("leader"))
    return (
        keyed.join(leaders, "key").where(F.col("node") != F.col("leader"))
        .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()
    )


def _placed(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """A row for each ``opening`` shingle of ``nodes`` that may be in ``shared``, with its
    place.  A bitmap of the shared ones keeps most others out of the shuffle that follows."""
    size = 1 << min(28, max(6, (8 * shared.count()).bit_length()))
    at = F.col("shingle").bitwiseAND(F.lit(size - 1))
    words = shared.groupBy(F.shiftright(at, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    bits = bits.view(np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            shingles, rows = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
            places = np.arange(len(rows)) - np.searchsorted(rows, rows)
            bit = shingles & (size - 1)
            kept = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            part = batch.select([0, 1, 2]).take(pa.array(rows[kept]))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(places[kept], pa.int32()), pa.array(shingles[kept])],
                ["node", "label", "size", "place", "shingle"])

    return nodes.select("node", "label", "size", "opening").mapInArrow(
        run, "node binary, label bigint, size int, place int, shingle bigint")


def _between(nodes: DataFrame, least: float) -> DataFrame:
    """All pairs a > b of ``nodes`` (node, label, size, opening) with different labels that
    may have a Jaccard similarity of ``least``.

    A shingle at place i of one text and j of the other, the first they share, leaves at
    most min(size - i, size - j) common ones.  The smaller text is listed under every length
    its partner can have, so texts that can't be similar don't meet."""
    part = least / (1 + least)
    nodes = materialize(nodes.select("node", F.xxhash64("label").alias("label"), "size", "opening"))
    shared = nodes.select("label", F.explode("opening").alias("shingle")).groupBy("shingle").agg(
        F.min("label").alias("low"), F.max("label").alias("high"))
    shared = materialize(shared.where("low < high").select("shingle"))
    placed = materialize(_placed(nodes, shared).join(shared, "shingle"))
    length = lambda size: F.floor(F.log(size) * 20)
    longest = (F.col("size") - F.col("place")) / part - F.col("size") + 1e-6
    small = placed.where(longest >= F.col("size")).select(
        "shingle", F.explode(F.sequence(length(F.col("size")), length(longest))).alias("length"),
        F.struct("size", "node").alias("small"), F.col("label").alias("other"), longest.alias("longest"))
    large = placed.select("shingle", length(F.col("size")).alias("length"), F.struct("size", "node").alias("large"), "label",
                          longest.alias("reach"))
    met = small.join(large, ["shingle", "length"]).where(
        (F.col("small") < F.col("large")) & (F.col("label") != F.col("other"))
        & (F.col("large.size") <= F.col("longest")) & (F.col("small.size") <= F.col("reach")))
    return met.select(F.greatest("small.node", "large.node").alias("a"), F.least("small.node", "large.node").alias("b")).distinct()


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _links(read: DataFrame, pairs: DataFrame, words: int, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts in ``read`` (node, text) are similar."""
    pairs = materialize(pairs)
    compared = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    texts = materialize(read.groupBy("node").agg(F.first("text").alias("text")).join(compared, "node", "left_semi"))
    full = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return _similar(full, words, least)


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = 5,
    least: float = 0.8,
    bands: int = 24,
    band_size: int = 4,
    orders: int = 8,
) -> DataFrame:
    """The group of every document: ``doc_id``, ``node`` (a key of its text), ``label``
    (the least of those keys in its group) and ``class_id``, the least id of its group.

    Equal texts, null and empty ones included, are one group.  Different texts are linked
    if at least ``least`` of their distinct shingles of ``words`` words are common; links
    chain.  Texts that agree in a band are compared with leaders; what these comparisons
    leave apart goes through an exact join, so no link is lost.  A group without ids has a
    null class.
    """
    read = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    read = read.withColumn("node", text_key(F.col("text")))
    keyed = materialize(_band_keys(read, words, bands, band_size, least))
    nodes = keyed.groupBy("node").agg(F.first("bands").alias("bands"), F.first("size").alias("size"))
    pairs = materialize(_led(nodes, F.col("bands"), orders))
    # Where many texts are alike, but not enough, two bands together tell them apart.
    alike = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    double = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(3)), lambda step: F.transform(
        "bands", lambda key, i: F.xxhash64(key, F.get("bands", (i + step) % bands), step))))
    pairs = pairs.union(_led(alike, double, orders)).distinct()
    links = materialize(_links(read, pairs, words, least))
    labels = connected_components(links)
    openings = keyed.groupBy("node").agg(F.first("size").alias("size"), F.first("opening").alias("opening"))
    apart = openings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    more = _links(read, _between(apart, least), words, least)
    labels = connected_components(links.union(more))
    owned = keyed.groupBy("node").agg(F.min("doc_id").alias("least_id")).join(labels, "node", "left")
    owned = owned.withColumn("label", F.coalesce("label", "node"))
    classes = owned.groupBy("label").agg(F.min("least_id").alias("class_id"))
    return keyed.select("doc_id", "node").join(owned.join(classes, "label").select("node", "label", "class_id"), "node")


def one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicate_classes`: the one with
    the least id, or one without an id if none has any.  Columns stay as they are."""
    classes = near_duplicate_classes(docs, doc_id, text, **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node"))
    kept = classes.groupBy("label").agg(first.alias("row")).select(F.struct("row.doc_id", "row.node").alias("_row"))
    row = F.struct(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("node"))
    docs, named_back = set_aside(docs, "_row")
    # Repeated rows meet before the shuffle, so none of them can fill a task.
    return named_back(docs.withColumn("_row", row).dropDuplicates(["_row"]).join(kept, "_row", "left_semi").drop("_row"))
