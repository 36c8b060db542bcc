"""Removes passages that occur more than once anywhere in the corpus, byte for byte.

A passage is a string of ``length`` bytes.  The least hash among the shorter strings in it
is its anchor; equal passages have equal anchors, so only runs of passages around anchors
that occur twice matter.  Runs that occur whole elsewhere are repeated throughout.  The
others, at the edges of copies, are resolved backward by hashed blocks: starting from all
passages as one group, each round splits the groups by the block of text before, drops
those of a single passage and stops at ``length``.  Runs
that crowd around one anchor, such as a notice in countless different texts, are too many
for one task: their passages are counted by hash, which combines before the shuffle.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profcast.llm.rolling import Substrings, byte_chunks, mix
from profcast.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 2 << 20


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    count, reach, least = len(values) - width + 1, 1, values
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:count], least[width - reach : width - reach + count])


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with the same anchor: row, first start in the chunk,
    number of starts, hash of the anchor and hash of the whole text of the run."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    strings = Substrings(data)
    hashes = mix(strings.every(anchor))
    bits = np.uint64(max(22, int(len(data)).bit_length()))
    places = np.arange(len(hashes), dtype=np.uint64)
    low = (np.uint64(1) << bits) - np.uint64(1)
    chosen = (_sliding_least(hashes & ~low | places, length - anchor + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(chosen)]
    whole = np.arange(len(chosen)) + length <= ends[row + 1]
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(chosen)))
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    text = mix(strings.of(starts, starts + counts - 1 + length) + counts.astype(np.uint64))
    return row[starts], starts, counts, hashes[chosen[starts]], text


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int, block: int = 50) -> np.ndarray:
    """Where strings of ``length`` bytes start that occur at least twice in the rows."""
    first = length % block or block
    row_end = np.repeat(ends[1:], np.diff(ends))
    starts = np.flatnonzero(np.arange(len(data)) + length <= row_end)
    # Strings with the same end form an interval; all have the empty one in common.
    at, interval = starts + length, np.zeros(len(starts), np.uint64)
    strings = Substrings(data)
    for size in (first, *[block] * ((length - first) // block)):
        before = at - size
        key = mix(mix(strings.of(before, at)) + interval)
        order = np.argsort(key)
        key = key[order]
        same = key[1:] == key[:-1]
        shared = np.zeros(len(key), bool)
        shared[1:] |= same
        shared[:-1] |= same
        at, interval = before[order[shared]], key[shared]
    return np.sort(at)


def _outline(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Per row its compressed text and its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in byte_chunks(batch.column(2), _CHUNK):
                rows, starts, counts, anchors, texts = anchored_runs(data, ends, length, anchor)
                cuts = pa.array(np.searchsorted(rows, np.arange(len(ends))), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(values)) for values in (
                    (starts - ends[rows]).astype(np.int32), counts.astype(np.int32), anchors.view(np.int64), texts.view(np.int64))]
                raw = data.tobytes()
                packed = [pa.compress(raw[a:b], "zstd", asbytes=True) for a, b in zip(ends, ends[1:])]
                part = batch.slice(row, len(ends) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(packed, pa.binary()), *lists],
                    ["row", "doc_id", "n_bytes", "packed", "start", "count", "anchor", "content"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("row", "doc_id", "text").mapInArrow(run, f"row long, doc_id {kind}, n_bytes long, packed binary, "
                                                           "start array<int>, count array<int>, anchor array<long>, content array<long>")


def _unpack(packed: pa.Scalar, size: pa.Scalar) -> bytes:
    return pa.decompress(packed.as_py(), size.as_py(), "zstd", asbytes=True) if size.as_py() else b""


def _run_texts(runs: DataFrame, length: int) -> DataFrame:
    """The text of each run (row, start, count, anchor, packed, n_bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, last, text = [], None, b""
            for row, start, count, packed, size in zip(*(batch.column(i) for i in (0, 1, 2, 4, 5))):
                if row != last:
                    last, text = row, _unpack(packed, size)
                texts.append(text[start.as_py() : start.as_py() + count.as_py() - 1 + length])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(texts, pa.binary())], ["row", "start", "count", "anchor", "text"])

    return runs.select("row", "start", "count", "anchor", "packed", "n_bytes").mapInArrow(
        run, "row long, start int, count int, anchor long, text binary"
    )


def _resolve(texts: DataFrame, length: int) -> DataFrame:
    """Parts of runs (row, start, count) whose passages occur twice among runs of the same
    anchor; those of several anchors are searched at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            column = table.column("text").combine_chunks()
            rows, begins = table.column("row").to_numpy(), table.column("start").to_numpy()
            _, data, ends = next(byte_chunks(column, 1 << 62))
            starts = repeated_starts(data, ends, length)
            of = np.searchsorted(ends, starts, "right") - 1
            new = np.ones(len(starts), bool)
            new[1:] = (starts[1:] != starts[:-1] + 1) | (of[1:] != of[:-1])
            first = np.flatnonzero(new)
            own = of[first]
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[own]), pa.array((begins[own] + starts[first] - ends[own]).astype(np.int32)),
                 pa.array(np.diff(np.append(first, len(starts))).astype(np.int32))], ["row", "start", "count"])

        held, size = [], 0
        for batch in batches:
            anchors = batch.column(3).to_numpy()
            # A group of runs is searched only when the next one has begun.
            if size + batch.nbytes > _CHUNK and held:
                change = np.flatnonzero(np.append(held[-1].column(3)[-1].as_py(), anchors[:-1]) != anchors)
                if len(change):
                    held.append(batch.slice(0, change[-1]))
                    yield found(pa.Table.from_batches(held))
                    batch, held, size = batch.slice(change[-1]), [], 0
            held.append(batch)
            size += batch.nbytes
        if held:
            yield found(pa.Table.from_batches(held))

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "row long, start int, count int")


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """Every passage of the runs: row, start, anchor and the hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, begins, anchors = (batch.column(i).to_numpy() for i in (0, 1, 3))
            for first, data, ends in byte_chunks(batch.column(4), _CHUNK // 8):
                at = np.arange(len(data) - length + 1)
                of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(at)]
                whole = at + length <= ends[of + 1]
                at, of, hashes = at[whole], of[whole], mix(Substrings(data).every(length))[whole]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[first + of]), pa.array((begins[first + of] + at - ends[of]).astype(np.int32)),
                     pa.array(anchors[first + of]), pa.array(hashes.view(np.int64))], ["row", "start", "anchor", "passage"])

    return texts.mapInArrow(run, "row long, start int, anchor long, passage long")


def _without_repeats(found: DataFrame, length: int) -> DataFrame:
    kind = dict(found.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for size, packed, hits in zip(batch.column(1), batch.column(2), batch.column(3)):
                text, parts, done, gone, count = _unpack(packed, size), [], 0, 0, 0
                for start, end in sorted((h["start"], h["start"] + h["count"] - 1 + length) for h in hits.as_py() or ()):
                    if start > done or not count:
                        parts.append(text[done:start])
                        count += 1
                        done = start
                    gone += max(0, end - done)
                    done = max(done, end)
                kept.append(b"".join(parts) + text[done:])
                removed.append(gone)
                spans.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.select("doc_id", "n_bytes", "packed", "hits").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, anchor: int = 64,
                   crowd: int = 20_000) -> DataFrame:
    """Every row of ``docs`` without the bytes of strings of ``length`` bytes that also
    start elsewhere, in another row or the same one: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.

    All copies go, the first too, so repeated rows of ``length`` bytes or more are left
    empty.  Null texts are empty; shorter texts stay whole.  Anchors with more than
    ``crowd`` different runs are resolved by counting passages; the result is the same."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    outlines = materialize(_outline(rows, length, anchor))
    runs = outlines.select("row", F.inline(F.arrays_zip("start", "count", "anchor", "content")))
    twice = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    runs = materialize(runs.join(twice, "anchor"))
    contents = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.first("row").alias("row"), F.first("start").alias("start"), F.first("count").alias("count"))
    contents = materialize(contents)
    copied = runs.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("row", "start", "count")
    mixed = materialize(contents.groupBy("anchor").agg(F.count("*").alias("k"), F.min("n").alias("least")).where("k > 1 and least = 1"))
    packed = outlines.select("row", "packed", "n_bytes")
    texts_at = lambda anchors: _run_texts(contents.join(anchors, "anchor", "left_semi").join(packed, "row"), length)
    hits = copied.union(_resolve(texts_at(mixed.where(F.col("k") <= crowd)), length))
    crowded = mixed.where(F.col("k") > crowd)
    if not crowded.isEmpty():
        passages = materialize(_passages(texts_at(crowded), length))
        shared = passages.groupBy("anchor", "passage").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "passage")
        hits = hits.union(passages.join(shared, ["anchor", "passage"]).select("row", "start", F.lit(1).alias("count")))
    hits = hits.groupBy("row").agg(
        F.collect_list(F.struct("start", "count")).alias("hits"))
    return _without_repeats(outlines.join(hits, "row", "left"), length).withColumnRenamed("doc_id", doc_id)
