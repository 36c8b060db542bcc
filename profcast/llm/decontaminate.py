"""Benchmark decontamination with a Wu-Manber search for many strings at once.

Texts and benchmark items become lower-case words joined by single spaces, so a window of
item words occurs exactly where its string does.  A table of shifts, looked up by the last
bytes under the search window, skips places where no string can lie; where the shift is
zero, the strings that share those bytes are compared.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profcast.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A-Z to a-z, digits, a-z and bytes of non-ASCII characters as they are, others to a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def word_string(text: str | None) -> tuple[bytes, int]:
    """The words of ``text`` with a space before, between and after them, and their number."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    return b" " + b"".join(w + b" " for w in words), len(words)


def windows(text: str | None, size: int) -> set[bytes]:
    """The strings of all ``size`` consecutive words; fewer words are one window, none give none."""
    string, count = word_string(text)
    words = string.split()
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, count - size + 1))} if count else set()


class WuManber:
    """Finds every occurrence of many strings of two bytes or more."""

    def __init__(self, strings: Iterable[bytes]):
        # One short string would cut all shifts down, so strings of like length share tables.
        groups: dict[int, list[bytes]] = defaultdict(list)
        for string in set(strings):
            groups[len(string).bit_length()].append(string)
        self._tables = [self._table(group) for group in groups.values()]

    @staticmethod
    def _table(group: list[bytes]) -> tuple[int, int, dict[bytes, int], dict[bytes, list[bytes]]]:
        least = min(map(len, group))
        block = min(8, max(2, least // 2))
        shifts: dict[bytes, int] = {}
        buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for string in group:
            for end in range(block, least + 1):
                piece = string[end - block : end]
                shifts[piece] = min(least - end, shifts.get(piece, least))
            buckets[string[least - block : least]].append(string)
        return least, block, shifts, dict(buckets)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every (start, string) in ``text``."""
        size = len(text)
        for least, block, shifts, buckets in self._tables:
            far, end, shift_of = least - block + 1, least, shifts.get
            while end <= size:
                piece = text[end - block : end]
                shift = shift_of(piece, far)
                if shift:
                    end += shift
                    continue
                for string in buckets[piece]:
                    if text.startswith(string, end - least):
                        yield end - least, string
                end += 1


def hit_ranges(search: WuManber, text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Every occurrence as (first word, end word, string)."""
    at = word = 0
    for start, string in sorted(search.search(text)):
        word += text.count(b" ", at, start)
        at = start
        yield word, word + string.count(b" ") - 1, string


def _blocks(items: DataFrame, item: str, text: str, size: int, most: int) -> Iterator[dict[bytes, list[str]]]:
    """The windows of all items with the ids they belong to, at most about ``most`` at once."""
    block: dict[bytes, set[str]] = defaultdict(set)
    for row in items.select(F.col(item).cast("string"), text).toLocalIterator():
        for window in windows(row[1], size):
            block[window] |= set() if row[0] is None else {row[0]}
        if len(block) >= most:
            yield {w: sorted(ids) for w, ids in block.items()}
            block = defaultdict(set)
    yield {w: sorted(ids) for w, ids in block.items()}


_FOUND = "n_words long, ranges array<struct<start:int,end:int>>, items array<string>"


def _scan(docs: DataFrame, key: str, text: str, block: dict[bytes, list[str]]) -> DataFrame:
    """Per row: ``key``, its number of words, the merged ranges of hit words and the items."""
    owners = docs.sparkSession.sparkContext.broadcast(block)
    kind = dict(docs.dtypes)[key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = WuManber(owners.value)
        for batch in batches:
            counts, ranges, items = [], [], []
            for value in batch.column(1):
                string, count = word_string(value.as_py())
                merged: list[dict[str, int]] = []
                found: set[str] = set()
                for start, end, window in hit_ranges(search, string):
                    found.update(owners.value[window])
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                counts.append(count)
                ranges.append(merged)
                items.append(sorted(found))
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ranges, spans),
                 pa.array(items, pa.list_(pa.string()))],
                ["key", "n_words", "ranges", "items"],
            )

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"key {kind}, {_FOUND}")


def _covered(ranges):
    """Words covered by sorted ranges."""
    return F.aggregate(
        F.sort_array(ranges),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, r: F.struct(
            F.greatest(seen["end"], r["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(seen["end"], r["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    block_windows: int = 500_000,
) -> DataFrame:
    """Which words of each document lie in a window of ``window_words`` benchmark words.

    Returns per row of ``docs``: the document's id, ``n_words``, ``n_hit``, ``items`` (ids
    of items with occurring windows, as sorted strings) and ``contaminated``.  A shorter
    item is one window; one without words occurs nowhere.  An item without id marks words
    but isn't listed.  Null and empty texts have no words.  Repeated rows get one result
    each.  The benchmark goes to the tasks in blocks of about ``block_windows`` windows;
    usually one holds it all, and then nothing is shuffled.
    """
    blocks = _blocks(items, item_id, item_text, window_words, block_windows)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        found = _scan(docs, doc_id, text, block).withColumnRenamed("key", doc_id)
    else:
        # Rows need a key of their own to bring the results of several blocks together.
        rows = materialize(docs.select(doc_id, text).withColumn("_row", F.monotonically_increasing_id()))
        scans = _scan(rows, "_row", text, block)
        while following is not None:
            scans = scans.unionByName(_scan(rows, "_row", text, following))
            following = next(blocks, None)
        merged = scans.groupBy("key").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("ranges")).alias("ranges"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        found = rows.select(doc_id, "_row").join(merged, F.col("_row") == F.col("key")).drop("_row", "key")
    return found.select(
        doc_id, "n_words", _covered(F.col("ranges")).alias("n_hit"), "items",
        (F.size("ranges") > 0).alias("contaminated"),
    )


def clean_of_benchmark(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without any benchmark window; null texts stay."""
    window_words = options.get("window_words", 10)
    for block in _blocks(items, options.get("item_id", "item_id"), options.get("item_text", "text"), window_words,
                         options.get("block_windows", 500_000)):
        windows_of = docs.sparkSession.sparkContext.broadcast(list(block))

        def run(batches: Iterator[pa.RecordBatch], held=windows_of) -> Iterator[pa.RecordBatch]:
            search = WuManber(held.value)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text))
                clean = [next(search.search(word_string(t.as_py())[0]), None) is None for t in texts]
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
