"""Short codes for vectors: each of several equal parts is replaced by the number of the
nearest entry in a codebook of its own.

The nearest entry is found by the equal-average search.  Entries are sorted by the sum of
their components, and the search goes outward from the sum of the part.  By Cauchy's
inequality the squared difference of two sums, over the number of components, is at most the
squared distance, so the search ends on a side once that bound is above the best distance.
The bound must be above it, not equal, so that ties go to the lower number.

Components are whole numbers, which makes codes, codebooks and errors the same for any
partitioning of the rows.  Only sums for each entry leave a task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profcast.llm.common import with_result
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows searched together, and entries added to their search at a time.
_ROWS, _STEP = 1024, 32
#: Components of this size or more would not leave squared distances within 64 bits.
LARGEST = 1 << 26
#: Below this size, distances come out exactly in double precision.
_SMALL = 1 << 21


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``parts`` to all ``entries``, in whole numbers."""
    if max(np.abs(parts).max(), np.abs(entries).max()) < _SMALL and parts.shape[1] <= 256:
        one, other = parts.astype(float), entries.astype(float)
        squares = (one * one).sum(axis=1)[:, None] + (other * other).sum(axis=1) - 2 * one @ other.T
        return squares.astype(np.int64)
    return np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` for each of ``parts``, and its squared distance."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, width = entries.sum(axis=1)[order], parts.shape[1]
    chosen, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    by_sum = np.argsort(parts.sum(axis=1), kind="stable")
    for begin in range(0, len(parts), _ROWS):
        rows = by_sum[begin : begin + _ROWS]
        block = parts[rows]
        own = block.sum(axis=1)
        best, index = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), len(entries))
        low = high = int(np.searchsorted(sums, own[len(own) // 2]))

        def within(gap: np.ndarray) -> bool:
            """Whether an entry this far away by its sum may still be as near as the best."""
            gap = np.maximum(gap, 0).astype(float)
            return bool(np.any(gap * gap / width <= best * (1 + 1e-12)))

        while True:
            spans = []
            if low > 0 and within(own - sums[low - 1]):
                spans.append((max(0, low - _STEP), low))
                low = spans[-1][0]
            if high < len(sums) and within(sums[high] - own):
                spans.append((high, min(len(sums), high + _STEP)))
                high = spans[-1][1]
            if not spans:
                break
            for start, end in spans:
                numbers = np.sort(order[start:end])
                found = squared_distances(block, entries[numbers])
                at = found.argmin(axis=1)
                least, number = found[np.arange(len(rows)), at], numbers[at]
                nearer = (least < best) | ((least == best) & (number < index))
                best, index = np.where(nearer, least, best), np.where(nearer, number, index)
        chosen[rows], distance[rows] = index, best
    return chosen, distance


def _whole(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Rows of whole components, rounded down after scaling."""
    return np.floor(vectors.flatten().to_numpy().astype(float) * scale).astype(np.int64).reshape(-1, width)


def _usable(vector: Column, width: int, scale: int) -> Column:
    """Whether a vector has ``width`` finite components within the range of the codes."""
    fits = lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False))
    return (F.size(vector) == width) & F.forall(vector, fits)


def _codebooks_after(rows: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """``books`` with every entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, part_width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, part_width + 1), np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), parts * part_width, scale)
            for part in range(parts):
                own = whole[:, part * part_width : (part + 1) * part_width]
                number, _ = nearest_entries(own, books[part])
                np.add.at(totals[part], number, np.column_stack([own, np.ones(len(own), np.int64)]))
        used = np.flatnonzero(np.repeat(totals[:, :, -1].ravel() > 0, part_width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], ["at", "total"])

    sums = rows.select("vector").mapInArrow(run, "at bigint, total bigint").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(parts * entries * (part_width + 1), np.int64)
    totals[sums.column("at").to_numpy()] = sums.column("total").to_numpy()
    totals = totals.reshape(parts, entries, part_width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes``, a struct of the entry ``numbers`` by part and the squared
    distance ``error``, and the codebooks as an array by part, entry and component.

    Components count as whole numbers, floor(scale * x).  The codebooks start with the parts
    of the vectors with the least ids and move to the means of their parts ``rounds`` times;
    entries that nothing is nearest to stay.

    Vectors are dropped if they are null, hold a null or non-finite component, or one of
    2^26 / scale or more, or have another length than the vector with the least id among
    the others.  Its length must be a multiple of ``parts``.  Repeated ids are ordered by
    their vectors; null ids come last.  Where nothing is left, result and codebooks are
    empty.  Other columns stay, except one named ``codes``, which is an error.
    """
    first = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    ordered = lambda rows, count: rows.orderBy(F.asc_nulls_last("id"), "vector").limit(count).toArrow().column("vector")
    sizes = ordered(first.where(_usable(F.col("vector"), F.size("vector"), scale) & (F.size("vector") > 0)), 1)
    width = len(sizes[0]) if len(sizes) else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    kept = vectors.where(_usable(F.col(vector), F.lit(width), scale) & F.lit(width > 0))
    books = np.zeros((parts, 0, 0), np.int64)
    if width:
        seeds = _whole(ordered(first.where(_usable(F.col("vector"), F.lit(width), scale)), entries).combine_chunks(), width, scale)
        books = np.ascontiguousarray(seeds.reshape(len(seeds), parts, width // parts).transpose(1, 0, 2))
        for _ in range(rounds):
            books = _codebooks_after(kept.select(F.col(vector).alias("vector")), books, scale)
    part_width = width // parts

    def compute(column: pa.Array) -> pa.Array:
        whole = _whole(column, width, scale)
        found = [nearest_entries(whole[:, part * part_width : (part + 1) * part_width], books[part]) for part in range(parts)]
        numbers = pa.array(np.column_stack([number for number, _ in found]).ravel(), pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1) * parts, pa.int32()), numbers)
        return pa.StructArray.from_arrays([lists, pa.array(sum(error for _, error in found))], ["numbers", "error"])

    return with_result(kept, vector, "codes", "struct<numbers: array<int>, error: bigint>", compute), books
