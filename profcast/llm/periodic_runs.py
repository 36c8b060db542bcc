"""Runs of words that repeat with a short period, such as a sentence written again and again.

A square is a stretch of words followed at once by the same stretch.  Squares are caught
while words are appended.  For every power of two there is a catcher for each completed block
of so many words.  A square of period p holds, in its first half, a completed block of the
largest power of two up to (p + 1) / 2, and the same block again p words later.  So each
appended word ends one suffix per power that is compared with the two blocks whose catchers
wait for it: the number of comparisons per word grows with the logarithm of the longest period.
Caught squares of one period whose blocks follow each other merge into one run, which then
only has to be extended by less than a block on either side.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from profcast.llm.common import WHITE_SPACE, with_result
from profcast.llm.rolling import byte_chunks, mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 4 << 20


class Run(NamedTuple):
    start: int
    length: int
    period: int


class SquareCatcher:
    """Catches repeated blocks in a sequence of words, given as numbers, that grows at its end."""

    def __init__(self, longest_period: int):
        self.levels = max(0, (longest_period + 1).bit_length() - 1)
        self.words = np.zeros(0, np.int64)
        #: By power of two, a hash of so many words from each position on.
        self._suffixes = [np.zeros(0, np.uint64)] * self.levels

    def append(self, words: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Takes further words.  Returns, for each block size, the starts of the blocks that
        the new words repeat and the distances at which they do."""
        self.words = np.append(self.words, words)
        caught, shorter = [], None
        for level in range(self.levels):
            size, known = 1 << level, self._suffixes[level]
            if level == 0:
                new = mix(self.words[len(known) :].astype(np.uint64))
            else:
                half = size // 2
                firsts = shorter[len(known) : max(len(known), len(shorter) - half)]
                new = mix(firsts * np.uint64(3) + shorter[len(known) + half : len(known) + half + len(firsts)])
            suffixes, found = np.append(known, new), []
            self._suffixes[level] = shorter = suffixes
            # Two blocks wait: the last ones that start 2 * size - 1 words back or more.
            starts = np.arange(len(known), len(suffixes))
            for back in (2 * size - 1, 3 * size - 1):
                blocks = (starts - back) // size * size
                first = int(np.searchsorted(blocks, 0))
                equal = first + np.flatnonzero(suffixes[blocks[first:]] == new[first:])
                found.append((blocks[equal], starts[equal] - blocks[equal]))
            caught.append((size, *map(np.concatenate, zip(*found))))
        return caught


def _merged(words: np.ndarray, size: int, blocks: np.ndarray, periods: np.ndarray, least_length: int, exponent: int) -> Iterator[Run]:
    """The runs that caught squares with blocks of ``size`` words make up."""
    if not len(blocks):
        return
    order = np.lexsort((blocks, periods))
    blocks, periods = blocks[order], periods[order]
    breaks = np.flatnonzero((np.diff(periods) != 0) | (np.diff(blocks) != size)) + 1
    firsts, lasts = np.append(0, breaks), np.append(breaks, len(blocks)) - 1
    # A long enough run repeats this many words at least, less than a block at each end.
    repeated = np.maximum(least_length, exponent * periods[firsts]) - periods[firsts]
    covered = blocks[lasts] + size - blocks[firsts]
    for at in np.flatnonzero(covered + 2 * (size - 1) >= repeated):
        begin, end, period = int(blocks[firsts[at]]), int(blocks[lasts[at]]) + size, int(periods[firsts[at]])
        if not np.array_equal(words[begin:end], words[begin + period : end + period]):
            continue  # a hash in common only
        low = max(0, begin - size)
        before = words[low:begin] != words[low + period : begin + period]
        after = words[end : end + size]
        after = after[: max(0, len(words) - end - period)] != words[end + period : end + period + size]
        begin -= int(before[::-1].argmax()) if before.any() else len(before)
        end += int(after.argmax()) if after.any() else len(after)
        length = end + period - begin
        if length >= max(least_length, exponent * period):
            yield Run(begin, length, period)


def find_runs(words: np.ndarray, longest: int, least_length: int = 6, exponent: int = 4) -> list[Run]:
    """Runs in ``words``, none of which is over ``longest`` words long, by start and period."""
    catcher = SquareCatcher(longest // exponent)
    found: dict[tuple[int, int], int] = {}
    for size, blocks, periods in catcher.append(words):
        for start, length, period in _merged(catcher.words, size, blocks, periods, least_length, exponent):
            # What repeats with a period does so with its multiples, over the same words.
            found[start, length] = min(period, found.get((start, length), period))
    return sorted(Run(start, length, period) for (start, length), period in found.items())


def _runs_of_texts(texts: pa.Array, least_length: int, exponent: int) -> tuple[list[list[Run]], pa.Array]:
    """Runs of every text and the text without their repetitions."""
    lists = pc.split_pattern_regex(pc.utf8_trim(texts.cast(pa.string()), WHITE_SPACE), "[ \t-\r]+")
    parents = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists)
    if len(words) and pc.any(pc.equal(words, "")).as_py():
        filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        words, parents = words.filter(pa.array(filled)), parents[filled]
    counts = np.bincount(parents, minlength=len(texts))
    offsets = np.append(0, np.cumsum(counts))
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs: list[list[Run]] = [[] for _ in counts]
    kept = np.ones(len(numbers), bool)
    # Texts of about the same length go together, parted by numbers that occur once.
    group = np.frexp(counts)[1]
    for scale in np.unique(group[counts >= least_length]):
        rows = np.flatnonzero((group == scale) & (counts >= least_length))
        lengths = counts[rows]
        begins = np.cumsum(lengths + 1) - lengths - 1
        row_of = np.repeat(np.arange(len(rows)), lengths)
        place = np.arange(len(row_of)) + row_of
        source = np.arange(len(row_of)) - (begins - np.arange(len(rows)))[row_of] + offsets[rows][row_of]
        sequence = -1 - np.arange(len(row_of) + len(rows))
        sequence[place] = numbers[source]
        for start, length, period in find_runs(sequence, int(lengths.max()), least_length, exponent):
            at = int(np.searchsorted(begins, start, "right")) - 1
            inside = start - int(begins[at])
            runs[rows[at]].append(Run(inside, length, period))
            first = offsets[rows[at]] + inside
            kept[first + period : first + length] = False
    left = np.append(0, np.cumsum(kept))[offsets]
    kept_words = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    return runs, pc.binary_join(kept_words, " ")


def collapse_runs(docs: DataFrame, text: str = "text", least_length: int = 6, exponent: int = 4) -> DataFrame:
    """``docs`` with ``periodic``, a struct of ``runs`` (start, length and period in words) and
    ``collapsed``, the words of the text without those that repeat a run's first period.

    A run is a stretch of words with the smallest period q, at least ``least_length`` and
    ``exponent`` * q words long, that can't be extended.  Words are parted by ASCII white
    space.  Null and empty texts have no runs and an empty ``collapsed``.  Rows are judged
    alone, so repeated ones have equal results and an empty table gives an empty one.  Other
    columns stay, except one named ``periodic``, which is an error.
    """
    fields = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))

    def compute(texts: pa.Array) -> pa.Array:
        texts, parts = pc.fill_null(texts, ""), [pa.array([], pa.struct([("runs", fields), ("collapsed", pa.string())]))]
        for row, _, ends in byte_chunks(texts, _CHUNK):
            runs, collapsed = _runs_of_texts(texts.slice(row, len(ends) - 1), least_length, exponent)
            listed = pa.array([[run._asdict() for run in of_text] for of_text in runs], fields)
            parts.append(pa.StructArray.from_arrays([listed, collapsed], ["runs", "collapsed"]))
        return pa.concat_arrays(parts)

    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    return with_result(docs, text, "periodic", kind, compute)
