"""Code length of documents under byte-context and word models of the corpus.

The byte model is prediction by partial matching: a symbol's probability comes from the
longest context in which it was seen, an escape is paid for each longer one, and symbols
seen there are excluded below.  Counts are gathered from all training documents, so the
models grow with the corpus and never meet in one place: documents form blocks, each block
asks for the entries it needs, and gets just those back to score its texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profcast.llm.near_duplicates import _LOWER, _SPACE
from profcast.llm.rolling import Substrings, byte_chunks, mix
from profcast.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 1 << 20
#: Bytes of text that share the entries of one block.
_BLOCK = 64 << 20
#: Symbols: all bytes but the one that stands before a text; 0xFF, in no text, ends it.
_BEFORE, _END, _SYMBOLS = 0xFE, 0xFF, 255


def word_tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every word, A-Z as a-z, and of the end (key 0) of each row."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    before, after = np.append(False, inside), np.append(inside, False)
    starts = np.flatnonzero(after & (~before | edge))
    stops = np.flatnonzero(before & (~after | edge))
    count = len(ends) - 1
    rows = np.append(np.searchsorted(ends, starts, "right") - 1, np.arange(count))
    return rows, np.append(mix(Substrings(_LOWER[data]).of(starts, stops)), np.zeros(count, np.uint64))


def byte_grams(data: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every symbol with the ``order`` before it, the symbol lowest."""
    lengths = np.diff(ends)
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + order + 1)
    symbols = np.full(len(row), _BEFORE, np.uint8)
    last = np.cumsum(lengths + order + 1) - 1
    own = np.ones(len(row), bool)
    own[last] = False
    for back in range(order):
        own[last - lengths - order + back] = False
    symbols[own] = data
    symbols[last] = _END
    size = max(0, len(symbols) - order)
    keys = np.zeros(size, np.uint64)
    for back in range(order, -1, -1):
        keys <<= np.uint64(8)
        keys |= symbols[order - back : order - back + size]
    whole = row[:size] == row[order:]
    return row[order:][whole], keys[whole]


def _counted(keys: np.ndarray, learn: np.ndarray) -> pd.Series:
    """How often each key occurs where ``learn`` is set; keys that never do count 0."""
    codes, distinct = pd.factorize(keys)
    return pd.Series(np.bincount(codes[learn], minlength=len(distinct)), index=distinct)


def _blocks(docs: DataFrame, order: int) -> DataFrame:
    """Blocks of documents: ids, whether they are held out, compressed texts, and the keys
    of words and grams with their counts in training documents."""
    from pyspark import TaskContext

    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts: dict[str, list] = {"doc_id": [], "held_out": [], "packed": [], "size": [], "words": [], "grams": []}

        def block() -> pa.RecordBatch:
            nonlocal number
            number += 1
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = {"block": pa.array([number], pa.int64()), "doc_id": one(pa.concat_arrays(parts["doc_id"])),
                       "held_out": one(pa.concat_arrays(parts["held_out"])), "packed": one(pa.array(parts["packed"], pa.binary())),
                       "size": one(pa.array(parts["size"], pa.int64()))}
            for name in ("words", "grams"):
                sums = pd.concat(parts[name])
                sums = sums.groupby(sums.index).sum()
                columns[name] = one(pa.array(sums.index.to_numpy().view(np.int64)))
                columns[name + "_seen"] = one(pa.array(sums.to_numpy().astype(np.int64)))
            for held in parts.values():
                held.clear()
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        for batch in batches:
            held_out = batch.column(1).to_numpy(zero_copy_only=False)
            for row, data, ends in byte_chunks(batch.column(2), _CHUNK):
                count = len(ends) - 1
                parts["doc_id"].append(batch.column(0).slice(row, count))
                parts["held_out"].append(batch.column(1).slice(row, count))
                raw = data.tobytes()
                parts["packed"] += [pa.compress(raw[a:b], "zstd", asbytes=True) for a, b in zip(ends, ends[1:])]
                parts["size"] += np.diff(ends).tolist()
                learn = ~held_out[row : row + count]
                for name, (rows, keys) in (("words", word_tokens(data, ends)), ("grams", byte_grams(data, ends, order))):
                    parts[name].append(_counted(keys, learn[rows]))
                if sum(parts["size"]) >= _BLOCK:
                    yield block()
        if parts["size"]:
            yield block()

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run, f"block long, doc_id array<{kind}>, held_out array<boolean>, packed array<binary>, size array<long>, "
             "words array<long>, words_seen array<long>, grams array<long>, grams_seen array<long>")


def gram_probabilities(grams: DataFrame, order: int) -> DataFrame:
    """``key`` and ``value``, the logarithm to base 10 of the probability of the last symbol
    of each gram after the others, from ``grams`` (key, seen), seen 0 or more times."""
    lower = None
    for depth in range(order + 1):
        mask = (1 << 8 * (depth + 1)) - 1
        level = grams.groupBy(F.col("key").bitwiseAND(mask).alias("key")).agg(F.sum("seen").alias("seen"))
        context = Window.partitionBy(F.shiftright("key", 8))
        known = F.col("seen") > 0
        totals = {"total": F.sum("seen").over(context), "distinct": F.sum(known.cast("long")).over(context)}
        if lower is None:
            # Below all contexts, every symbol not yet seen is equally likely.
            level = level.withColumns(totals).withColumn("rest", 1 / F.greatest(F.lit(1), _SYMBOLS - F.col("distinct")))
        else:
            level = level.join(lower, F.col("key").bitwiseAND(mask >> 8) == F.col("_key")).withColumns(
                totals | {"excluded": F.sum(F.when(known, F.col("_seen")).otherwise(0)).over(context)})
            new = F.col("_distinct") - F.col("distinct")
            whole = F.col("_total") - F.col("excluded") + new
            level = level.withColumn("rest", F.when(F.col("_seen") > 0, F.col("_seen") / F.greatest(F.lit(1), whole)).otherwise(
                F.when(whole > 0, new / F.greatest(F.lit(1), whole)).otherwise(1.0) * F.col("_rest")))
        columns = ("key", "seen", "total", "distinct", "rest")
        lower = level.select(*[F.col(c).alias("_" + c) for c in columns])
    all_of = F.greatest(F.lit(1), F.col("_total") + F.col("_distinct"))
    escape = F.when(F.col("_total") > 0, F.col("_distinct") / all_of).otherwise(1.0)
    chance = F.when(F.col("_seen") > 0, F.col("_seen") / all_of).otherwise(escape * F.col("_rest"))
    return lower.select(F.col("_key").alias("key"), F.log10(chance).alias("value"))


def _answers(blocks: DataFrame, name: str, part: int, values: DataFrame) -> DataFrame:
    """The ``values`` (key, value) that each block asks for in column ``name``."""
    wanted = blocks.select("block", F.explode(name).alias("key"))
    return wanted.join(values, "key").select("block", F.lit(part).alias("part"), "key", F.col("value").cast("double"))


def _score(rows: DataFrame, order: int, kind: str, total: int, distinct: int) -> DataFrame:
    """Scores the texts of each block (part 2), which follow its words (0) and grams (1)."""
    base = float(np.log10(total + distinct + 1))

    def look_up(keys: np.ndarray, entries: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        codes, own = pd.factorize(keys)
        return entries[1][np.searchsorted(entries[0], own)][codes]

    def scored(texts: pa.RecordBatch, entries: list) -> Iterator[pa.RecordBatch]:
        ids, held, packed, size = texts.column(4).flatten()
        at, sizes = 0, size.to_numpy()
        while at < len(sizes):
            until = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), _CHUNK, "right")))
            raw = [pa.decompress(packed[k].as_py(), int(sizes[k]), "zstd", asbytes=True) if sizes[k] else b"" for k in range(at, until)]
            data, ends, count = np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum(sizes[at:until])), until - at
            of_row = lambda rows, values: np.bincount(rows, weights=values, minlength=count)
            word_rows, words = word_tokens(data, ends)
            times, tokens = look_up(words, entries[0]), np.bincount(word_rows, minlength=count)
            gram_rows, grams = byte_grams(data, ends, order)
            columns = [
                ids.slice(at, count), held.slice(at, count), pa.array(tokens, pa.int64()),
                pa.array(of_row(word_rows, times > 0).astype(np.int64)),
                pa.array(of_row(word_rows, np.log10(times + 1.0)) - tokens * base),
                pa.array(of_row(gram_rows, look_up(grams, entries[1]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
            at = until

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, gathered, entries = None, ([], []), []
        for batch in batches:
            blocks, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (parts[1:] != parts[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(blocks)]):
                if blocks[start] != block:
                    block, gathered, entries = blocks[start], ([], []), []
                piece = batch.slice(start, end - start)
                if parts[start] < 2:
                    gathered[parts[start]].append((piece.column(2).to_numpy().view(np.uint64), piece.column(3).to_numpy()))
                    continue
                if not entries:
                    for pairs in gathered:
                        keys, values = (np.concatenate(c) for c in zip(*pairs))
                        ranks = np.argsort(keys)
                        entries.append((keys[ranks], values[ranks]))
                        pairs.clear()
                yield from scored(piece, entries)

    return rows.repartition("block").sortWithinPartitions("block", "part").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", order: int = 4) -> DataFrame:
    """The logarithm to base 10 of every document's probability, learnt from the rows where
    ``held_out`` is false or null.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those
    that training texts hold), ``train_tokens``, ``base_score`` (words by add-one counts)
    and ``score`` (bytes after up to ``order`` others).  Null texts are empty and consist
    of their end; repeated rows count and are scored each."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = materialize(_blocks(rows, order))
    seen = lambda name: blocks.select(F.inline(F.arrays_zip(F.col(name).alias("key"), F.col(name + "_seen").alias("seen")))).toDF(
        "key", "seen").groupBy("key").agg(F.sum("seen").alias("seen"))
    words, grams = materialize(seen("words")), materialize(seen("grams"))
    total, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.when(F.col("seen") > 0, 1))).first()
    kind = dict(rows.dtypes)["doc_id"]
    texts = blocks.select("block", F.explode(F.arrays_zip("doc_id", "held_out", "packed", "size")).alias("doc"))
    entries = _answers(blocks, "words", 0, words.select("key", F.col("seen").alias("value"))).union(
        _answers(blocks, "grams", 1, gram_probabilities(grams, order)))
    parts = entries.withColumn("doc", F.lit(None).cast(texts.schema["doc"].dataType)).unionByName(
        texts.withColumn("part", F.lit(2)), allowMissingColumns=True)
    scored = _score(parts, order, kind, total, distinct)
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumnRenamed("doc_id", doc_id)
