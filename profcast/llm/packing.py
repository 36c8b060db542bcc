"""Packing tokenised documents into training sequences, best fit first.

Tasks pack the pieces they read into sequences.  Full ones are final; the others go on as
single items to the next of a few rounds, each of which joins the remainders of several
groups by best fit, so that no task ever sees more than its share.
"""

from __future__ import annotations

import sys
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profcast.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How byte-level tokenizers part a text before merging bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_tokenizer(model: str) -> Callable[[str], bytes]:
    """A function from text to ids (little-endian unsigned 32-bit) for the byte-level
    tokenizer whose JSON is ``model``.

    Its vocabulary runs in the faster of two libraries; texts that hold the string of a
    special token go to the tokenizer itself, which turns that into one id."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    # Vocabularies write printable bytes as themselves and the others as U+0100 onward.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    bytes_of = {chr(b): b for b in printable}
    bytes_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(map(bytes_of.get, t)): i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    return encode


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Pieces (start, length) of at most ``most`` tokens; only the first may be shorter."""
    first = length % most or min(length, most)
    return [(0, first)] + [(at, most) for at in range(first, length, most)]


def best_fit(sizes: list[int], most: int) -> tuple[list[int], list[int], list[int]]:
    """Packs items, largest first, each into the fullest bin that still takes it.
    Returns the bin and offset of every item, and the fill of every bin."""
    bins, offsets, fills = [0] * len(sizes), [0] * len(sizes), []
    free: list[int] = []  # room sizes that some bin has, in order
    with_room: dict[int, list[int]] = {}
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        at = bisect_left(free, size)
        if at == len(free):
            room, chosen = most, len(fills)
            fills.append(0)
        else:
            room = free[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], free[at]
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        if left := room - size:
            if left not in with_room:
                with_room[left] = []
                insort(free, left)
            with_room[left].append(chosen)
    return bins, offsets, fills


_PIECES = "piece int, start long, length long, ids_crc32 long, bin long, offset long, fill long"


def _pack_locally(docs: DataFrame, doc_id: str, text: str, model: str, most: int, end_id: int, block: int) -> DataFrame:
    """Every piece with the bin of its block of about ``block`` pieces."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[doc_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_tokenizer(held.value), end_id.to_bytes(4, "little")
        next_bin = TaskContext.get().partitionId() << 36
        ids, rows = [], []

        def packed() -> pa.RecordBatch:
            nonlocal next_bin, ids, rows
            pieces = pd.DataFrame(rows, columns=["piece", "start", "length", "ids_crc32"])
            bins, offsets, fills = best_fit(pieces["length"].tolist(), most)
            pieces["bin"] = [next_bin + b for b in bins]
            pieces["offset"] = offsets
            pieces["fill"] = [fills[b] for b in bins]
            next_bin += len(fills)
            columns = [pa.concat_arrays(ids), pa.array(pieces["piece"], pa.int32())]
            columns += [pa.array(pieces[c], pa.int64()) for c in pieces.columns[1:]]
            ids, rows = [], []
            return pa.RecordBatch.from_arrays(columns, ["doc_id", *pieces.columns])

        for batch in batches:
            of_rows = []
            for row, value in enumerate(batch.column(1)):
                tokens = encode(value.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(tokens) // 4, most)):
                    rows.append((piece, start, length, zlib.crc32(tokens[4 * start : 4 * (start + length)])))
                    of_rows.append(row)
            ids.append(batch.column(0).take(pa.array(of_rows, pa.int64())))
            if len(rows) >= block:
                yield packed()
        if rows:
            yield packed()

    return docs.select(doc_id, F.coalesce(F.col(text), F.lit("")).alias(text)).mapInArrow(
        run, f"doc_id {kind}, {_PIECES}"
    )


def _merge_round(bins: DataFrame, most: int) -> DataFrame:
    """Joins underfull bins within each ``team``: bin, the bin it moves into, its place
    there and that one's fill."""

    def join(key: tuple, team: pd.DataFrame) -> pd.DataFrame:
        team = team.sort_values("bin", ignore_index=True)
        into, offsets, fills = best_fit(team["fill"].tolist(), most)
        name: dict[int, int] = {}
        for b, target in zip(team["bin"], into):
            name.setdefault(target, b)
        return pd.DataFrame(
            {"bin": team["bin"], "into": [name[t] for t in into], "shift": offsets, "fill": [fills[t] for t in into]}
        )

    return bins.groupBy("team").applyInPandas(join, "bin long, into long, shift long, fill long")


def pack(
    docs: DataFrame,
    model: str,
    doc_id: str = "doc_id",
    text: str = "text",
    most: int = 2048,
    end_id: int = 0,
    block: int = 50_000,
    slack: int = 8,
    team_size: int = 16,
    rounds: int = 3,
) -> DataFrame:
    """Places every document, as ids followed by ``end_id``, in sequences of ``most`` tokens.

    ``model`` is the JSON of a byte-level tokenizer.  Only documents longer than ``most``
    are cut.  Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty
    text is the end id alone; repeated rows are packed each.

    Sequences with at most ``slack`` free tokens are final at once.  The others are joined
    in up to ``rounds`` rounds among ``team_size`` times more blocks each; those over half
    full can only take small ones, so a round passes on the bins it could not fill.
    """
    local = materialize(_pack_locally(docs, doc_id, text, model, most, end_id, block))
    # The first row of a bin stands for it.
    half_open = F.col("fill") < most - slack
    open_bins = local.where((F.col("offset") == 0) & half_open).select("bin", "fill")
    moves, joined = None, 1
    for _ in range(rounds):
        joined *= team_size
        step = materialize(_merge_round(open_bins.withColumn("team", F.expr(f"shiftright(bin, 36) div {joined}")), most))
        if moves is None:
            moves = step.select("bin", "into", "shift")
        else:
            later = step.select(F.col("bin").alias("into"), F.col("into").alias("_to"), F.col("shift").alias("_more"))
            moves = moves.join(later, "into", "left").select(
                "bin", F.coalesce("_to", "into").alias("into"),
                (F.col("shift") + F.coalesce("_more", F.lit(0))).alias("shift"),
            )
        open_bins = step.where((F.col("bin") == F.col("into")) & half_open).select("bin", "fill")
        if not open_bins.where(F.shiftright("bin", 36) >= joined).limit(1).count():
            break
    return local.join(moves, "bin", "left").select(
        F.col("doc_id").alias(doc_id), "piece", "start", "length", "ids_crc32",
        F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
