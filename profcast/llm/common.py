"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that part words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order: runs of anything but white space."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))


def with_result(df: DataFrame, column: str, into: str, kind: str, compute: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with a column ``into`` of the type ``kind`` that ``compute`` makes from Arrow
    arrays of ``column``.  All other columns stay; one named ``into`` is an error."""
    if into in df.columns:
        raise ValueError(f"rename the column {into}, which is the name of the result")
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, compute(batch.column(at))], [*batch.schema.names, into])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *T.StructType.fromDDL(f"{into} {kind}").fields]))


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with its own columns of these names renamed, so that work on it may use the names,
    and a function that names them as before."""
    moved = {name: next(free for k in range(1, 1000) if (free := name + "_" * k) not in df.columns and free not in names) for name in names if name in df.columns}
    back = {free: name for name, free in moved.items()}
    return df.withColumnsRenamed(moved), lambda result: result.withColumnsRenamed(back)
