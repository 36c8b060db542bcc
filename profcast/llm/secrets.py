"""Secret scan: keywords first, expressions only where a keyword lies, checksums last.

An Aho-Corasick automaton passes over the text once for all keywords.  An expression is
then anchored at each hit, and tokens that carry a checksum must fulfil it.
"""

from __future__ import annotations

import itertools
import re
import sys
import zlib
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks get these functions by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62_checksum(body: str) -> str:
    """The CRC-32 of ``body`` in six base-62 digits, as code-hosting tokens end with it."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


class Kind(NamedTuple):
    """A kind of secret: ``pattern`` is tried where one of ``keywords`` begins (in lower
    case if ``any_case``); ``valid`` judges the match."""

    name: str
    keywords: tuple[str, ...]
    any_case: bool
    pattern: str
    valid: Callable[[re.Match], bool]


def kinds() -> list[Kind]:
    """The kinds that are searched, in the order that breaks ties of the start."""
    hex_starts = tuple(map("".join, itertools.product("0123456789abcdef", repeat=4)))
    checked = lambda m: base62_checksum(m[1].decode()) == m[2].decode()
    return [
        Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), True,
             r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             lambda m: len(m[1]) >= 8),
        Kind("access", ("AKIA",), False, r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        Kind("hex", hex_starts, False, r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
        Kind("code_host", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), False,
             r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", checked),
        Kind("package_host", ("npm_",), False, r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", checked),
    ]


def scanner() -> Callable[[str | None], list[tuple[str, int, int]]]:
    """A function that finds the secrets of a text as (kind, start, end) in code points,
    by start, then in the order of :func:`kinds`.  Matches of a kind don't overlap."""
    found_kinds = kinds()
    expressions = [re.compile(k.pattern.encode()) for k in found_kinds]
    # Keywords in any case need the lower-cased text, the others the text as it is.
    automata = []
    for any_case in (False, True):
        words: dict[str, int] = {w: i for i, k in enumerate(found_kinds) if k.any_case == any_case for w in k.keywords}
        automaton = ahocorasick.Automaton()
        for word, kind in words.items():
            automaton.add_word(word, (len(word) - 1, kind))
        automaton.make_automaton()
        automata.append((any_case, automaton))

    def scan(text: str | None) -> list[tuple[str, int, int]]:
        # One character per byte keeps places of the automaton and the expressions equal.
        data = (text or "").encode("utf-8", "surrogatepass")
        spans, over = [], [0] * len(found_kinds)
        for any_case, automaton in automata:
            for last, (before, kind) in automaton.iter((data.lower() if any_case else data).decode("latin-1")):
                start = last - before
                if start < over[kind]:
                    continue
                match = expressions[kind].match(data, start)
                if match:
                    over[kind] = match.end()
                    if found_kinds[kind].valid(match):
                        spans.append((start, kind, match.end()))
        spans.sort()
        if len(data) == len(text or ""):
            return [(found_kinds[kind].name, start, end) for start, kind, end in spans]
        place = lambda at: len(data[:at].decode("utf-8", "surrogatepass"))
        return [(found_kinds[kind].name, place(start), place(end)) for start, kind, end in spans]

    return scan


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of the secrets in ``text``: kind, start and
    end (exclusive) in code points.  Null and empty texts have none; every row is scanned
    whole and alone, so repeated rows get equal results.  A column named ``into`` is
    replaced."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        scan = scanner()
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in scan(t)])

    return docs.withColumn(into, spans(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by one
    mask.  Other columns and texts without secrets, null included, stay as they are."""

    @F.pandas_udf(T.StringType())
    def masked(texts: pd.Series) -> pd.Series:
        scan = scanner()

        def one(value: str | None) -> str | None:
            parts, done = [], 0
            for _, start, end in scan(value):
                if start >= done:
                    parts += [value[done:start], mask]
                done = max(done, end)
            return "".join(parts) + value[done:] if parts else value

        return texts.map(one)

    return docs.withColumn(text, masked(F.col(text)))
