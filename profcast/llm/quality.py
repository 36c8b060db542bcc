"""Rule-based quality filter: a table of thresholds compiled into one projection.

All measures are built-in expressions over the text, so a document is judged where it is
read, without a shuffle and without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profcast.llm.common import WHITE_SPACE, let, words_of

#: Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on", "with", "as", "by", "this", "are",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "des", "auf", "für", "ist", "im", "nicht", "ein", "eine",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est", "pour", "dans", "qui", "par", "au",
    "el", "y", "los", "se", "del", "las", "por", "con", "no", "una", "su", "para", "lo",
)

#: Characters counted as symbols by the base measure.
SYMBOLS = "[#*$%&|<>]"

# Bits that hold the start of a window beside its hash; longer texts take a slower way.
_START_BITS = 21


class Rule(NamedTuple):
    """A measure must lie within [least, most]; None leaves that side open."""

    measure: str
    least: float | None
    most: float | None


#: Thresholds a document must meet besides the base limits.
RULES = (
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("shouts_per_word", None, 0.25),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_line_share", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Starts of windows are first sorted as single numbers, part of the window's hash above
    the start, which leaves the few with an equal neighbour; those are compared by the
    whole hash.  The starts that remain then add the words that the previous one has not
    covered."""
    every = F.sequence(F.lit(0), F.size(words) - 3)
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def likely(ordered: Column) -> Column:
        near = lambda x, at: F.coalesce(F.shiftright(F.get(ordered, at).bitwiseXOR(x), _START_BITS) == 0, F.lit(False))
        starts = F.filter(ordered, lambda x, k: near(x, k - 1) | near(x, k + 1))
        return F.transform(starts, lambda x: x.bitwiseAND((1 << _START_BITS) - 1).cast("int"))

    def equal(ordered: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    packed = F.transform(every, lambda i: F.shiftleft(window(i), _START_BITS) + i)
    starts = F.when(F.size(words) >= 1 << _START_BITS, every).otherwise(let(F.sort_array(packed), likely))
    hashed = F.transform(starts, lambda i: F.struct(window(i).alias("h"), i.alias("i")))
    covered = F.aggregate(
        F.sort_array(let(F.sort_array(hashed), equal)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")),
        lambda seen: seen["n"],
    )
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(covered)


def measures(text: Column) -> Column:
    """A struct of all measures of ``text`` (null counts as empty)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    by_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).alias("n_stop_words"),
        ),
    )
    by_lines = let(
        lines,
        lambda rows: F.struct(
            F.size(rows).alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        ),
    )
    return let(
        F.struct(by_words.alias("w"), by_lines.alias("l")),
        lambda m: F.struct(
            m["w"]["n_words"].alias("n_words"),
            m["w"]["word_chars"].alias("word_chars"),
            (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
            m["l"]["n_dup_lines"].alias("n_dup_lines"),
            m["w"]["n_repeat_words"].alias("n_repeat_words"),
            (F.size(F.split(text, "!")) - 1).cast("long").alias("n_shouts"),
            m["w"]["n_stop_words"].cast("long").alias("n_stop_words"),
            m["l"]["n_lines"].cast("long").alias("n_lines"),
        ),
    )


def _ratios(m: Column) -> dict[str, Column]:
    share = lambda part, whole: m[part] / F.greatest(m[whole], F.lit(1))
    return {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "shouts_per_word": share("n_shouts", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
    }


def judge(
    docs: DataFrame,
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    into: str = "quality",
) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed`` and ``kept``.

    A document fails the base limits with fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words lie in repeated three-word windows.  It is kept if
    it passes those and every rule.  A null or empty text has no words and fails.  Rows
    are judged one by one, so repeated rows get the same verdict; an existing column named
    ``into`` is replaced.
    """

    def verdict(m: Column) -> Column:
        ratios = _ratios(m)
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        passed = ~failed
        for rule in rules:
            if rule.least is not None:
                passed = passed & (ratios[rule.measure] >= rule.least)
            if rule.most is not None:
                passed = passed & (ratios[rule.measure] <= rule.most)
        return F.struct(m.alias("measures"), failed.alias("base_failed"), passed.alias("kept"))

    return docs.withColumn(into, let(measures(F.col(text)), verdict))
