"""Personal data in texts: fixed patterns, and a model for what is written in other ways.

Email and IP addresses, payment cards and international phone numbers have exact patterns.
Phone numbers without a country code, spelled-out email addresses, names and bank accounts
don't; a semi-Markov conditional random field finds them.  It scores whole spans, by their
shape and the words around them, and dynamic programming over spans of bounded length picks
boundaries and kinds together.  The model is trained on the labelled sentences of
:mod:`profcast.llm.personal_examples`, which takes about a second.

Only text near digits, spelled-out signs and words that announce a name can hold a span that
the model may choose, so the rest is never parsed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from profcast.llm.common import with_result
from profcast.llm.personal_examples import SENTENCES, VALUES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds with a fixed pattern, and kinds that the model adds.
FIXED = ("email", "ip", "card", "phone")
LEARNED = ("email", "phone", "name", "account")

#: The most tokens and characters of a span that the model may choose.
MOST_TOKENS, MOST_CHARS = 14, 80

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# Starting only where digits start, and never giving any back, keeps these linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_ANNOUNCES = "mr|mrs|ms|dr|herr|frau|señor|señora|madame|monsieur|name"
_TRIGGER = re.compile(rf"[0-9]|[(\[]\s?at\s?[)\]]|\bat\b(?=[^.]{{1,40}}\bdot\b)|\b(?:{_ANNOUNCES})\b", re.IGNORECASE)
#: The same for whole columns, without look-ahead.
_ANY_TRIGGER = rf"(?i)[0-9@]|[(\[]\s?at\s?[)\]]|\bat\b.{{1,40}}\bdot\b|\b(?:{_ANNOUNCES})\b"
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    fixed: bool


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    over = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > over and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            over = domain.end()
        else:
            over = at + 1
        at = text.find("@", over)


def fixed_spans(text: str) -> list[Span]:
    """Personal data with a fixed pattern, by kind and start."""
    found = [Span("email", *span, True) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in match[0].split(".")):
            found.append(Span("ip", *match.span(), True))
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append(Span(kind, *match.span(), True))
    return found


# --- the model ---------------------------------------------------------------------------

def _class_of(token: str) -> str:
    """What a token looks like, as far as spans are told apart by it."""
    if token.isdigit():
        return f"9{min(len(token), 16)}"
    if token.lower() in ("at", "dot"):
        return token.lower()
    if not token[0].isalnum():
        return token
    if re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]*", token):
        return "IBAN" if len(token) > 4 else "IB"
    if any(c.isdigit() for c in token):
        return "mixed"
    return "Word" if token[0].isupper() else "word"


def _possible(shape: tuple[str, ...], near: str, before: str) -> bool:
    """Whether a span of this shape, after the tokens ``near`` and ``before``, can be personal
    data."""
    first, last = shape[0], shape[-1]
    if first in ("IB", "IBAN"):
        return all(c[0] == "9" or c == "Word" for c in shape[1:]) and (first == "IBAN" or len(shape) > 3)
    if first[0] == "9" or first == "(":
        digits = sum(int(c[1:]) for c in shape if c[0] == "9")
        return last[0] == "9" and 7 <= digits <= 15 and all(c[0] == "9" or c in "()-./" for c in shape)
    if first in ("Word", "word", "mixed") and last in ("Word", "word") and "at" in shape:
        at = shape.index("at")
        plain = all(c in ("Word", "word", "mixed", "at", "dot") or c in "._-()[]" or c[0] == "9" for c in shape)
        return plain and at < len(shape) - 2 and ("dot" in shape[at:] or (shape[at - 1] in "([" and "." in shape[at:]))
    announced = (near if before in (".", ":", "is") else before) in _ANNOUNCES.split("|")
    return announced and len(shape) <= 4 and last == "Word" and all(c in ("Word", ".") for c in shape)


class Look(NamedTuple):
    """All that the model knows of a span: the classes of its tokens and the words around it."""

    shape: tuple[str, ...]
    near: str
    before: str
    after: str


def _features(look: Look) -> tuple[str, ...]:
    """Names of what holds for a span as a whole and for its surroundings."""
    shape = look.shape
    digits = sum(int(c[1:]) for c in shape if c[0] == "9")
    groups = [c[1:] for c in shape if c[0] == "9"]
    signs = "".join(sorted({c for c in shape if len(c) == 1}))
    words = sum(c in ("Word", "word", "mixed") for c in shape)
    return (
        "any", f"digits {digits}", f"groups {len(groups)}", f"sizes {'-'.join(groups[:4])}", f"signs {signs}", f"words {min(words, 5)}",
        f"starts {shape[0][:1] if digits else shape[0]}", f"ends {shape[-1][:1] if digits else shape[-1]}", f"spelled {'at' in shape} {'dot' in shape}",
        f"after {look.before}", f"near {look.near}", f"near {look.before}", f"before {look.after}",
    )


class Candidate(NamedTuple):
    first: int
    end: int
    look: Look


def _candidates(tokens: list[str]) -> list[Candidate]:
    """Spans of ``tokens`` that can be personal data, by their end."""
    classes = [_class_of(token) for token in tokens]
    words = ["", "", *(token.lower() if c in ("word", "Word", "at") or len(c) == 1 else c[:1] for token, c in zip(tokens, classes)), ""]
    found = []
    for first in range(len(tokens)):
        if classes[first] not in ("Word", "word", "mixed", "IB", "IBAN", "(") and classes[first][0] != "9":
            continue
        number, digits = classes[first] == "(" or classes[first][0] == "9", 0
        for end in range(first + 1, min(len(tokens), first + MOST_TOKENS) + 1):
            last = classes[end - 1]
            digits += int(last[1:]) if last[0] == "9" else 0
            if number and (digits > 15 or last[0] not in "9()-./"):
                break
            if number and (digits < 7 or last[0] != "9"):
                continue
            shape = tuple(classes[first:end])
            if _possible(shape, words[first], words[first + 1]):
                found.append(Candidate(first, end, Look(shape, words[first], words[first + 1], words[end + 2])))
    return sorted(found, key=lambda c: c.end)


def _log_sum(values: np.ndarray, axis: int = 0) -> np.ndarray:
    return np.logaddexp.reduce(values, axis=axis)


class Model:
    """Weights of features by kind, and of a kind right after another one (or after none)."""

    def __init__(self, weights: dict[str, np.ndarray], follows: np.ndarray):
        self.weights, self.follows = weights, follows
        self._scores: dict[Look, np.ndarray] = {}

    def score(self, look: Look) -> np.ndarray:
        """Weight of each kind for a span.  Tables repeat few looks, so known ones are kept."""
        if look not in self._scores:
            if len(self._scores) >= 50_000:
                self._scores.clear()
            self._scores[look] = sum((self.weights[name] for name in _features(look) if name in self.weights), np.zeros(len(LEARNED)))
        return self._scores[look]

    def best(self, count: int, candidates: list[Candidate]) -> list[tuple[int, int, int]]:
        """First token, end and kind of the spans in the best reading of ``count`` tokens."""
        best = np.full((count + 1, len(LEARNED) + 1), -np.inf)
        best[0, 0] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        at = 0
        for end in range(1, count + 1):
            best[end, 0] = best[end - 1].max()
            while at < len(candidates) and candidates[at].end == end:
                first = candidates[at].first
                reached = best[first][:, None] + self.follows
                total = reached.max(axis=0) + self.score(candidates[at].look)
                for kind in np.flatnonzero(total > best[end, 1:]):
                    best[end, kind + 1] = total[kind]
                    back[end, int(kind) + 1] = first, int(reached[:, kind].argmax())
                at += 1
        chosen, end, state = [], count, int(best[count].argmax())
        while end:
            if state:
                first, before = back[end, state]
                chosen.append((first, end, state - 1))
                end, state = first, before
            else:
                end -= 1
                state = int(best[end].argmax())
        return chosen[::-1]


def labelled_sentences(sentences: list[str], values: dict[str, list[str]], fillings: int = 4) -> list[tuple[list[str], set]]:
    """Tokens of each sentence, filled in ``fillings`` times, and its spans with their kinds."""
    made = []
    for number, sentence in enumerate(sentences):
        for turn in range(fillings if "{" in sentence else 1):
            tokens, spans = [], set()
            for place, word in enumerate(sentence.split()):
                kind = word.strip("{}")
                if word[0] == "{":
                    filling = _TOKEN.findall(values[kind][(number + 3 * turn + place) % len(values[kind])])
                    if kind in LEARNED:
                        spans.add((len(tokens), len(tokens) + len(filling), LEARNED.index(kind)))
                    tokens += filling
                else:
                    tokens += _TOKEN.findall(word)
            made.append((tokens, spans))
    return made


def train(examples: list[tuple[list[str], set]], steps: int = 40, rate: float = 0.5, decay: float = 0.002) -> Model:
    """The model under which the labelled ``examples`` are most likely, by gradient steps."""
    parsed = [(len(tokens), _candidates(tokens), spans) for tokens, spans in examples]
    names = {name: i for i, name in enumerate(dict.fromkeys(f for _, found, _ in parsed for c in found for f in _features(c.look)))}
    kinds = len(LEARNED)
    weights, follows = np.zeros((len(names), kinds)), np.zeros((kinds + 1, kinds))
    sums = [np.full_like(weights, 1e-8), np.full_like(follows, 1e-8)]
    indexed = [(count, [(c.first, c.end, np.array([names[f] for f in _features(c.look)])) for c in found], spans) for count, found, spans in parsed if found]
    for _ in range(steps):
        slope, follow_slope = -decay * weights, -decay * follows
        for count, found, spans in indexed:
            scores = [weights[at].sum(axis=0) for _, _, at in found]
            ahead = np.full((count + 1, kinds + 1), -1e9)
            ahead[0, 0] = 0
            behind = np.full((count + 1, kinds + 1), -1e9)
            behind[count] = 0
            at = 0
            for end in range(1, count + 1):
                ahead[end, 0] = _log_sum(ahead[end - 1])
                while at < len(found) and found[at][1] == end:
                    ahead[end, 1:] = np.logaddexp(ahead[end, 1:], _log_sum(ahead[found[at][0]][:, None] + follows) + scores[at])
                    at += 1
            by_first = sorted(range(len(found)), key=lambda i: -found[i][0])
            at = 0
            for first in range(count - 1, -1, -1):
                behind[first] = behind[first + 1, 0]
                while at < len(by_first) and found[by_first[at]][0] == first:
                    i = by_first[at]
                    behind[first] = np.logaddexp(behind[first], _log_sum(follows + scores[i] + behind[found[i][1], 1:], axis=1))
                    at += 1
            total = _log_sum(ahead[count])
            ends = {(end, kind) for _, end, kind in spans}
            for (first, end, features), score in zip(found, scores):
                expected = np.exp(ahead[first][:, None] + follows + score + behind[end, 1:] - total)
                actual = np.zeros_like(expected)
                for kind in range(kinds):
                    if (first, end, kind) in spans:
                        actual[next((k + 1 for k in range(kinds) if (first, k) in ends), 0), kind] = 1
                np.add.at(slope, features, (actual - expected).sum(axis=0))
                follow_slope += actual - expected
        for values, change, squares in zip((weights, follows), (slope, follow_slope), sums):
            squares += change**2
            values += rate * change / np.sqrt(squares)
    return Model({name: weights[i] for name, i in names.items()}, follows)


@lru_cache(maxsize=1)
def trained_model() -> Model:
    """The model of the labelled sentences that come with the library."""
    return train(labelled_sentences(SENTENCES, VALUES))


def _parts(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text around triggers, wide enough for every span and its surroundings."""
    begin = end = -1
    for match in _TRIGGER.finditer(text):
        low, high = max(0, match.start() - 2 * MOST_CHARS), min(len(text), match.end() + 2 * MOST_CHARS)
        if low > end:
            if end >= 0:
                yield begin, end
            begin = low
        end = high
    if end >= 0:
        yield begin, end


def personal_spans(text: str, model: Model) -> list[Span]:
    """All personal data in ``text``: that of fixed patterns, by kind and start, and what the
    model adds apart from it."""
    fixed = fixed_spans(text)
    taken = sorted((span.start, span.end) for span in fixed)
    added, at = [], 0
    for begin, end in _parts(text):
        tokens = [match.span() for match in _TOKEN.finditer(text, begin, end)]
        free = []
        for first, last in tokens:
            while at < len(taken) and taken[at][1] <= first:
                at += 1
            free.append(at == len(taken) or last <= taken[at][0])
        blocked = np.append(0, np.cumsum(~np.array(free, bool)))
        candidates = [
            c for c in _candidates([text[first:last] if last - first <= MOST_CHARS else "_" for first, last in tokens])
            if blocked[c.end] == blocked[c.first] and tokens[c.end - 1][1] - tokens[c.first][0] <= MOST_CHARS
        ]
        if candidates:
            added += [Span(LEARNED[kind], tokens[first][0], tokens[last - 1][1], False) for first, last, kind in model.best(len(tokens), candidates)]
    return fixed + added


SPANS = "array<struct<kind: string, start: int, end: int, fixed: boolean>>"


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal", model: Model | None = None) -> DataFrame:
    """``docs`` with an array column ``into`` of the personal data in ``text``: kind, start and
    end (exclusive) in code points, and whether a fixed pattern found it.

    Patterns are searched from left to right, each on its own; spans that the model adds
    overlap no other.  Null and empty texts have none.  Rows are read whole and alone, so
    repeated ones have equal results, and an empty table gives an empty one.  Other columns
    stay, except one named ``into``, which is an error.
    """
    used = model or trained_model()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())]))

    def compute(texts: pa.Array) -> pa.Array:
        some = pc.match_substring_regex(texts, _ANY_TRIGGER).to_pylist()
        return pa.array([[span._asdict() for span in personal_spans(one.as_py(), used)] if any_of else [] for one, any_of in zip(texts, some)], kind)

    return with_result(docs, text, into, SPANS, compute)
