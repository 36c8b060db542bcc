"""Main text of web pages: flat text blocks classified by a decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by its words
and link density, those of its neighbours, and the area it lies in; a tree trained on the
small table below decides which blocks are the article.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("area", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled blocks: the features in the order above, then 1 for article text.  The area is
#: 1 inside an article or main element, -1 in menus, headers, footers, sidebars, notices,
#: adverts, forms and comments, else 0.  Links is the share of words that are link text.
LABELLED = (
    # Blocks of an article, whatever their length and links.
    (1, 9, 0.0, 0, 0.0, 80, 0.0, 1), (1, 80, 0.02, 9, 0.0, 120, 0.0, 1), (1, 2, 0.0, 60, 0.0, 55, 0.1, 1),
    (1, 1, 1.0, 40, 0.0, 30, 0.0, 1), (1, 6, 1.0, 7, 1.0, 5, 1.0, 1), (1, 30, 0.6, 3, 0.0, 2, 0.0, 1),
    (1, 3, 0.0, 2, 1.0, 12, 0.1, 1), (1, 150, 0.0, 1, 1.0, 9, 0.3, 1), (1, 12, 0.0, 8, 0.0, 6, 0.5, 1),
    (1, 5, 0.4, 90, 0.0, 0, 0.0, 1), (1, 1, 0.0, 1, 0.0, 1, 0.0, 1), (1, 25, 1.0, 2, 1.0, 3, 1.0, 1),
    # Blocks of other areas, whatever they hold.
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 2, 1.0, 1, 1.0, 10, 0.0, 0), (-1, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 60, 0.0, 45, 0.0, 70, 0.0, 0), (-1, 35, 0.1, 80, 0.0, 30, 0.0, 0), (-1, 8, 0.0, 120, 0.0, 0, 0.0, 0),
    (-1, 120, 0.0, 3, 0.0, 4, 0.0, 0), (-1, 5, 0.0, 6, 0.0, 80, 0.0, 0), (-1, 3, 0.3, 50, 0.0, 2, 1.0, 0),
    (-1, 22, 0.0, 18, 0.0, 25, 0.0, 0), (-1, 1, 0.0, 1, 0.0, 1, 0.0, 0), (-1, 200, 0.0, 90, 0.0, 95, 0.0, 0),
    # Pages without such marks: running text, and short blocks beside it.
    (0, 70, 0.0, 8, 0.0, 90, 0.0, 1), (0, 110, 0.1, 70, 0.0, 60, 0.05, 1), (0, 28, 0.0, 45, 0.0, 50, 0.0, 1),
    (0, 18, 0.1, 60, 0.0, 40, 0.0, 1), (0, 40, 0.2, 2, 1.0, 3, 1.0, 1), (0, 7, 0.0, 3, 1.0, 85, 0.0, 1),
    (0, 5, 0.0, 75, 0.0, 64, 0.0, 1), (0, 9, 0.0, 50, 0.0, 38, 0.1, 1), (0, 20, 0.0, 30, 0.1, 2, 1.0, 1),
    (0, 60, 0.0, 2, 1.0, 4, 0.0, 1), (0, 66, 0.0, 4, 0.0, 1, 1.0, 1), (0, 35, 0.1, 3, 1.0, 70, 0.0, 1),
    (0, 90, 0.3, 1, 1.0, 0, 0.0, 1), (0, 24, 0.0, 3, 1.0, 50, 0.0, 1), (0, 55, 0.0, 0, 0.0, 0, 0.0, 1),
    # Lists of links, and short blocks among other short ones.
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 4, 1.0, 3, 1.0, 5, 1.0, 0), (0, 12, 0.8, 2, 1.0, 4, 0.9, 0),
    (0, 45, 0.9, 8, 1.0, 6, 1.0, 0), (0, 6, 0.9, 60, 0.0, 55, 0.0, 0), (0, 3, 0.0, 2, 1.0, 4, 1.0, 0),
    (0, 8, 0.0, 5, 0.8, 7, 0.0, 0), (0, 7, 0.1, 90, 0.0, 0, 0.0, 0), (0, 10, 0.0, 3, 0.0, 2, 0.5, 0),
    (0, 2, 0.0, 0, 0.0, 3, 1.0, 0), (0, 25, 0.7, 4, 1.0, 70, 0.0, 0), (0, 5, 0.0, 40, 0.0, 4, 1.0, 0),
)

_AREAS = {
    "article": 1, "main": 1, "nav": -1, "header": -1, "footer": -1, "aside": -1, "form": -1, "dialog": -1, "menu": -1,
}
#: Words in a class, id or role that name an area other than the article.
_OTHER_AREAS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navigation navbar menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice notification alert popup modal overlay "
    "newsletter subscribe signup login search comment comments disqus reply replies respond share sharing social related "
    "recommended pagination pager widget complementary contentinfo".split()
)
#: Words that may stand beside those in a name, as in "comment-list".  Any other one makes it
#: say something else: "comments-open" and "with-sidebar" are the article's own marks.
_BESIDE = frozenset(
    "area bar block body bottom box button buttons container content footer form global group header inner item items left "
    "links list main outer page primary right secondary section site thread top wrap wrapper".split()
)
_OWN_AREAS = frozenset("comment comments disqus reply replies respond".split())
_CONTAINERS = frozenset("div section ul ol dl table figure details fieldset".split()) | frozenset(_AREAS)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# A head isn't skipped as a whole: its end tag may be missing, and its text lies in these.
_SKIPPED = "script|style|noscript|template|iframe|textarea|select|button|svg|math|object|title|canvas|video|audio"
# As in browsers, a quote opens a value only after "=", and is an ordinary character elsewhere.
# Nothing is given back once it is read, and what a tag without an end takes stays as text, so
# a page is read once however broken its tags are.
_ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # A self-closed one has no content; a slash in an unquoted value doesn't close.
    rf"|<(?:{_SKIPPED})(?:\s+[^\s=>\"'/]++(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]++))?+)*+\s*/>"
    rf"|<({_SKIPPED})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _named_areas(attributes: str) -> set[str]:
    """The words for other areas in those names that consist of nothing else."""
    found = set()
    for match in _NAMED.findall(attributes):
        for name in "".join(match).lower().split():
            parts = set(re.findall("[a-z]{2,}", name))
            if parts <= _OTHER_AREAS | _BESIDE:
                found |= parts & _OTHER_AREAS
    return found


def _area(tag: str, attributes: str, around: int) -> int:
    """The area inside ``tag``: its own, else the one around it; -2 can't be left inward."""
    names = _named_areas(attributes) if attributes else set()
    if around == -2 or names & _OWN_AREAS:
        return -2
    if tag == "header" and around == 1:
        return 1  # an article's own heading
    if tag in _AREAS and not (names & _OTHER_AREAS):
        return _AREAS[tag] if _AREAS[tag] == 1 or tag == "header" else -2
    return -1 if names & _OTHER_AREAS else around


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The blocks of ``page`` in order: text, area, words, and words inside links."""
    blocks, parts, linked, in_link = [], [], 0, False
    open_tags: list[tuple[str, int]] = []
    open_now: Counter[str] = Counter()

    def flush() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            area = open_tags[-1][1] if open_tags else 0
            blocks.append((" ".join(words), max(area, -1), len(words), min(linked, len(words))))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            if in_link:
                linked += len(text.split())

    at = 0
    for match in _MARKUP.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[2], (match[3] or "").lower(), match[4]
        if not tag:
            continue
        if match[0][-1] != ">":
            add(match[0])
            continue
        if tag == "a":
            in_link = not closing
        if tag in _INLINE:
            continue
        flush()
        if tag in _CONTAINERS:
            if not closing:
                open_tags.append((tag, _area(tag, attributes, open_tags[-1][1] if open_tags else 0)))
                open_now[tag] += 1
            elif open_now[tag]:
                last = ""
                while last != tag:
                    last, _ = open_tags.pop()
                    open_now[last] -= 1
    add(page[at:])
    flush()
    return blocks


def train_tree(spark: SparkSession, labelled: tuple = LABELLED, depth: int = 6) -> tuple | float:
    """A decision tree over :data:`FEATURES`, trained on ``labelled``: nested
    (feature, threshold, tree up to it, tree above it), with predictions as leaves."""
    rows = spark.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1])) for r in labelled], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=1, seed=1).fit(rows.coalesce(1))
    lines = iter(model.toDebugString.splitlines()[1:])

    def node() -> tuple | float:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split()[1])
        feature, threshold = re.match(r"If \(feature (\d+) <= ([-\d.eE]+)\)", line).groups()
        low = node()
        next(lines)  # the matching Else
        return int(feature), float(threshold), low, node()

    return node()


def main_text(page: str | None, tree: tuple | float) -> str:
    """The blocks of ``page`` that ``tree`` takes for the article, joined by spaces."""
    blocks = text_blocks(page or "")
    share = [linked / words for _, _, words, linked in blocks]
    kept = []
    for i, (text, area, words, _) in enumerate(blocks):
        before = (blocks[i - 1][2], share[i - 1]) if i else (0, 0.0)
        after = (blocks[i + 1][2], share[i + 1]) if i + 1 < len(blocks) else (0, 0.0)
        features, found = (area, words, share[i], *before, *after), tree
        while isinstance(found, tuple):
            found = found[2] if features[found[0]] <= found[1] else found[3]
        if found:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with its markup column ``page`` replaced by the article's text in ``into``.

    A null or empty page, or one without an article, gives an empty text.  Rows are handled
    one by one; another column named ``into`` is replaced."""
    tree = train_tree(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (page, into)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), tree) for p in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, into])

    rows = pages.select(*kept, page)
    fields = [f for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, type(rows.schema)([*fields, type(rows.schema.fields[-1])(into, rows.schema[page].dataType)]))
