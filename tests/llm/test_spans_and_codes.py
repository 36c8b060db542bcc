"""Vector codes, personal data and periodic runs, compared with plain versions."""

from __future__ import annotations

import math
import random
import re

import pytest

from profcast.llm import periodic_runs, personal_data
from profcast.llm.vector_codes import compress_vectors


def plain_codes(vectors: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int, scale: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in sorted(vectors)]
    width = len(whole[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in whole[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, entry), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for _, v in whole:
                groups.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(book)]
    found = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in whole}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_a_plain_search(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(8)]) for i in range(90)]
    rows += [(200 + i, rows[i % 7][1]) for i in range(20)] + [(300, [30000.0, -5.0] * 4), (301, [0.0] * 8)]
    bad = [(900, None), (901, [0.1, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [1e30] * 8), (905, [0.5] * 4), (906, [])]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(5)
    coded, books = compress_vectors(frame, parts=2, entries=16, rounds=3)
    expected, expected_books = plain_codes(rows, 2, 16, 3, 1024)
    assert {r.vec_id: (r.codes.numbers, r.codes.error) for r in coded.collect()} == expected
    assert books.tolist() == expected_books


def test_codes_of_few_and_of_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 4, "a"), (1, [0.5] * 4, "a"), (None, [0.25] * 4, None)], "vec_id long, embedding array<float>, part string")
    coded, books = compress_vectors(frame)
    assert sorted((r.vec_id or 0, r.codes.numbers, r.codes.error) for r in coded.collect()) == [(0, [2] * 4, 0), (1, [0] * 4, 0), (1, [0] * 4, 0)]
    assert coded.columns == ["vec_id", "embedding", "part", "codes"] and books.shape == (4, 3, 1)
    nothing, books = compress_vectors(frame.where("vec_id > 5"))
    assert nothing.collect() == [] and books.size == 0
    with pytest.raises(ValueError, match="rename"):
        compress_vectors(frame.withColumnRenamed("part", "codes"))


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying all periods at all places."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - begin + period
            if length >= max(6, 4 * period):
                found.setdefault((begin, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_plain_search(spark):
    draw = random.Random(5)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "\ta b a b a b a b\n", "            x"]
    for _ in range(300):
        words = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.choice([7, 30, 90]))]
        start, period = draw.randrange(len(words)), draw.randrange(1, 12)
        words[start:] = [words[min(start + i % period, len(words) - 1)] for i in range(len(words) - start)]
        texts.append(" ".join(words))
    texts.append(" ".join(f"w{i % 7001}" for i in range(30_000)) + " end")
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs.collapse_runs(frame).collect():
        words = [w for w in re.split("[ \t-\r]+", row.text or "") if w]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 30_000, 7001)]
        assert [tuple(r) for r in row.periodic.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.periodic.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(frame.where("doc_id < 0")).collect() == []


def test_squares_are_caught_while_words_are_appended():
    np = periodic_runs.np
    draw = random.Random(7)
    words = np.array([draw.choice([1, 2]) for _ in range(50)] + [1, 2, 3] * 30)
    whole = {size: set(zip(b.tolist(), p.tolist())) for size, b, p in periodic_runs.SquareCatcher(30).append(words)}
    one, caught = periodic_runs.SquareCatcher(30), {size: set() for size in whole}
    for at, word in enumerate(words):
        for size, blocks, periods in one.append(np.array([word])):
            # A block is caught by the very word that completes its repetition.
            assert all(b + p + size == at + 1 for b, p in zip(blocks, periods))
            caught[size] |= set(zip(blocks.tolist(), periods.tolist()))
    assert caught == whole


#: Made up for this test, as are all numbers, names and addresses in it.
FIXED_CASES = [
    ("write to a.b@c.de@f.gh or x@y@z.org, not @k.com or m@n", [("email", "a.b@c.de"), ("email", "y@z.org")]),
    ("hosts 1.2.3.4.5.6.7.8 and 300.1.1.1 and 000255.0.0.1", [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "000255.0.0.1")]),
    ("4111 1111-1111 1111, 4111111111111112", [("card", "4111 1111-1111 1111")]),
    ("é +1 (555) 010-7788. +12 34", [("phone", "+1 (555) 010-7788")]),
]


@pytest.mark.parametrize("text, expected", FIXED_CASES)
def test_fixed_patterns(text, expected):
    assert [(s.kind, text[s.start : s.end]) for s in personal_data.fixed_spans(text)] == expected


def test_fixed_patterns_equal_their_expressions():
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    draw = random.Random(11)
    for _ in range(3000):
        text = "".join(draw.choice("a1.@-é 29") for _ in range(40))
        spans = personal_data.fixed_spans(text)
        assert [(s.start, s.end) for s in spans if s.kind == "email"] == [m.span() for m in re.finditer(email, text)]
        wanted = [m.span() for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s.start, s.end) for s in spans if s.kind == "ip"] == wanted


def test_model_finds_most_of_what_it_was_not_trained_on(spark):
    """Sentences and values of this test are made up, and none is among the labelled ones."""
    held_out = [
        ("Ring the shop on {} today", "phone", "(555) 010-1234"), ("You can call {} or come by", "phone", "555-010-6677"),
        ("Fax and phone: {}", "phone", "030 555 01 23"), ("Send it to {} soon", "email", "kim dot low at example dot org"),
        ("questions go to {}", "email", "desk (at) example.net"), ("We thank Mr. {} for this", "name", "Tom Low"),
        ("her name is {}", "name", "Kim Low"), ("Geld an {} senden", "account", "DE11 9999 0000 1111 2222 33"),
        ("Frau {} ist da", "name", "Petra Klein"), ("phone {} again", "phone", "0151 5550 1234"),
    ]
    clean = ["In 1998-2004 it rose by 1,234.50 to 2024-05-01.", "Look at the dot on the map at noon.", "The name of the rose. Mr. and Mrs. left.", "Version 2.0.11 costs 300 - 400."]
    rows = [(i, sentence.format(value)) for i, (sentence, _, value) in enumerate(held_out)] + [(100 + i, t) for i, t in enumerate(clean)] + [(200, None), (201, "")]
    found = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.personal] for r in
             personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[i] == [(kind, value)] for i, (_, kind, value) in enumerate(held_out)) >= 9
    assert all(found[i] == [] for i in found if i >= 100)


def test_long_texts_of_digits_and_letters_take_linear_time():
    model = personal_data.trained_model()
    for text in ("a" * 500_000 + "@", "1" * 500_000, "1.1" * 150_000, "+1(" * 100_000, "12 345 " * 5_000):
        personal_data.personal_spans(text, model)
