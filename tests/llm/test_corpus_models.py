"""Operators that learn from the whole corpus, against brute force on small made-up texts."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from profcast.llm import language_model, near_duplicates, repeats
from profcast.llm.components import connected_components


def texts_frame(spark, texts):
    rows = [(i % 290, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5)


@pytest.fixture(scope="module")
def made_up():
    """Texts of shared pieces, with nulls, empty, repeated and self-repeating ones."""
    chance = random.Random(1)
    pieces = ["".join(chance.choice("abé ") for _ in range(30)) for _ in range(12)]
    part = lambda: chance.choice(pieces) if chance.random() < 0.6 else chance.choice("abcdef")
    texts = ["".join(part() for _ in range(chance.randint(0, 14))) for _ in range(290)]
    return texts + [None, "", "x" * 60, texts[0], texts[0], "a", "a b", None]


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeats_equal_brute_force(spark, made_up, crowd):
    length, rows = 20, [(t or "").encode() for t in made_up]
    times = Counter(t[i : i + length] for t in rows for i in range(len(t) - length + 1))
    want = Counter()
    for i, text in enumerate(rows):
        gone = {k for s in range(len(text) - length + 1) if times[text[s : s + length]] > 1 for k in range(s, s + length)}
        want[i % 290, len(text), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(text) if k not in gone)] += 1
    found = repeats.remove_repeats(texts_frame(spark, made_up), length=length, anchor=8, crowd=crowd)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == want
    assert repeats.remove_repeats(texts_frame(spark, made_up).where("false")).count() == 0


def plain_ppm(history, symbol, contexts):
    """Prediction by partial matching, straight from its definition."""
    chance, excluded = 1.0, set()
    for depth in range(len(history), -1, -1):
        seen = {s: n for s, n in contexts[history[len(history) - depth :]].items() if s not in excluded}
        if not seen:
            continue
        whole = sum(seen.values()) + len(seen)
        if symbol in seen:
            return chance * seen[symbol] / whole
        chance *= len(seen) / whole
        excluded |= set(seen)
    return chance / (255 - len(excluded))


def test_scores_equal_their_definitions(spark, made_up):
    order, held = 2, F.col("doc_id") % 3 == 0
    got = language_model.score_documents(texts_frame(spark, made_up), held, order=order).collect()
    contexts, tokens = {}, Counter()
    lookup = type("Contexts", (dict,), {"__missing__": lambda self, key: {}})
    padded = [b"\xfe" * order + (t or "").encode() + b"\xff" for t in made_up]
    split = [(t or "").lower().encode().split() + [None] for t in made_up]
    for i, text in enumerate(padded):
        if i % 290 % 3:
            tokens.update(split[i])
            for at, depth in itertools.product(range(order, len(text)), range(order + 1)):
                counts = contexts.setdefault(text[at - depth : at], {})
                counts[text[at]] = counts.get(text[at], 0) + 1
    contexts, total = lookup(contexts), sum(tokens.values())
    want = Counter()
    for i, text in enumerate(padded):
        score = sum(math.log10(plain_ppm(text[at - order : at], text[at], contexts)) for at in range(order, len(text)))
        base = sum(math.log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in split[i])
        want[i % 290, i % 290 % 3 == 0, len(split[i]), sum(w in tokens for w in split[i]), total, round(base, 5), round(score, 5)] += 1
    names = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")
    assert Counter((*[r[n] for n in names], round(r.base_score, 5), round(r.score, 5)) for r in got) == want


def brute_force_groups(texts):
    """The least place of each text's group, all texts compared with all."""
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(group, 2):
        if (texts[i] or "") == (texts[j] or "") or len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j])):
            group = [group[i] if g == group[j] else g for g in group] if group[i] < group[j] else [group[j] if g == group[i] else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "a b", "A  B", "a b c", "one"]
    for _ in range(25):
        original = [chance.choice(words) for _ in range(chance.randint(5, 120))]
        for _ in range(chance.choice([1, 1, 2, 9])):
            copy = list(original)
            for _ in range(chance.choice([0, 0, 1, 2, 5])):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
    group = brute_force_groups(texts)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(group))
    kept = near_duplicates.one_of_each_class(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.near_duplicate_classes(docs.where("false")).count() == 0


def test_near_duplicates_in_a_crowd_of_one_boilerplate(spark):
    # Made-up texts: all share 240 words; only pairs with little text of their own are alike.
    chance = random.Random(3)
    own = lambda count: " ".join(f"v{chance.randrange(10**9)}" for _ in range(count))
    shared = " ".join(f"w{i}" for i in range(240))
    texts = [f"{shared} {own(60)}" for _ in range(700)]
    for place in (50, 333):
        texts[place] = f"{shared} {own(25)}"
    # Pairs with 24 more words in common, and texts that repeat another one many times.
    for place in range(100, 140, 2):
        more = own(24)
        texts[place], texts[place + 1] = (f"{shared} {more} {own(28)}" for _ in range(2))
    for place in range(400, 480, 2):
        texts[place] = own(100)
        texts[place + 1] = " ".join([texts[place]] * 6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(brute_force_groups(texts)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}
