"""Packing: tokens against the tokenizer itself, places against the rules of a layout."""

import os
import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from profcast.llm import packing, queries

MOST = 2048


def as_bytes(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_tokens_equal_the_tokenizers(spark, tables_mid):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    encode = packing.byte_tokenizer(queries.tokenizer_model())
    texts = [r.text for r in spark.read.parquet(tables_mid + "/documents.parquet").select("text").collect()]
    texts += ["", " ", "\n\n x  y\t\tz ", "it's 'really' 12 €3 <|endoftext|> end", "a\u00a0b\u2028c  ", "日本語 ١٢٣ e\u0301", "'", "!'s"]
    for text in texts:
        assert encode(text) == as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_best_fit_overlaps_nothing(sizes):
    bins, offsets, fills = packing.best_fit(sizes, 100)
    rows = defaultdict(list)
    for size, b, offset in zip(sizes, bins, offsets):
        rows[b].append((offset, size))
    for b, items in rows.items():
        at = 0
        for offset, size in sorted(items):
            assert offset == at
            at += size
        assert at == fills[b] <= 100
    # Two bins at most half full would have been one.
    assert sum(f <= 50 for f in fills) <= 1


def test_layout_of_all_documents(spark, tables_odd):
    docs = spark.read.parquet(tables_odd + "/documents.parquet").repartition(40)
    extra = spark.createDataFrame([(-1, None, "en", "x", 0)], docs.schema)
    encode = packing.byte_tokenizer(queries.tokenizer_model())
    rows = packing.pack(docs.union(extra), queries.tokenizer_model(), most=MOST, team_size=4, block=10).collect()
    want = defaultdict(int)
    for r in docs.union(extra).collect():
        tokens = encode(r.text or "") + bytes(4)
        for piece, (start, length) in enumerate(packing.cut(len(tokens) // 4, MOST)):
            want[r.doc_id, piece, start, length, zlib.crc32(tokens[4 * start : 4 * (start + length)])] += 1
    got, places = defaultdict(int), defaultdict(list)
    for r in rows:
        got[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        places[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for items in places.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= MOST
    _, _, fills = packing.best_fit([r.length for r in rows], MOST)
    assert len(places) <= 1.05 * len(fills)


def test_cut_and_empty_table(spark):
    assert packing.cut(5, 4) == [(0, 1), (1, 4)] and packing.cut(8, 4) == [(0, 4), (4, 4)] and packing.cut(1, 4) == [(0, 1)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, queries.tokenizer_model()).count() == 0
