"""The whole corpus pipeline on a few documents made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from profcast.llm.queries import tokenizer_model
from profcast.session import intermediates
from tokenizers import Tokenizer

WORDS = "the river runs past old stone houses and quiet gardens where people meet to talk of work in their town before night falls over all fields".split()


def text(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if i % 11 == 10 else "") for i in range(words))


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, tmp_path):
    question = " ".join(f"benchmark{i}" for i in range(12))
    secret = "password = hunter2hunter2"  # made up
    docs = {1: text(1), 2: text(1), 3: text(1) + " once more", 4: text(4) + " " + question, 5: text(5) + " " + secret, 6: "too short", 7: None, 8: "", 9: text(9, 3000)}
    rows = [(i, t, "en", "src", len(t or ""), "x") for i, t in docs.items()]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long, _row string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    before = intermediates()
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert intermediates() - before < 5
    assert {p.doc_id for p in pieces} == {1, 5, 9}
    tokenizer = Tokenizer.from_str(tokenizer_model())
    expected = {1: docs[1], 5: docs[5].replace("hunter2hunter2", "[secret]"), 9: docs[9]}
    lengths = {i: sum(p.length for p in pieces if p.doc_id == i) for i in expected}
    masked = {len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for t in (expected[5], docs[5].replace(secret, "[secret]"))}
    assert all(lengths[i] == len(tokenizer.encode(expected[i], add_special_tokens=False).ids) + 1 for i in (1, 9)) and lengths[5] in masked
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))] and sum(n for _, n in inside) <= 2048


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
