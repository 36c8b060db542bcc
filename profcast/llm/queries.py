"""The corpus operators applied to the stored tables, with production settings.

Every job has the signature ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profcast.llm import decontaminate, language_model, near_duplicates, packing, pages, quality, repeats, secrets, sharding, urls
from profcast.llm import periodic_runs as runs
from profcast.llm import personal_data as personal
from profcast.llm import vector_codes as codes
from profcast.session import materialize
from profcast.sources.tables import read_table

SHARDS = 16

URL_RULES = [
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
]

#: Hosts without a single page of this many characters of HTML are blocked.
THIN_HOST_CHARS = 1500

TOKENIZER = "byte_bpe_50k.json"


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *[F.col("quality.measures")[m].alias(m) for m in measures], "quality.base_failed", "quality.kept"
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the least id among its near duplicates."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, slot and size, and its shard after adding one more."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.shard_records(rows, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the url rules and the list of thin hosts allow."""
    table = read_table(spark, tables_dir, "pages")
    hosts = urls.thin_hosts(table.withColumn("host", urls.host_of(F.col("url"))), THIN_HOST_CHARS)
    return urls.filter_urls(table.select("page_id", "url"), URL_RULES, hosts).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, counted, listed and hashed."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias("n_" + kind) for kind in base],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_benchmark_text(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = pages.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_model(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The JSON of a tokenizer in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_model())


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability; a seventh of the documents is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 7 == 2
    scored = language_model.score_documents(read_table(spark, tables_dir, "documents"), held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's code, its error and the error of its label, with the codebooks' hash."""
    coded, books = codes.compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    byte = lambda number: F.lpad(F.lower(F.hex(number)), 2, "0")
    rows = materialize(coded.select("vec_id", "label", F.array_join(F.transform("codes.numbers", byte), "").alias("code"), "codes.error"))
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document, counted, listed and hashed."""
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("personal", lambda s: s["fixed"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias("n_" + kind) for kind in personal.FIXED],
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text of ``docs`` (doc_id, text): their number, the longest
    one, and hashes of all runs and of the text without repetitions."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("periodic.runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"], r["period"])))
    line = lambda r: F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")])
    length = -F.col("_longest.minus")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("periodic.runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), length.alias("length"),
        F.col("_longest.period").alias("period"), F.floor(1000 * length / F.col("_longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("periodic.runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
