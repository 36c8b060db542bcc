"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept, as written to Parquet, and returns the
columns of ``documents``; the last returns the layout of the sequences.

    spark-submit corpus_pipeline.py /data/tables /data/sequences
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profcast.llm import decontaminate, near_duplicates, packing, quality, secrets
from profcast.llm.common import set_aside
from profcast.llm.queries import tokenizer_model
from profcast.session import drop_intermediates, intermediates, materialize
from profcast.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    docs, named_back = set_aside(docs, "_quality")
    return named_back(quality.judge(docs, into="_quality").where("_quality.kept").drop("_quality"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops all but one document of each group of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents with ten consecutive words of a benchmark item."""
    return decontaminate.clean_of_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents in sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents.  What a stage wrote for itself goes once its
    result is written."""
    docs, before = read_table(spark, tables_dir, "documents"), intermediates()
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
        drop_intermediates(spark, before, keep=1)
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
