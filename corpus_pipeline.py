"""Prepare the documents table for training: each stage filters or rewrites what the one before kept.

``run(spark, folder)`` applies all stages to ``<folder>/documents.parquet`` and
returns the tokenized rest.  Every stage's result is written to the shared
checkpoint folder and read again, so that a lost executor costs one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingflow.llm import bpe, contamination, language, passages, simhash
from postingflow.llm.arrow import staged
from postingflow.operators.frontier import bounded_broadcast
from postingflow.session import checkpoint_root, scratch_path


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; ``lang`` stays as the table has it."""
    checkpoint_root(spark)
    found = language.identify(docs, language.fit(docs), prefix="_identified")
    return found.where("_identified_accepted").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest doc_id.

    Documents are told apart by doc_id and text, so different texts under one
    doc_id are judged each for itself, and of rows that repeat both one stays.
    Rows without a doc_id cannot represent a group and stay.
    """
    checkpoint_root(spark)
    named = docs.where("doc_id is not null").select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc_id"), "text")
    judged = simhash.near_duplicates(named).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    verdicts = staged(
        judged.where("doc_id <> first or copies > 1")
        .select(F.col("doc_id.doc_id").alias("of"), F.col("doc_id.digest").alias("digest"), (F.col("doc_id") == F.col("first")).alias("stays")),
        "near-duplicates",
    )

    def joined(rows: DataFrame, how: str) -> DataFrame:
        rows = bounded_broadcast(rows)
        return docs.join(rows, (docs["doc_id"] == rows["of"]) & (F.xxhash64(docs["text"]) == rows["digest"]), how)

    kept, repeated = joined(verdicts, "left_anti"), verdicts.where("stays")
    return kept if repeated.isEmpty() else kept.unionByName(joined(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    checkpoint_root(spark)
    return passages.without(docs, passages.repeated_passages(docs))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of ``<folder>/benchmark.parquet``."""
    return contamination.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids`` by the vocabulary file that TOKENIZER_DIR holds, and ``round_trip``: whether they decode to the text."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = bpe.decode(bpe.encode(docs, definition), definition, out="round_trip")
    return decoded.withColumn("round_trip", F.col("round_trip") == F.coalesce("text", F.lit("")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identified_language),
    ("near_duplicates", without_near_duplicates),
    ("passages", without_repeated_passages),
    ("benchmark", without_benchmark_items),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
