"""Corpus jobs: each takes the session and a folder with ``<table>.parquet`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingflow.llm import (
    bpe, clustering, contamination, hard_negatives, language, mixing, sharding, simhash, suffix_tree, topk, toxicity, url_filter,
)
from postingflow.llm.arrow import id_remainder, staged
from postingflow.session import checkpoint_root

RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents on 40 equal shards in 4 regions, and show where a 41st shard would take them."""
    topology = sharding.uniform_topology(regions=4, racks=2, shards=5)
    placed = sharding.place_documents(read(spark, folder, "documents"), topology, sharding.add_shard(topology))
    return placed.withColumn("law", F.lit("key"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 4-word shingles are at most 4 bits apart."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    found = topk.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents; report token counts and checksums of ids and texts."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = bpe.read_definition(path)
    encoded = bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), definition, out="text")  # ids take the text's place
    return bpe.decode(encoded.withColumnRenamed("text", "token_ids"), definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every captured page by the crawl's allow and block rules."""
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), RULES).drop("url")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones, with the offending sentences."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    found = toxicity.score(docs, toxicity.fit(docs, labels))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree learned from six sevenths of them."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = suffix_tree.score_texts(read(spark, folder, "documents").withColumn("learn", ~held_out))
    return scored.withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents with at most 8 % of their characters edited."""
    return contamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document adds to a mix of half as many words again as there are, its sources weighted 5, 2, 1, 5, ... by name."""
    docs = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    weight = F.array(F.lit(5), F.lit(2), F.lit(1))[(F.col("number") % 3).cast("int")]
    weights = mixing.numbered(docs, "source").select("source", weight.alias("weight"))
    return mixing.mix(staged(docs, "document-sizes"), weights, share=1.5).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector and its five best matches, the three best vectors of other labels that score half to 95 % of the match.

    Every seventh vector counts under the next label, as if it had been labelled wrongly.
    """
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label").cast("bigint") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, folder, "embeddings").withColumn("label", relabelled)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 16 centroids."""
    found = clustering.cluster(read(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", clustering.digest("centroid").alias("centroid_sha256"))
