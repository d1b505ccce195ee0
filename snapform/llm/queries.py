"""Corpus queries over the tables `documents`, `benchmark`, `pages`, `labels` and
`embeddings` of a folder. Each takes (spark, folder) and works on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapform.llm import (
    clustering,
    credentials,
    decontamination,
    filter_audit,
    languages,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    recurrent_lm,
    spans,
    web_archives,
)
from snapform.session import tune

WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tune(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def share_of_ids(parts: int) -> Column:
    """A fixed part number, below `parts`, of each doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those that count by
    themselves, and all spans."""
    kinds = credentials.STRONG_KINDS
    docs = table(spark, folder, "documents").select("doc_id", credentials.find_credentials(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", *(spans.count_kind(F.col("found"), k).alias(f"n_{k}") for k in kinds),
        F.sha2(spans.joined(spans.of_kinds(F.col("found"), kinds)), 256).alias("base_sha256"),
        spans.joined(F.col("found")).alias("spans"),
    )


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what stands there plainly,
    and all spans, disguised ones included."""
    docs = table(spark, folder, "documents").select("doc_id", personal_data.find_personal_data("text").alias("found"))
    return docs.select(
        "doc_id", *(spans.count_kind(F.col("found.plain"), k).alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(spans.joined(F.col("found.plain")), 256).alias("base_sha256"),
        spans.joined(F.col("found.every")).alias("spans"), F.size("found.every").cast("long").alias("n_found"),
    )


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by models learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    models = languages.train(docs.where(share_of_ids(4) != 2))
    return docs.select(
        "doc_id", (share_of_ids(4) == 2).alias("held_out"), languages.identify(F.col("text"), models).alias("v")
    ).select("doc_id", "held_out", F.col("v.lang").alias("lang_pred"), "v.score", "v.entropy", "v.rejected")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether to keep it."""
    return quality.judge_quality(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of 2048 tokens."""
    return packing.best_fit_pack(table(spark, folder, "documents"), tokenizer_file())


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items."""
    found = decontamination.find_passages(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "item_ids",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    return web_archives.archive_round_trip(spark, table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a model learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    scores = recurrent_lm.score_documents(docs, docs.where(share_of_ids(7) != 2))
    return scores.select("doc_id", (share_of_ids(7) == 2).alias("held_out"), *scores.columns[1:])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with fingerprints of three-word shingles that differ in three
    bits at most, directly or over others."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding with its squared distance to the centroid, and how far the
    vectors of the cluster and of all clusters lie from theirs."""
    found = clustering.cluster_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    inertia = F.sum(F.col("distance").cast("decimal(38,0)"))
    own = found.groupBy("cluster").agg(inertia.alias("own")).checkpoint()  # one row per cluster
    total = own.agg(F.sum("own")).first()[0]
    joined = found.join(F.broadcast(own), "cluster")
    return joined.select(
        F.col("id").alias("vec_id"), "cluster", "distance", F.col("own").cast("long").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, by source."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, with slightly relaxed bounds."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10, factor=1.5)
