"""Prepares a document corpus for training: from a table of documents to packed token
sequences, in stages that each write their result and read it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapform.llm import credentials, decontamination, languages, near_duplicates, packing, queries, spans
from snapform.session import fresh_dir, tune


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters go too."""
    tune(spark)  # bounds what later stages send to Python, too
    models = languages.train(docs)
    return docs.where(~languages.identify(F.col("text"), models)["rejected"])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once."""
    return near_duplicates.one_of_each_group(docs, shingle_words=3, max_bits=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Texts stand for themselves, as
    ids may repeat or be null."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.find_passages(texts, queries.table(spark, folder, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit"))
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["hit"], "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    text = spans.redact("text", credentials.find_credentials(F.col("text")))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2048 tokens. Workers
    serve all stages, so they remember few words."""
    return packing.best_fit_pack(docs, queries.tokenizer_file(), word_bytes=24 << 20)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table `documents` of a folder; each stage's result is
    kept as Parquet in the shared folder of the session."""
    docs, out = queries.table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
