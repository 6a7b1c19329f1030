"""Turns raw documents into token ids for training a language model, stage by stage.

Every stage reads what the one before wrote, so a lost executor or a stopped run costs
no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import byte_bpe, contamination, language_id, line_dedup, simhash
from encore.llm.components import saved

# Texts are long, and a task holds its whole Arrow batch.
TEXTS_PER_BATCH = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let tasks of this session take few texts at a time, so that they hold little memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; those without letters or with no prevailing language go."""
    bound_batches(spark)
    return language_id.keep_known_languages(docs, language_id.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that match an earlier line of the corpus; documents that lose every word go."""
    bound_batches(spark)
    shorter = line_dedup.remove_later_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same fingerprint."""
    bound_batches(spark)
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a notable share of benchmark text."""
    bound_batches(spark)
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and whether they decode to its text."""
    bound_batches(spark)
    tokens = byte_bpe.read_ranks(spark, byte_bpe.default_rank_path())
    encoded = byte_bpe.encode(docs, tokens, keep=["doc_id", "text"]).drop("token_starts")
    decoded = byte_bpe.decode(encoded.withColumn("kept_ids", F.col("ids")), tokens)
    same = F.coalesce(F.col("decoded") == F.col("text").cast("binary"), F.lit(True))
    return decoded.select("doc_id", F.col("kept_ids").alias("ids"), F.size("kept_ids").cast("long").alias("n_tokens"),
                          same.alias("round_trip"))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-').lower()}")
    return docs
