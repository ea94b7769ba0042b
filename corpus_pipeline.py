"""From raw documents to training batches: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.decontamination import find_leaks
from roadpulse.llm.fuzzy_lines import drop_repeated_lines
from roadpulse.llm.near_duplicates import near_duplicate_classes
from roadpulse.llm.packing import pack, with_token_counts
from roadpulse.llm.quality import judge_documents
from roadpulse.workspace import fresh_dir, table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    kept = judge_documents(docs).where("kept").withColumn("text", F.col("clean_text"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line, and documents of which nothing is left."""
    left = drop_repeated_lines(docs).where(F.col("text").rlike(r"\S") | (F.col("n_dropped") == 0))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    later = near_duplicate_classes(docs).where("doc_id > class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its training batch."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(with_token_counts(docs, tokenizer), F.col("n_tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_one_of_each_class),
    ("decontamination", drop_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
