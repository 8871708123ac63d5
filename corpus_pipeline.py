"""A training corpus from raw documents, in stages that each read what the one before has kept.

Every stage is a function of ``(spark, docs, folder)``; ``folder`` holds the
tables that stages need besides the documents.  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import decontamination, jobs, language_id, mixing, near_dedup, token_files
from churnkit.llm.text import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``."""
    unwanted = dropped.select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(unwanted, docs["doc_id"] == F.col("_dropped"), "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language; their own labels train the model."""
    model = language_id.train_languages(docs)
    found = language_id.identify_languages(docs, model, whole_rows=True)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_dedup.link_near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _without(docs, stored(decontamination.find_benchmark_leaks(docs, benchmark), "leaks"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that clean, poor and toxic text reach their target shares."""
    mixed = mixing.mix_documents(docs, jobs.labelled_domains(spark, folder), jobs.DOMAIN_TARGETS)
    return _without(docs, mixed.where(~F.col("kept")))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token files; returns where each document's ids are and how many."""
    files = token_files.write_token_files(docs, jobs.default_tokenizer())
    return jobs.describe_tokens(files)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one keeps to the shared folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
