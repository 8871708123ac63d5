"""Jobs over a folder of tables: each takes ``(spark, tables_folder)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (
    chat_format,
    decontamination,
    filter_audit,
    language_id,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    periodic_runs,
    quality_rules,
    sharding,
    token_files,
    url_rules,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page, from host rules and from rules mined over labelled pages.

    The last number in a page's path is the id of its document, which carries the label.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    number = F.regexp_extract(url_rules.path_of(F.col("url")), r"(\d{1,18})[^\d]*$", 1)
    bad = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    examples = pages.select("url", number.try_cast("long").alias("doc_id"))
    return url_rules.judge_urls(pages, examples.join(bad, "doc_id").select("url", "bad"))


def repeated_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of lines dropped as repeated and the hash of the text that is left."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and a quality verdict for every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 40 for every document, with nearly equal bytes in each."""
    shards = sharding.assign_shards(_table(spark, folder, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest can measure the accuracy."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).withColumn("held_out", held_out)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def describe_tokens(files: DataFrame) -> DataFrame:
    """Per document, what token files hold: the place of its ids, their number and their checksum."""
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe what was read."""
    return describe_tokens(token_files.write_token_files(_table(spark, folder, "documents"), default_tokenizer()))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, on sets of word pairs."""
    return near_dedup.link_near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Target shares of the kept tokens by the kind of document that the labels tell.
DOMAIN_TARGETS = {"clean": 0.95, "poor": 0.05, "toxic": 0.0}


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, domain``: toxic, poor or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return _table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """A rate for every document, so that clean, poor and toxic text reach their target shares."""
    return mixing.mix_documents(_table(spark, folder, "documents"), labelled_domains(spark, folder), DOMAIN_TARGETS)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes, per language and for every order of the filters."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format conversation records for training, read them back, and describe the turns and the learned text."""
    chats = chat_format.format_chats(chat_format.read_turns(records).select("conv_id", "turns"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    size = chats.select("conv_id", "loss_spans", "formatted", F.length("formatted").cast("long").alias("formatted_chars"))
    return chat_format.read_chats(size, "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(line, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss_text", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs and the strongest of them, and the hash of the text without repeated periods."""
    found = periodic_runs.find_periodic_runs(docs)
    best = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(line, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )
