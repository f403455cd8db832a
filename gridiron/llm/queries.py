"""The operators applied to stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import (
    conversations,
    decontamination,
    exact_duplicates,
    filter_audit,
    language,
    near_duplicates,
    packing,
    quality_rules,
    records,
    repeated_lines,
    secret_scan,
    toxicity,
)
from gridiron.llm.frames import stored
from gridiron.session import run_folder
from gridiron.sources.tables import read_table
from gridiron.streaming.tables import stored_bytes, table_stream


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return packing.packed(read_table(spark, folder, "documents"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as binary token records, and what the files hold."""
    target = run_folder(spark, "token-records")
    records.write_records(read_table(spark, folder, "documents"), target)
    index = stored(records.index_records(spark, target), "token-record-index")
    return records.with_global_start(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the id that stays of each group of equal texts."""
    return exact_duplicates.exact_groups(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words and items they share with the benchmark texts."""
    found = decontamination.shared_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents grouped by near-equal sets of word pairs."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), near_duplicates.PAIR_WORDS)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return language.predicted(docs, language.trained(docs))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations that aren't snapshots of longer ones, as chat text."""
    return conversations.maximal_conversations(read_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learned from labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return toxicity.scored(docs, toxicity.trained(docs, read_table(spark, folder, "labels")))


def repeated_line_drops(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier one holds."""
    docs = read_table(spark, folder, "documents")
    return repeated_lines.without_repeated_lines(docs, repeated_lines.added(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in all documents: exact finds, and those a network adds."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.found_secrets(docs, secret_scan.trained(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    exact = F.filter("spans", lambda s: s.kind != "learned")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their quality counts and whether every quality rule lets them pass."""
    docs = read_table(spark, folder, "documents")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base = " or ".join(f"({rule.fails})" for rule in quality_rules.BASE_RULES)
    return quality_rules.judged(docs, quality_rules.planned(docs), counts).select(
        "doc_id", *counts, F.expr(base).alias("base_failed"), "kept")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, in every order, over all documents as a stream."""
    path = f"{folder.rstrip('/')}/documents.parquet"
    size = stored_bytes(spark, path)
    docs = table_stream(spark, path, read_table(spark, folder, "documents").schema,
                        maxBytesPerTrigger=max(1, size // filter_audit.BATCHES))
    buckets = max(filter_audit.BUCKETS, size // filter_audit.BUCKET_BYTES)
    return filter_audit.every_order(filter_audit.counted(docs, read_table(spark, folder, "labels"), buckets))
