"""Stages of a corpus pipeline: ``(spark, docs, folder) -> DataFrame``.

Filtering stages return the columns of ``docs``. They decide on each row by itself,
also where rows repeat an id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import decontamination, exact_duplicates, near_duplicates, packing
from gridiron.llm import toxicity as toxic_text
from gridiron.llm.frames import by_row, numbered, stored, without
from gridiron.sources.tables import read_table


def first_of_groups(rows: DataFrame, row: str, groups: DataFrame, group: str) -> DataFrame:
    """Of rows numbered by ``row``, the one with the smallest doc_id in each group; rows without an id come last.

    ``groups`` names each row's ``group`` by the row's number, as doc_id.
    """
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("id"))
    members = stored(groups.select(F.col("doc_id").alias("row"), F.col(group).alias("group")).join(ids, "row"), "group-members")
    firsts = members.groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return without(rows, members.join(firsts, "group").where("row != first.row").select(F.col("row").alias("doc_id")), row).drop(row)


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic, by a model learned from the labels table."""
    rows, row = numbered(docs)
    model = toxic_text.trained(docs, read_table(spark, folder, "labels"))
    return without(rows, toxic_text.scored(by_row(rows, row), model).where("predicted = 1"), row).drop(row)


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows, row = numbered(docs)
    return first_of_groups(rows, row, exact_duplicates.exact_groups(by_row(rows, row)), "keep_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with near-equal sets of word pairs."""
    rows, row = numbered(docs)
    groups = near_duplicates.near_duplicate_groups(by_row(rows, row), near_duplicates.PAIR_WORDS)
    return first_of_groups(rows, row, groups, "component_id")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark table."""
    return decontamination.decontaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences."""
    return packing.packed(docs)
