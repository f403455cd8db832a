"""Exact deduplication by merging sorted runs of text digests in a tree.

Every task sorts the digests of its own documents into a run that holds each
digest once, with the smallest document id and the number of documents. Runs then
merge in rounds, ``FAN_IN`` at a time, each keeping the smallest id and adding up
the counts, until one run is left. A run is dealt over tasks by digest, so no
round passes through one task, and a text that fills much of the table has one row
per run from the start. Two texts count as equal when SHA-256 and size agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import stored

FAN_IN = 8
ROUNDS = 2

RUN = pa.schema({"run": pa.int32(), "digest": pa.binary(), "size": pa.int32(),
                 "keep_id": pa.int64(), "group_size": pa.int64()})


def text_digests(docs: DataFrame) -> DataFrame:
    """SHA-256 and size of each text, after making every run of white space one space."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size"))


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run and digest, from rows sorted by them and then by id."""
    last = None
    for batch in batches:
        done = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if last and last[:3] == row[:3]:
                last = (*last[:4], last[4] + row[4])
            else:
                if last:
                    done.append(last)
                last = row
        yield as_batch(done)
    if last:
        yield as_batch([last])


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(RUN)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, RUN.types, strict=True)], schema=RUN)


def merged_runs(digests: DataFrame) -> DataFrame:
    """Each distinct digest with the smallest id and the number of its documents."""
    kinds = "run int, digest binary, size int, keep_id long, group_size long"
    order = ["run", "digest", "size", F.asc_nulls_last("keep_id")]
    runs = digests.select(
        (F.spark_partition_id() % FAN_IN ** ROUNDS).alias("run"), "digest", "size",
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    ).sortWithinPartitions(*order).mapInArrow(merged, kinds)
    for _ in range(ROUNDS):
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                .repartition("run", F.substring("digest", 1, 2))
                .sortWithinPartitions(*order).mapInArrow(merged, kinds))
    return runs.drop("run")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per document: the id that stays of its group of equal texts, and the group's size.

    Null text counts as empty. Rows that repeat a doc_id with the same text stay or
    go together; rows without an id stay only where no equal text has one.
    """
    digests = stored(text_digests(docs), "text-digests")
    return digests.join(merged_runs(digests), ["digest", "size"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
