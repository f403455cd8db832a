"""Line deduplication that documents can join and leave.

The index of lines has two parts. A references table names each document that
holds each line. Cuckoo filters, sharded by the line's digest, remember which lines
were seen, in two bytes each. A line that a filter hasn't seen is new; only lines
that it may have seen before go on to exact reference counts, which decide. Most
lines occur once and never get there.

Removing documents takes their references away, so a line comes back in the next
document that holds it. With its last reference, a line that occurred once also loses
its fingerprint; one left behind costs only an exact count.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import stored, utf8_texts

#: Code points below which a line is never dropped.
MIN_LENGTH = 10
#: Lines that a filter is made for.
SHARD_LINES = 100_000
SLOTS = 4
BUCKETS = 1 << 15
KICKS = 200
#: Different lines that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 200_000
#: Lines held by more than this share of all references are sent to every task: fewer than 100,000 can be.
COMMON_SHARE = 100_000


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without outer white space and in lower case (A-Z); None if it is short."""
    line = line.strip().lower()
    if len(line) < MIN_LENGTH or len(line) < 4 * MIN_LENGTH and len(line.decode(errors="replace")) < MIN_LENGTH:
        return None
    return xxhash.xxh3_128_digest(line)


class CuckooFilter:
    """Two-byte fingerprints in buckets of four; each has two buckets it may be in.

    Once full it answers yes to everything, which leaves all to the exact counts.
    """

    def __init__(self, cells: bytes | None = None):
        self.full = cells == b""
        self.cells = array("H", cells or bytes(2 * SLOTS * BUCKETS))

    def saved(self) -> bytes:
        return b"" if self.full else self.cells.tobytes()

    @staticmethod
    def _places(key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[4:6], "little") or 1
        first = int.from_bytes(key[6:10], "little") % BUCKETS
        return mark, first, first ^ mark * 0x5BD1 % BUCKETS

    def _slot(self, bucket: int, mark: int) -> int:
        """The slot of a bucket that holds ``mark``, or -1."""
        begin = bucket * SLOTS
        own = self.cells[begin:begin + SLOTS]
        return begin + own.index(mark) if mark in own else -1

    def __contains__(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        return self.full or self._slot(first, mark) >= 0 or self._slot(second, mark) >= 0

    def add(self, key: bytes) -> None:
        mark, bucket, second = self._places(key)
        for kick in range(KICKS):
            for at in (bucket, second):
                free = self._slot(at, 0)
                if free >= 0:
                    self.cells[free] = mark
                    return
            evicted = second * SLOTS + kick % SLOTS
            self.cells[evicted], mark = mark, self.cells[evicted]
            bucket, second = second, second ^ mark * 0x5BD1 % BUCKETS
        self.full = True

    def remove(self, key: bytes) -> None:
        mark, first, second = self._places(key)
        slot = max(self._slot(first, mark), self._slot(second, mark))
        if slot >= 0 and not self.full:
            self.cells[slot] = 0


@dataclass
class LineIndex:
    """``references``: doc_id, key. ``suspects``: keys that may occur twice. ``filters``: shard, cells."""

    shards: int
    references: DataFrame
    suspects: DataFrame
    filters: DataFrame


def line_references(docs: DataFrame) -> DataFrame:
    """The distinct line keys of each document."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                own = set(map(line_key, text.split(b"\n"))) - {None}
                ids += [doc_id] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "doc_id long, key binary")


def counted_by_task(references: DataFrame, at_once: int = COUNTED_AT_ONCE) -> DataFrame:
    """Keys with numbers of references, counted within tasks so that a common line isn't sent often.

    A key can come several times, as a task passes its counts on when it has ``at_once`` keys.
    """
    def counts(met: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(met, pa.binary()), pa.array(met.values(), pa.int64())], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = Counter()
        for batch in batches:
            met.update(batch["key"].to_pylist())
            if len(met) >= at_once:
                yield counts(met)
                met.clear()
        yield counts(met)

    return references.select("key").mapInArrow(count, "key binary, n long")


def by_shard(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))


def added(docs: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """The index after taking in ``docs``, whose ids it doesn't hold yet."""
    empty = lambda kinds: docs.sparkSession.createDataFrame([], kinds)
    new = stored(line_references(docs), "line-references")
    if index is None:
        index = LineIndex(0, empty(new.schema), empty("key binary"), empty("shard int, cells binary"))
    references = index.references.unionAll(new)
    shards, filters, unseen = index.shards, index.filters, new
    needed = references.count() // SHARD_LINES + 1
    if needed > shards:
        # Filters can't be split, so all lines go into new ones; doubling keeps that rare.
        shards, filters, unseen = max(needed, 2 * shards), empty("shard int, cells binary"), references

    def screen(keys: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        seen = CuckooFilter(known["cells"].iloc[0] if len(known) else None)
        suspects = []
        for key, n in zip(keys["key"], keys["n"], strict=True):
            if key in seen:
                suspects.append(key)
            else:
                seen.add(key)
                if n > 1:
                    suspects.append(key)
        shard = (keys if len(keys) else known)["shard"].iloc[0]
        return pd.DataFrame({"shard": shard, "key": [None, *suspects], "cells": [seen.saved(), *[None] * len(suspects)]})

    screened = stored(
        by_shard(counted_by_task(unseen), shards).groupBy("shard")
        .cogroup(filters.groupBy("shard")).applyInPandas(screen, "shard int, key binary, cells binary"),
        "line-filters")
    return LineIndex(shards, references,
                     index.suspects.unionAll(screened.where("key is not null").select("key")).distinct(),
                     screened.where("cells is not null").select("shard", "cells"))


def removed(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index after the documents named by ``doc_ids`` (doc_id) have left."""
    gone = doc_ids.select(F.col("doc_id").alias("_gone")).distinct()
    leaves = F.col("doc_id") == F.col("_gone")
    kept = stored(index.references.join(gone, leaves, "left_anti"), "line-references")
    # A suspect may have no fingerprint of its own, and the one that it was taken for stays.
    last = index.references.join(gone, leaves, "left_semi").select("key").distinct().join(
        kept, "key", "left_anti").join(index.suspects, "key", "left_anti")

    def forget(keys: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        seen = CuckooFilter(known["cells"].iloc[0] if len(known) else None)
        for key in keys["key"]:
            seen.remove(key)
        return pd.DataFrame({"shard": [(keys if len(keys) else known)["shard"].iloc[0]], "cells": [seen.saved()]})

    filters = by_shard(last, index.shards).groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(
        forget, "shard int, cells binary")
    return LineIndex(index.shards, kept, index.suspects, stored(filters, "line-filters"))


def repeated_keys(index: LineIndex) -> DataFrame:
    """Exact counts of the lines held by two documents or more, and the first of these."""
    return index.references.groupBy("key").agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id")).where("n_docs > 1").join(
        index.suspects, "key", "left_semi")


def repeated_references(index: LineIndex) -> DataFrame:
    """The references (doc_id, key) that repeat a line of an earlier document.

    Those of the most common lines are found where they are read, so that they never meet in one task.
    """
    repeated = stored(repeated_keys(index), "repeated-lines")
    common = F.col("n_docs") > max(1, index.references.count() // COMMON_SHARE)
    hot = repeated.where(common).select("key", F.col("first_id").alias("common_first"))
    marked = index.references.join(F.broadcast(hot), "key", "left")
    rare = marked.where("common_first is null").join(repeated.where(~common), "key").where("doc_id > first_id")
    return marked.where("doc_id > common_first").select("doc_id", "key").unionAll(rare.select("doc_id", "key"))


def without_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Each document's text without the lines that an earlier document of the index holds.

    All of a line's copies stay in the document with the smallest id. Null text
    counts as empty, which is one empty line. A null doc_id loses no line.
    """
    drops = repeated_references(index).groupBy(
        F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("drops"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, texts, dropped = [], [], []
            for text, keys in zip(utf8_texts(batch["text"]), batch["drops"].to_pylist(), strict=True):
                lines, keys = text.split(b"\n"), set(keys or ())
                kept = [line for line in lines if line_key(line) not in keys] if keys else lines
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
                texts.append(b"\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.join(drops, F.col("doc_id") == F.col("_id"), "left").drop("_id").mapInArrow(
        drop, "doc_id long, n_lines long, n_dropped long, text string")
