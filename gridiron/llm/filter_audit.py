"""What each of several filters removes, in every order they could be applied in.

Documents arrive as a stream of files. Four filters look at one text alone; the fifth
turns down copies of a text that a smaller id holds, wherever that is. So for every
text the stream keeps the smallest id met so far, in buckets of texts. Its document counts as an original
until a smaller one arrives: then its earlier count is taken back and entered again
as that of a copy. All that leaves the stream are counters: how many documents of a
part fail which set of filters. Every order of the filters follows from these.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridiron.llm.frames import in_slices, stored, utf8_texts
from gridiron.session import run_folder

FILTERS = "ABCDE"
#: The filter that needs other documents: a copy of a smaller id's text.
COPY = 1 << FILTERS.index("E")
#: Stands for the id of documents without one, and of those known to be copies: no id is larger.
LAST = 2 ** 63 - 1
SLICE_BYTES = 4 << 20
CAPITALS, MARKS, CONTINUING = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|", bytes(range(0x80, 0xC0))
#: Buckets of texts at least, and the size of the stored documents that calls for one more.
BUCKETS, BUCKET_BYTES = 64, 32 << 20
#: Micro-batches that a whole table is read in, about.
BATCHES = 4

COUNTERS = ["part", "failing", "good", "toxic"]
COUNTER_TYPES = "part string, failing int, good int, toxic int, n long"


def failing(text: bytes) -> int:
    """Which of the filters A to D turn a text down, a bit for each."""
    words, capitals = text.split(), len(text) - len(text.translate(None, CAPITALS))
    # Bytes that only continue a character don't count.
    continuing = 0 if text.isascii() else len(text) - len(text.translate(None, CONTINUING))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * (len(text) - continuing)) << 2
            | (len(text) > len(text.translate(None, MARKS))) << 3)


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text and the filters that it fails, in place of the text."""
    for batch in in_slices(batches, SLICE_BYTES):
        texts = utf8_texts(batch["text"])
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["part"], pa.array([sha256(text).digest() for text in texts], pa.binary()),
            pa.array([failing(text) for text in texts], pa.int32())], ["doc_id", "part", "digest", "failing"])


def combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each text's smallest id in a frame, and its other documents counted together.

    However often a text is copied, each task passes on only a few rows for it.
    """
    for rows in frames:
        smallest = rows.groupby("digest")["doc_id"].transform("min")
        rows["doc_id"] = rows["doc_id"].where(rows["doc_id"] == smallest, LAST)
        yield rows.groupby(["digest", "doc_id", *COUNTERS], as_index=False, sort=False)["n"].sum()


def recounted(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters from the new documents of one bucket of texts.

    The state holds each text's smallest id so far and how its documents were counted.
    """
    new = pd.concat(frames)
    held = pickle.loads(state.get[0]) if state.exists else new[:0]
    rows = pd.concat([held.assign(counted=True), new.assign(counted=False)])
    first = rows["doc_id"] == rows.groupby("digest")["doc_id"].transform("min")
    state.update((pickle.dumps(rows[first].groupby(["digest", "doc_id", *COUNTERS], as_index=False, sort=False)["n"].sum()),))
    as_copy = rows.assign(failing=rows["failing"] | COPY)
    # Originals that a smaller id has turned into copies are taken back before they count as such.
    back = rows[rows["counted"] & ~first]
    changes = pd.concat([rows[~rows["counted"] & first], as_copy[~first], back.assign(n=-back["n"])])
    yield changes.groupby(COUNTERS, as_index=False, sort=False)["n"].sum()


def counted(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Documents of each part by the filters they fail: part, failing, good, toxic, n.

    Texts are kept in ``buckets``, each of which has to fit in a task's memory with some
    50 bytes a text.

    ``docs`` is a stream of doc_id, source and text. Null text counts as empty, a null
    source as an empty one. A document without an id comes after all others; rows that
    repeat the smallest id of their text are no copies of each other.
    """
    folder = run_folder(docs.sparkSession, "filter-audit")
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        measured, "doc_id long, part string, digest binary, failing int").withColumnRenamed("doc_id", "_doc")
    rows = rows.join(known, F.col("_doc") == F.col("_id"), "left").select(
        "digest", F.coalesce("_doc", F.lit(LAST)).alias("doc_id"), "part", "failing",
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"),
        F.lit(1).cast("long").alias("n"))
    changes = rows.mapInPandas(combined, f"digest binary, doc_id long, {COUNTER_TYPES}").withColumn(
        "bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        recounted, COUNTER_TYPES, "smallest binary", "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        # A batch that is done again replaces what its first try wrote.
        batch.groupBy(*COUNTERS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(
            f"{folder}/counters/batch={number}")

    docs.sparkSession.createDataFrame([], COUNTER_TYPES).write.parquet(f"{folder}/counters/batch=-1")
    changes.writeStream.outputMode("append").foreachBatch(add).option(
        "checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    counters = docs.sparkSession.read.schema(COUNTER_TYPES).parquet(f"{folder}/counters")
    return counters.groupBy(*COUNTERS).agg(F.sum("n").alias("n")).where("n != 0")


def every_order(counters: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes, and what that costs."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    sets = [(own, before) for own in bits.values() for before in range(2 ** len(FILTERS)) if not before & own]
    by_set = F.explode(F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sets)))
    earlier, fails = F.col("failing").bitwiseAND(F.col("before")) != 0, F.col("failing").bitwiseAND(F.col("own")) != 0
    total = lambda condition, value="n": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")
    summed = counters.groupBy("part", "failing").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    effects = stored(summed.select("*", by_set.alias("set")).select("*", "set.*").groupBy("part", "own", "before").agg(
        total(~earlier & ~fails).alias("kept"), total(~earlier & fails).alias("removed"),
        total(earlier & fails).alias("redundant"), total(F.col("failing") == F.col("own")).alias("unique_fails"),
        total(~earlier & fails, "good").alias("good_lost"), total(~earlier & fails, "toxic").alias("toxic_lost")),
        "filter-effects")
    rows = effects.join(F.broadcast(every_step(counters.sparkSession, bits)), ["own", "before"])
    shapley = rows.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return rows.join(shapley, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def every_step(spark: SparkSession, bits: dict[str, int]) -> DataFrame:
    """Every step of every order of the filters, 600 in all, with the filters before it."""
    steps = [("".join(order), step + 1, bits[name], sum(bits[x] for x in order[:step]))
             for order in permutations(FILTERS) for step, name in enumerate(order)]
    return spark.createDataFrame(steps, "filter_order string, step int, own int, before int")
