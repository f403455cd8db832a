"""Hard negatives: rows of another label that score high, but well below a positive.

Vectors become integers, so that scores are exact. An index keeps every row's angles
to a few reference directions, in an order that brings rows with like angles together.
By the triangle inequality these angles bound the angle between an anchor and all rows
of a block, and so, times their norms, the scores. Only blocks whose bounds reach into
the scores that an anchor still looks for are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.frames import stored
from gridiron.session import run_folder

#: What a vector's components are multiplied by before they are rounded down.
SCALE = 256
REFERENCES, SAMPLE_ROWS = 16, 2000
#: Anchors searched for in one pass over the index, and rows that share one bound.
ANCHORS, BLOCK_ROWS = 2048, 512
#: What rounding may add to an angle, and to a score as a share of the norms.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
EXACT = 2.0 ** 53
LEAST, MOST = -2 ** 63, 2 ** 63 - 1

INDEX = "vec_id long, label long, vector binary, angles binary, nearest int, angle double"
FOUND = "window long, id long, score long"


def integer_rows(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of whole numbers, shorter ones filled with 0, and which have no missing component."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size))
    out[row, place] = np.floor(scale * values)
    return out, np.isfinite(out).all(1)


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.arccos(np.clip(rows / np.where(norms, norms, 1) @ directions.T, -1, 1))


def spread_directions(rows: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors taken from the rows, each as far as can be from those before it."""
    norms = np.linalg.norm(rows, axis=1)
    rows = rows[norms > 0] / norms[norms > 0, None]
    if not len(rows):
        return np.eye(1, rows.shape[1])
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def indexed(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Every vector that takes part, as integers, with its angles to the reference directions.

    Rows without id, label or vector, or with a component that is null or not finite,
    take no part. Of rows that repeat an id, the one with the lowest label and vector does.
    References come from a sample of ``SAMPLE_ROWS`` rows; they decide how much is scored,
    not what is found.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna().where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"),
                  "vectors")
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    directions = spread_directions(integer_rows(sample["embedding"].combine_chunks(), size, scale)[0], REFERENCES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, _ = integer_rows(batch["embedding"], size, scale)
            angles = angles_to(own, directions)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], batch["label"], pa.array([x.tobytes() for x in own], pa.binary()),
                pa.array([x.tobytes() for x in angles], pa.binary()),
                pa.array(angles.argmin(1), pa.int32()), pa.array(angles.min(1))],
                ["vec_id", "label", "vector", "angles", "nearest", "angle"])

    order = ["nearest", "angle", "vec_id"]  # the id parts rows with equal vectors
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(rows.mapInArrow(measure, INDEX).repartitionByRange(parts, *order).sortWithinPartitions(*order),
                  "vector-index").drop("nearest", "angle")


@dataclass
class Rows:
    """Some rows of the index as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, ids, labels, vectors: list[bytes], angles: list[bytes]) -> Rows:
        table = lambda parts: np.frombuffer(b"".join(parts)).reshape(len(ids), -1)
        return cls(np.asarray(ids), np.asarray(labels), table(vectors), table(angles))

    @property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)


@dataclass
class Windows:
    """The scores looked for: of each anchor, the first ``take`` in each of its windows."""

    anchors: Rows
    anchor: np.ndarray  # each window's anchor, by place
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    take: int


def score_bounds(anchors: Rows, block: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Scores that no row of the block is below or above, for each anchor."""
    low, high = block.angles.min(0) - ANGLE_SLACK, block.angles.max(0) + ANGLE_SLACK
    least = np.maximum(anchors.angles - high, low - anchors.angles).max(1).clip(0, np.pi)
    first, last = anchors.angles + low, anchors.angles + high
    most = np.where(last < np.pi, last, np.where(first > np.pi, 2 * np.pi - first, np.pi)).min(1).clip(0, np.pi)
    norms = np.outer(anchors.norms, [block.norms.min(), block.norms.max()])
    slack = 1 + SCORE_SLACK * norms[:, 1]
    return (norms * np.cos(most)[:, None]).min(1) - slack, (norms * np.cos(least)[:, None]).max(1) + slack


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; those beyond a long count as the last one on their side."""
    if np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max() < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(anchors) @ whole(rows).T, LEAST, MOST).astype(np.int64)


def first_in_windows(blocks: Iterator[Rows], windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, id and score of the first rows in each window: highest scores first, then smallest ids."""
    anchors, held = windows.anchors, tuple(np.zeros(0, np.int64) for _ in range(3))
    low = windows.low.copy()  # rises to the last score that is still among the first
    for block in blocks:
        below, above = score_bounds(anchors, block)
        open_ = np.flatnonzero((above[windows.anchor] >= low) & (below[windows.anchor] <= windows.high) & (low <= windows.high))
        if not len(open_):
            continue
        scored, place = np.unique(windows.anchor[open_], return_inverse=True)
        scores = exact_scores(anchors.vectors[scored], block.vectors)
        fits = (anchors.labels[scored, None] == block.labels) == windows.same_label
        fits &= anchors.ids[scored, None] != block.ids
        scores, fits = scores[place], fits[place]
        fits &= (scores >= low[open_, None]) & (scores <= windows.high[open_, None])
        if scores.shape[1] > windows.take:
            seen = np.where(fits, scores, LEAST)
            fits &= scores >= np.partition(seen, -windows.take, axis=1)[:, [-windows.take]]
        at, row = np.nonzero(fits)
        found = [np.concatenate(x) for x in zip(held, (open_[at], block.ids[row], scores[at, row]), strict=True)]
        order = np.lexsort((found[1], ~found[2], found[0]))
        window, ids, score = (x[order] for x in found)
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        held = tuple(x[rank < windows.take] for x in (window, ids, score))
        last = rank == windows.take - 1
        low[window[last]] = score[last]
    return held


def searched(index: DataFrame, windows: Windows) -> DataFrame:
    """The first rows of the whole index in each window: window, id, score, rank."""
    sent = index.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (Rows.of(part["vec_id"].to_numpy(), part["label"].to_numpy(), part["vector"].to_pylist(),
                          part["angles"].to_pylist())
                  for batch in batches for at in range(0, batch.num_rows, BLOCK_ROWS)
                  for part in [batch.slice(at, BLOCK_ROWS)])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in first_in_windows(blocks, sent.value)], ["window", "id", "score"])

    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return index.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.take)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = SCALE) -> DataFrame:
    """For each anchor and positive, the first rows of another label between ``percent`` of the positive's score.

    ``vectors`` has vec_id, label and embedding. An anchor's positives are the first other
    rows of its label. Rows with higher scores come first, then smaller ids. Anchors are
    taken ``ANCHORS`` at a time, each time against all rows.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    index = indexed(vectors, scale)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/part=0")
    for number, rows in enumerate(batched(index.where(is_anchor).toLocalIterator(), ANCHORS), 1):
        anchors = Rows.of(*zip(*rows, strict=True))
        everyone = np.arange(len(anchors.ids))
        near = searched(index, Windows(anchors, everyone, np.full(len(rows), LEAST), np.full(len(rows), MOST), True,
                                       positives)).select("window", "id", "score").toArrow()
        anchor, positive, score = (column.to_numpy() for column in near.columns)
        low, high = ([share * value for value in score.tolist()] for share in percent)
        windows = Windows(anchors, anchor, np.array([-(-x // 100) for x in low], np.int64),
                          np.array([x // 100 for x in high], np.int64), False, negatives)
        pairs = spark.createDataFrame(pa.table({
            "window": pa.array(np.arange(len(anchor))), "anchor_id": pa.array(anchors.ids[anchor], pa.int64()),
            "positive_id": pa.array(positive), "positive_score": pa.array(score)}))
        searched(index, windows).join(F.broadcast(pairs), "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/part={number}")
    return spark.read.schema(columns).parquet(folder).drop("part")
