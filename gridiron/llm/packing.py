"""Packing token sequences: as few sequences of a fixed capacity as possible.

Documents longer than the capacity are cut; every resulting piece has one of
``capacity`` lengths, so all that planning needs is how many pieces have each
length. That histogram has a bounded size however many documents there are, and
the plan is made on it by a linear grouping scheme:

1. large lengths, longest first, are split into groups of equal cardinality and
   rounded up to the longest of their group;
2. for these few sizes, filling patterns are chosen by a knapsack over what is
   left and repeated as often as they can be;
3. the actual pieces take the places of the rounded ones, in order;
4. small pieces go, longest first, where they fit best.

Pieces are then numbered within their length in parallel and look their place up
in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.frames import stored
from gridiron.llm.tokens import default_tokenizer, encoder

CAPACITY = 2048
END_ID = 0
#: Pieces of at most this share of the capacity are placed last, by best fit.
SMALL_SHARE = 1 / 8
#: Rounded sizes that patterns are made of.
GROUPS = 64

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task int, number long")


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                 tokenizer: str | None = None) -> DataFrame:
    """Each document's ids with ``end_id`` behind, cut into pieces of ``capacity``.

    ``number`` counts a task's pieces of equal length. Null text counts as empty.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder, met = encoder(path), Counter()
        task, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = text_encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), task, met[length]))
                    met[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                               pa.int64(), pa.int32(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: cut(b for b in batches if b.num_rows), PIECES)


@dataclass
class Plan:
    """Places for pieces, as runs: pieces ``number``, ``number + 1``... of a length
    go ``each`` to a sequence, from ``sequence`` on, the first of them at ``offset``."""

    capacity: int
    sequences: int = 0
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    #: Room left -> runs of sequences (first, how many) with that room.
    room: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def open(self, many: int) -> int:
        self.sequences += many
        return self.sequences - many

    def leave(self, room: int, first: int, many: int) -> None:
        if room and many:
            self.room.setdefault(room, []).append((first, many))


def best_pattern(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill the capacity best, with at least one of the largest left."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    usable = [i for i in range(first, len(sizes)) if left[i] - (i == first) > 0 and sizes[i] <= room]
    # best[r]: the most that the sizes so far can fill of a room r; chosen: how many of each do.
    best, chosen = np.zeros(room + 1, np.int64), []
    for i in usable:
        take, filled = np.zeros(room + 1, np.int64), best.copy()
        for many in range(1, min(left[i] - (i == first), room // sizes[i]) + 1):
            with_it = np.full(room + 1, -1)
            with_it[many * sizes[i]:] = best[:room + 1 - many * sizes[i]] + many * sizes[i]
            take[with_it > filled] = many
            filled = np.maximum(filled, with_it)
        best = filled
        chosen.append(take)
    pattern = [0] * len(sizes)
    pattern[first] = 1
    for i, take in zip(reversed(usable), reversed(chosen), strict=True):
        many = int(take[room])
        pattern[i] += many
        room -= many * sizes[i]
    return pattern


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS,
                   small_share: float = SMALL_SHARE) -> Plan:
    """Places for ``counts[length]`` pieces of each length, in few sequences."""
    plan, small = Plan(capacity), int(capacity * small_share)
    large = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > small]
    each = -(-sum(n for _, n in large) // groups)
    # Each group: its actual pieces as runs (length, first number, how many).
    members: list[list[list[int]]] = []
    held = each
    for length, n in large:
        number = 0
        while n:
            if held == each:
                members.append([])
                held = 0
            many = min(n, each - held)
            members[-1].append([length, number, many])
            number, held, n = number + many, held + many, n - many
    sizes = [runs[0][0] for runs in members]
    left = [sum(run[2] for run in runs) for runs in members]

    def taken(group: int, many: int) -> list[list[int]]:
        runs = []
        while many:
            run = members[group][0]
            step = min(many, run[2])
            runs.append([run[0], run[1], step])
            run[1], run[2], many = run[1] + step, run[2] - step, many - step
            if not run[2]:
                members[group].pop(0)
        return runs

    while any(left):
        pattern = best_pattern(sizes, left, capacity)
        times = min(left[i] // n for i, n in enumerate(pattern) if n)
        slots = [taken(i, times) for i, n in enumerate(pattern) for _ in range(n)]
        left = [a - n * times for a, n in zip(left, pattern, strict=True)]
        first = plan.open(times)
        while slots[0]:
            many, offset = min(runs[0][2] for runs in slots), 0
            for runs in slots:
                length, number, rest = runs[0]
                plan.places.append((length, number, first, offset, 1))
                offset += length
                runs[0] = [length, number + many, rest - many]
                if rest == many:
                    runs.pop(0)
            plan.leave(capacity - offset, first, many)
            first += many

    for length in sorted((x for x in counts if x <= small), reverse=True):
        number, n = 0, counts[length]
        while n:
            fitting = [room for room in plan.room if room >= length]
            if not fitting:
                many = -(-n // (capacity // length))
                plan.leave(capacity, plan.open(many), many)
                continue
            room = min(fitting)
            first, many = plan.room[room].pop()
            if not plan.room[room]:
                del plan.room[room]
            fit = min(room // length, n)
            filled = min(many, n // fit)
            plan.places.append((length, number, first, capacity - room, fit))
            plan.leave(room - fit * length, first, filled)
            plan.leave(room, first + filled, many - filled)
            number, n = number + fit * filled, n - fit * filled
    return plan


def packed(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
           tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and place in it.

    Repeated rows are packed as often as they occur; an empty table gives none.
    """
    pieces = stored(token_pieces(docs, capacity, end_id, tokenizer), "token-pieces")
    by_task = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_numbers = by_task.select(
        "task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(plan_sequences(counts, capacity).places), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            _, start, first, offset, each = places[np.searchsorted(keys, length << 44 | number, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(first + (number - start) // each),
                 pa.array(offset + (number - start) % each * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = pieces.join(first_numbers, ["task", "length"]).withColumn(
        "number", F.col("number") + F.col("before")).drop("before", "task")
    return numbered.mapInArrow(
        lambda batches: place(b for b in batches if b.num_rows),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
