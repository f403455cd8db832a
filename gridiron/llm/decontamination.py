"""Benchmark decontamination with suffix arrays over the training text.

Each task builds suffix arrays over shards of its documents' words and looks every
suffix of every benchmark item up in them by binary search. Suffixes that go on matching
from one word to the next make up one match, so the matches are the longest passages that
a document shares word for word with an item, with their places in both.

A match has a window's length at least; an item shorter than that must occur whole. So
suffixes are told apart by as many words as a window has, and those of the training text
that leave the benchmark's vocabulary sooner are left out of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import by_row, in_slices, numbered, utf8_texts, without

WINDOW = 10
#: Text in one suffix array.
SHARD_BYTES = 8 << 20
#: Benchmark text that is sent to the executors at once; more takes several passes.
BLOCK_BYTES = 16 << 20
#: Benchmark suffixes looked up at once, and occurrences joined at once.
SEARCHED_AT_ONCE, JOINED_AT_ONCE = 1 << 17, 1 << 20

#: Letters A-Z in lower case; other ASCII that is neither letter nor digit parts words.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))

MATCH = pa.struct({"start": pa.int64(), "n_words": pa.int64(), "item": pa.string(), "item_start": pa.int64()})
FOUND = ("doc_id long, n_words long, "
         "spans array<struct<start: long, n_words: long, item: string, item_start: long>>")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


@dataclass
class Items:
    """Some benchmark items as word numbers in one array, with a 0 behind each item."""

    names: list[str]
    numbers: dict[bytes, int]  # word -> number from 1
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[tuple[str, bytes]]) -> Items:
        numbers: dict[bytes, int] = {}
        parts = [np.array([*(numbers.setdefault(word, len(numbers) + 1) for word in words_of(text)), 0], np.uint32)
                 for _, text in texts]
        sizes = np.array([len(part) - 1 for part in parts], np.int64)
        return cls([name for name, _ in texts], numbers, np.concatenate([np.zeros(0, np.uint32), *parts]),
                   np.cumsum(sizes + 1) - sizes - 1, sizes)

    def suffixes(self, window: int) -> np.ndarray:
        """Where the suffixes begin that are a window long; a shorter item has one, itself."""
        many = np.maximum(self.sizes - window + 1, 1)
        return np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - self.starts, many)

    def holding(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


def next_words(words: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` words from each place on, as far as there are any."""
    return np.concatenate([words, np.zeros(window, words.dtype)])[places[:, None] + np.arange(window)]


def sort_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def joined(places: np.ndarray, shifts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Runs of occurrences, each ``many`` long, that go on from one another at the same shift."""
    order = np.lexsort((places, shifts))
    places, shifts, many = places[order], shifts[order], many[order]
    new = np.ones(len(places), bool)
    new[1:] = (shifts[1:] != shifts[:-1]) | (places[1:] != places[:-1] + many[:-1])
    first = np.flatnonzero(new)
    return np.stack([places[first], shifts[first], np.add.reduceat(many, first) if len(first) else many])


def longest_matches(words: np.ndarray, items: Items, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in a shard, places in the items and lengths of the longest passages they share.

    ``words`` holds word numbers, 0 for other words and behind each document.
    """
    needed = np.minimum(items.sizes, window)
    ends, begins = np.flatnonzero(words == 0), np.flatnonzero(words)
    begins = begins[ends[np.searchsorted(ends, begins)] - begins >= needed.min()]
    keys = sort_keys(next_words(words, begins, window))
    order = np.argsort(keys, kind="stable")
    keys, sorted_suffixes = keys[order], begins[order]
    runs = np.zeros((3, 0), np.int64)
    suffixes = items.suffixes(window)
    for at in range(0, len(suffixes) if len(keys) else 0, SEARCHED_AT_ONCE):
        own = suffixes[at:at + SEARCHED_AT_ONCE]
        rows = next_words(items.words, own, window)
        inside = np.arange(window) < needed[items.holding(own)][:, None]
        low = np.searchsorted(keys, sort_keys(np.where(inside, rows, np.uint32(0))), "left")
        many = np.searchsorted(keys, sort_keys(np.where(inside, rows, np.uint32(0xFFFFFFFF))), "right") - low
        hits = np.flatnonzero(many)
        for part in np.split(hits, np.flatnonzero(np.diff(np.cumsum(many[hits]) // JOINED_AT_ONCE)) + 1):
            n = many[part]
            places = sorted_suffixes[np.arange(n.sum()) + np.repeat(low[part] - np.cumsum(n) + n, n)]
            found = joined(places, places - np.repeat(own[part], n), np.ones(len(places), np.int64))
            runs = joined(*np.concatenate([runs, found], 1))
    places, shifts, many = runs
    return places, places - shifts, many + needed[items.holding(places - shifts)] - 1


def matches_of(texts: list[bytes], items: Items, window: int) -> tuple[pa.Array, pa.Array]:
    """Per text: its number of words, and its matches in page order."""
    number = items.numbers.get
    # Only one text's words are held at a time, their numbers for the whole shard.
    parts = [np.array([*(number(word, 0) for word in words_of(text)), 0], np.uint32) for text in texts]
    sizes = np.array([len(part) for part in parts])
    starts = np.cumsum(sizes) - sizes
    places, in_items, lengths = (longest_matches(np.concatenate(parts), items, window) if items.names
                                 else np.zeros((3, 0), np.int64))
    order = np.argsort(places, kind="stable")
    places, in_items, lengths = places[order], in_items[order], lengths[order]
    docs, held = np.searchsorted(starts, places, "right") - 1, items.holding(in_items)
    found = pa.StructArray.from_arrays([
        pa.array(places - starts[docs]), pa.array(lengths), pa.array([items.names[i] for i in held], pa.string()),
        pa.array(in_items - items.starts[held])], fields=list(MATCH))
    offsets = np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.array(sizes - 1), pa.ListArray.from_arrays(pa.array(offsets), found)


def blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Items]:
    """The benchmark's items, some text at a time; at least one block, maybe empty."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        text = (row.text or "").encode()
        if row.item_id is None or not text.translate(FOLDED).strip():
            continue
        if held and size + len(text) > block_bytes:
            yield Items.of(held)
            held, size = [], 0
        held.append((row.item_id, text))
        size += len(text)
    yield Items.of(held)


def shared_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: its words, how many lie in passages shared with the benchmark, these passages, and the items.

    ``spans`` holds each longest match: its first word and number of words, the item, and its
    first word there. An item shorter than a window counts where all of it occurs; items without
    words or id count for nothing. Rows that repeat a doc_id count as one document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def search(block: Items) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, SHARD_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *matches_of(utf8_texts(batch["text"]), sent.value, window)],
                    ["doc_id", "n_words", "spans"])

        return rows.mapInArrow(run, FOUND)

    found = reduce(DataFrame.unionAll, map(search, blocks(benchmark, block_bytes)))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    ).withColumn("items", F.array_sort(F.array_distinct("spans.item"))).withColumn("n_hit", F.expr(
        "aggregate(spans, struct(0L as upto, 0L as n), (a, s) -> struct("
        "greatest(a.upto, s.start + s.n_words) as upto,"
        "a.n + greatest(0L, s.start + s.n_words - greatest(a.upto, s.start)) as n), a -> a.n)"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, their columns as they were."""
    rows, row = numbered(docs)
    return without(rows, shared_passages(by_row(rows, row), benchmark, window).where("n_hit > 0"), row).drop(row)
