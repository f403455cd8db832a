"""Near-duplicate detection with SuperMinHash signatures.

A document is the set of its word shingles. Each shingle visits the signature's
slots in an order of its own with rising ranks, which lowers the variance of the
estimate against independent hashes, and the walk stops as soon as no slot can
fall any more. Signatures are cut into bands; documents that share a band are
candidates, and a link needs the full sets to be similar enough. Groups are the
connected components of the links.

A band shared by many documents never turns into all their pairs. All are compared
with the first of them, which connects most. Where that leaves several components, the
documents outside the largest one are compared with all others in blocks: whole sets
are brought together and only links leave the task. So every pair that shares a band
is either compared or known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.components import connected_components
from gridiron.llm.frames import in_slices, stored, utf8_texts

SHINGLE_WORDS = 5
#: Shingles that also tell short texts apart.
PAIR_WORDS = 2
#: Similarity (Jaccard index) of linked documents, in percent.
PERCENT = 80
#: 28 bands of 4 slots miss a pair of similarity 0.8 once in two million.
BANDS, BAND_SLOTS = 28, 4
SLOTS = BANDS * BAND_SLOTS
#: Estimates this far below the wanted similarity (five deviations) need no full comparison.
ESTIMATE_SLACK = 20
#: Shingle sets in one block, and how many sets and different shingles are compared at once.
BLOCK_BYTES, COMPARED_AT_ONCE, COUNTED_AT_ONCE = 4 << 20, 512, 8192

#: Pairs of ids that may be sent to every task: 16 bytes each.
SENT_PAIRS = 200_000

SLICE_BYTES = 2 << 20
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bits of a rank below its level.
RANK_BITS = 25


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, one for each input."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle."""
    words = text.translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    if not size:
        return hashes
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        shingles = mixed(shingles * np.uint64(31) + hashes[at:at + len(shingles)])
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``SLOTS`` ranks for each set: level in the high bits, then a random part."""
    ranks = np.full((len(sets), SLOTS), 0xFFFFFFFF, np.uint32)
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])

    def visit(level: int, elements: np.ndarray, owner: np.ndarray, orders: np.ndarray | None) -> np.ndarray:
        drawn = mixed(elements + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        pick = level + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) % (SLOTS - level)
        slot = pick
        if orders is not None:
            row = np.arange(len(elements))
            slot = orders[row, pick].astype(np.int64)
            orders[row, pick] = orders[:, level]
        rank = (np.uint64(level << RANK_BITS) | drawn >> np.uint64(64 - RANK_BITS)).astype(np.uint32)
        np.minimum.at(ranks.reshape(-1), owner * SLOTS + slot, rank)
        return pick

    first = visit(0, elements, owner, None)
    going = ranks.max(1) >> RANK_BITS >= 1
    left = np.flatnonzero(going[owner])
    # Elements of one document stay together, and few enough at a time for their orders to fit.
    cuts = np.flatnonzero(np.diff(owner[left], prepend=-1))
    parts = np.split(left, cuts[np.flatnonzero(np.diff(cuts // 50_000)) + 1]) if len(left) else []
    for part in parts:
        own, order = part, np.tile(np.arange(SLOTS, dtype=np.uint8), (len(part), 1))
        order[np.arange(len(part)), first[part]] = 0
        for level in range(1, SLOTS):
            stay = going[owner[own]]
            if not stay.all():
                own, order = own[stay], order[stay]
            if not len(own):
                break
            visit(level, elements[own], owner[own], order)
            docs = np.unique(owner[own])
            going[docs] = ranks[docs].max(1) >> RANK_BITS >= level + 1
    return ranks


def signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: set size, a digest of the set, its band keys and a byte per slot to estimate by."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.arange(BANDS, dtype=np.uint64)
        for batch in in_slices(batches, SLICE_BYTES):
            sets = [shingle_set(text, shingle_words) for text in utf8_texts(batch["text"])]
            ranks = signatures(sets)
            keys = np.tile(seeds, (len(sets), 1))
            for slot in range(BAND_SLOTS):
                keys = mixed(keys * np.uint64(31) + ranks[:, slot::BAND_SLOTS])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in ranks.astype(np.uint8)], pa.binary()),
            ], ["doc_id", "n_shingles", "set_digest", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_digest binary, bands array<long>, sketch binary")


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each row's whole shingle set as bytes."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, SLICE_BYTES):
            sets = [shingle_set(text, shingle_words).tobytes() for text in utf8_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(take, "doc_id long, shingles binary")


def beside(pairs: DataFrame, values: DataFrame, *names: str) -> DataFrame:
    """Pairs (a, b) with the named values of both documents.

    Few pairs are sent to the values, so that only what they need is moved.
    """
    pairs = stored(pairs, "pairs")
    sent = F.broadcast(pairs) if pairs.count() <= SENT_PAIRS else pairs
    of_a, of_b = (values.select(F.col("doc_id").alias(side), *(F.col(n).alias(f"{n}_{side}") for n in names)).join(
        sent, side) for side in ("a", "b"))
    return of_a.join(of_b, ["a", "b"])


def similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[f"sketch_{side}"].to_pylist()), np.uint8) for side in "ab")
                equal = (a == b).reshape(-1, SLOTS).mean(1) * 100
                yield batch.select(["a", "b"]).filter(pa.array(equal >= percent - ESTIMATE_SLACK))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sized = beside(pairs, nodes, "n_shingles", "sketch").where(
        100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
    near = sized.select("a", "b", "sketch_a", "sketch_b").mapInArrow(close, "a long, b long")
    return beside(near, sets, "shingles").mapInArrow(linked, "a long, b long")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    counts = np.zeros((len(left), len(right)), np.float32)
    elements, places = np.unique(np.concatenate(left), return_inverse=True)
    others = np.concatenate(right)
    found = np.searchsorted(elements, others).clip(max=len(elements) - 1)
    known = elements[found] == others
    sides = []
    for sets, column, kept in ((left, places, slice(None)), (right, found, known)):
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[kept]
        order = np.argsort(column[kept], kind="stable")
        sides.append((owner[order], column[kept][order]))
    for start in range(0, len(elements), COUNTED_AT_ONCE):
        held = []
        for sets, (owner, column) in zip((left, right), sides, strict=True):
            part = slice(*np.searchsorted(column, [start, start + COUNTED_AT_ONCE]))
            table = np.zeros((len(sets), COUNTED_AT_ONCE), np.float32)
            table[owner[part], column[part] - start] = 1
            held.append(table)
        counts += held[0] @ held[1].T
    return counts


def links_between(rows: pa.Table, percent: int) -> pa.Table:
    """Components that a similar pair connects, among the documents of one block pair."""
    sides = []
    for outside in (True, False):
        own = rows.filter(pa.compute.equal(rows["outside"], outside))
        sides.append(([np.frombuffer(x, np.uint64) for x in own["shingles"].to_pylist()], own["component"].to_numpy()))
    (left, of_left), (right, of_right) = sides
    found = [np.zeros((0, 2), np.int64)]
    for at in range(0, len(left), COMPARED_AT_ONCE):
        for to in range(0, len(right), COMPARED_AT_ONCE):
            a, b = left[at:at + COMPARED_AT_ONCE], right[to:to + COMPARED_AT_ONCE]
            both = shared_counts(a, b).astype(np.int64)
            sizes = np.add.outer([len(x) for x in a], [len(x) for x in b])
            i, j = np.nonzero(100 * both >= percent * (sizes - both))
            pairs = np.stack([of_left[at + i], of_right[to + j]], 1)
            found.append(np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0))
    return pa.table(dict(zip("ab", np.unique(np.concatenate(found), axis=0).T, strict=True)))


def remaining_links(meeting: DataFrame, groups: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components whose documents meet but were only compared with the first one there.

    A pair that isn't connected yet has a member outside the largest component of the place
    where it meets. So the documents outside are compared with all others, a block of each
    at a time; a pair of blocks goes to one task with the sets it needs.
    """
    named = stored(meeting.join(groups, F.col("doc_id") == F.col("node"), "left").join(
        nodes.select("doc_id", (8 * F.col("n_shingles")).alias("bytes")), "doc_id").select(
        "first", "doc_id", F.coalesce("component", "doc_id").alias("component"), "bytes"), "meeting-components")
    shares = named.groupBy("first", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    open_ = shares.groupBy("first").agg(
        F.max(F.struct("n", "component", "bytes")).alias("largest"), F.sum("bytes").alias("all"),
        F.count("*").alias("components")).where("components > 1").select(
        "first", F.col("largest.component").alias("largest"), blocks(F.col("all")).alias("blocks"),
        blocks(F.col("all") - F.col("largest.bytes")).alias("outside_blocks"))
    rows = named.join(open_, "first").withColumn("dealt", F.xxhash64("doc_id"))
    own = lambda blocks: F.pmod("dealt", F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["first", "doc_id", "component"]
    compared = rows.where("component != largest").select(
        *columns, F.lit(True).alias("outside"), own("outside_blocks").alias("i"), every("blocks").alias("j")).unionAll(
        rows.select(*columns, F.lit(False), every("outside_blocks").alias("i"), own("blocks")))

    def compare(rows: pa.Table) -> pa.Table:
        return links_between(rows, percent)

    return compared.join(sets, "doc_id").groupBy("first", "i", "j").applyInArrow(compare, "a long, b long")


def linked_groups(members: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of all similar pairs that share a band (key, doc_id)."""
    firsts = members.groupBy("key").agg(F.min("doc_id").alias("first"))
    meeting = stored(members.join(firsts, "key").select("first", "doc_id").distinct(), "meeting")
    pairs = meeting.where("first != doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(similar(pairs, nodes, sets, percent))
    links = stored(remaining_links(meeting, groups, nodes, sets, percent), "links")
    return connected_components(links.unionAll(groups.where("node != component"))) if not links.isEmpty() else groups


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: its number of shingles, the smallest doc_id it is connected to, and whether that is its own.

    Null text and text without words are linked with nothing. Rows without an id
    stay, and rows that repeat a doc_id are one document.
    """
    signs = stored(signed(docs, shingle_words), "signatures")
    worded = signs.where("n_shingles > 0 and doc_id is not null")
    # Documents with the same set are one node, named by the smallest id.
    classes = stored(worded.groupBy("set_digest").agg(F.min("doc_id").alias("node_id")), "equal-sets")
    nodes = worded.join(classes, (worded.doc_id == classes.node_id) & (worded.set_digest == classes.set_digest), "left_semi")
    bands = nodes.select("doc_id", F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    members = stored(bands.join(shared, "key", "left_semi"), "band-members")
    involved = members.select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(full_sets(rows.join(involved, F.col("doc_id") == F.col("_id"), "left_semi"), shingle_words), "shingle-sets")
    inner = stored(nodes.join(involved, F.col("doc_id") == F.col("_id"), "left_semi").select(
        "doc_id", "n_shingles", "sketch"), "sketches")
    groups = linked_groups(members, inner, sets, percent)
    named = classes.join(groups, F.col("node_id") == F.col("node"), "left").select(
        F.col("set_digest").alias("_set"), F.coalesce("component", "node_id").alias("component"))
    joined = signs.select("doc_id", "n_shingles", "set_digest").join(
        named, (F.col("set_digest") == F.col("_set")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))
