"""Token files: length-delimited binary records with an offset index.

A record is a frame: the payload's length (unsigned 64-bit), a masked CRC-32 of
these eight bytes, the payload, a masked CRC-32 of the payload, and a line feed;
all numbers are little-endian. The payload holds the document id and the token
ids, in 16 bits each where all fit, else in 32. Files are written by Spark's own
text writer, so any file system will do and a lost task leaves nothing behind.

The index names each record's file and byte position. A sequential reader needs
only the files; a shuffled reader follows the index in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.tokens import default_tokenizer, encoder

END_ID = 1
#: Text that goes into one file.
FILE_BYTES = 32 << 20

#: Added to a rotated checksum, so that a checksum of data that holds checksums stays useful.
MASK_DELTA = 0xA282EAD8
HEAD, PAYLOAD_HEAD = struct.Struct("<QI"), struct.Struct("<?qB")
INDEX = "file int, path string, doc_id long, position long, size long, start long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """The record of a document, but for the line feed; ``ids`` are unsigned 32-bit."""
    numbers = np.frombuffer(ids, "<u4")
    width = 2 if not len(numbers) or numbers.max() < 1 << 16 else 4
    payload = PAYLOAD_HEAD.pack(doc_id is not None, doc_id or 0, width) + numbers.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def parsed(data: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and the next record's position; fails on damaged data."""
    size, check = HEAD.unpack_from(data, at)
    if check != masked_crc(data[at:at + 8]):
        raise ValueError(f"damaged record length at byte {at}")
    begin = at + HEAD.size
    payload = data[begin:begin + size]
    if len(payload) < size or struct.unpack_from("<I", data, begin + size)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {at}")
    has_id, doc_id, width = PAYLOAD_HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=PAYLOAD_HEAD.size)
    return doc_id if has_id else None, ids, begin + size + 5


def write_records(docs: DataFrame, folder: str, end_id: int = END_ID, tokenizer: str | None = None,
                  file_bytes: int = FILE_BYTES) -> None:
    """Write each document's ids and ``end_id`` as one record, in ascending order of doc_id.

    Null text counts as empty; a null doc_id sorts first and stays null.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder, end = encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays([pa.array(
                    [frame(doc_id, text_encoder.encode(text) + end) for doc_id, text in
                     zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True)], pa.binary())], ["record"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    text_bytes = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(text_bytes // file_bytes + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(folder, lineSep="\n")


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and verify every record; one row each with its file, position and ids' checksum.

    ``start`` counts the ids before the record in its file.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, path = memoryview(batch["content"][k].as_buffer()), batch["path"][k].as_py()
                file, rows, at, start = batch["file"][k].as_py(), [], 0, 0
                while at < len(data):
                    doc_id, ids, after = parsed(data, at)
                    rows.append((file, path, doc_id, at, after - at, start, len(ids),
                                 zlib.crc32(ids.astype("<u4").tobytes())))
                    at, start = after, start + len(ids)
                if rows:
                    kinds = [pa.int32(), pa.string(), *[pa.int64()] * 6]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                        [column.split()[0] for column in INDEX.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select(
        F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("int").alias("file"), "path", "content",
    ).mapInArrow(walk, INDEX)


def with_global_start(index: DataFrame) -> DataFrame:
    """The index with ``start`` counted over all files in their order."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").withColumn("start", F.col("start") + F.col("before")).drop("before")


def shuffled_records(index: DataFrame, seed: int = 0) -> DataFrame:
    """Documents' ids in an order drawn by ``seed``, each read from its place in the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = {}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] not in opened:
                    system, path = FileSystem.from_uri(row["path"].replace("file:/", "file:///", 1)
                                                       if row["path"][:7] != "file://" else row["path"])
                    opened[row["path"]] = system.open_input_file(path)
                data = opened[row["path"]].read_at(row["size"], row["position"])
                doc_id, ids, _ = parsed(memoryview(data), 0)
                rows.append({"doc_id": doc_id, "ids": ids.tolist()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int64())}))

    drawn = F.xxhash64(F.lit(seed), "file", "position")
    return index.repartition(drawn).sortWithinPartitions(drawn).select("path", "position", "size").mapInArrow(
        read, "doc_id long, ids array<long>")
