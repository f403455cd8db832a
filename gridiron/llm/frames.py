"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.session import run_folder

ARROW_ROWS, ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
#: Bits of a row's number that give its place in the file.
ROW_BITS = 36
#: Ids of dropped rows that are sent to every task: 16 MB.
SENT_IDS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: later stages, and tasks rerun after a lost executor, start
    from the files instead of recomputing ``df``. Meanwhile Python workers get
    ``ROWS_AT_ONCE`` rows at a time, as texts can be long.
    """
    folder, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    usual = conf.get(ARROW_ROWS)
    conf.set(ARROW_ROWS, str(min(int(usual), ROWS_AT_ONCE) if int(usual) > 0 else ROWS_AT_ONCE))
    try:
        df.write.parquet(folder)
    finally:
        conf.set(ARROW_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, longer by as many underscores as it takes to differ from all columns of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and that column's name.

    Rows are numbered by their file and their place in it, so no text is copied for it.
    Only where ``docs`` isn't read from files is it written first.
    """
    row, file = unused(docs, "_row"), unused(docs, "_file")
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.withColumns({file: place["file_path"], row: place["row_index"]})
    except AnalysisException:
        return numbered(stored(docs, "rows"))
    # One row per file: few enough to number in one task and to send along.
    files = stored(placed.select(file).distinct().withColumn("_number", F.row_number().over(Window.orderBy(file))).select(
        F.col(file).alias("_of"), "_number"), "row-files")
    joined = placed.join(files, placed[file] == files["_of"])
    number = F.shiftleft(files["_number"].cast("long"), ROW_BITS).bitwiseOR(placed[row])
    return joined.select(*(placed[f"`{column}`"] for column in docs.columns), number.alias(row)), row


def by_row(rows: DataFrame, row: str) -> DataFrame:
    """The texts of numbered rows, with the row's number as doc_id."""
    return rows.select(F.col(row).alias("doc_id"), "text")


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is a doc_id of ``ids``.

    Up to ``SENT_IDS`` ids are sent to the documents, so that these needn't be moved.
    """
    gone = unused(docs, "_gone")
    ids = stored(ids.select(F.col("doc_id").alias(gone)), "dropped-rows")
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, docs[key] == ids[gone], "left_anti")


def in_slices(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` at most, one row at least."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, int(rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)
        # Workers live on between tasks; what they have read needn't stay with them.
        return_unused_memory()


def return_unused_memory() -> None:
    """Give memory that this process has freed back to the system, as far as its allocators can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def held_out() -> Column:
    """The quarter of documents that no model learns from, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_texts(docs: DataFrame, labels: DataFrame, rows: int, text_bytes: int = 50_000) -> pa.Table:
    """``text`` and ``label`` of at most ``rows`` documents that aren't held out.

    The sample is drawn by a hash of doc_id, from ``labels`` (doc_id, label) that
    aren't null; texts over ``text_bytes`` are left out of it, so it fits in memory.
    """
    drawn = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy(
        F.col("doc_id").alias("_id")).agg(F.min("label").alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= text_bytes)
    # The drawn ids are few at any size of the tables, so they may be sent to all tasks.
    return texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("text", "label").toArrow()
