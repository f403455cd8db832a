"""Stored tables read as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the file system that holds it, which may be one that only Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_bytes(spark: SparkSession, path: str) -> int:
    found, files = hadoop_path(spark, path)
    return files.getContentSummary(found).getLength()


def table_stream(spark: SparkSession, path: str, schema, **options: object) -> DataFrame:
    """The Parquet table at ``path``, one file or a folder of files, as a stream.

    ``options`` are those of Spark's file source; ``maxFilesPerTrigger`` and
    ``maxBytesPerTrigger`` bound what one micro-batch reads.
    """
    reader = spark.readStream.schema(schema).options(**options)
    found, files = hadoop_path(spark, path)
    if files.getFileStatus(found).isFile():
        # Only folders can be streamed: take the file by its name from the one it is in.
        return reader.option("pathGlobFilter", found.getName()).parquet(found.getParent().toString())
    return reader.parquet(path)
