"""The corpus pipeline: from stored documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is
written and read again before the next one. All stages but the last return the
columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.llm import stages
from gridiron.llm.frames import stored
from gridiron.sources.tables import read_table

STAGES = [
    ("toxicity", stages.without_toxic),
    ("exact duplicates", stages.without_exact_duplicates),
    ("near duplicates", stages.without_near_duplicates),
    ("benchmark passages", stages.without_benchmark_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
