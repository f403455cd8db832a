"""Chat formatting after collapsing cumulative snapshots.

Chat logs often store a conversation again after every turn. A rolling hash over
its turns names each prefix of a conversation; one whose whole hash is a prefix of
a longer one is a snapshot of it and is dropped, and of equal ones the smallest id
stays. The conversations left are rendered as one text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING, CLOSING = "<|im_start|>", "<|im_end|>"


def rendered_turn(role: Column, text: Column) -> Column:
    """A turn between markers; marker-like characters inside it are taken apart."""
    plain = lambda part: F.replace(part, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(OPENING), plain(role), F.lit("\n"), plain(text), F.lit(CLOSING + "\n"))


def with_prefixes(turns: DataFrame) -> DataFrame:
    """Turns in order with ``position`` from 1 and two 64-bit hashes of the prefix they end.

    Order is by turn, then role and text. A repeated row counts once; null role and
    text count as empty.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.struct("turn", "role", "text")
    prefix = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "position", "role", "text")).over(upto)
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("repeated", row.eqNullSafe(F.lag(row).over(in_order)))
            .where(~F.col("repeated")).drop("repeated")
            .withColumn("position", F.row_number().over(in_order))
            .withColumn("prefix", F.struct(prefix(1).alias("a"), prefix(2).alias("b"), "position"))
            .withColumn("last", F.lead("position").over(in_order).isNull()))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one begins with: conv_id, n_turns, n_equal and text."""
    steps = with_prefixes(turns)
    whole = steps.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    continued = steps.where(~F.col("last")).select("prefix").distinct()
    kept = whole.join(continued, "prefix", "left_anti").select(
        F.col("conv_id").alias("_kept"), "n_equal", F.col("prefix.position").cast("long").alias("n_turns"))
    texts = steps.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept"))).groupBy("conv_id", "n_turns", "n_equal").agg(
        F.array_sort(F.collect_list(F.struct("position", rendered_turn(F.col("role"), F.col("text")).alias("turn")))).alias("turns"))
    return texts.select("conv_id", "n_turns", "n_equal", F.array_join("turns.turn", "").alias("text"))
