"""Render logged conversations as training texts, once each.

Chat services log a conversation anew after every reply, so a log holds many
snapshots that a longer one repeats from the start. A hash over the first n turns, for
every n, finds them: a conversation whose whole hash is that of the start of a longer
one is a snapshot and goes. Only the texts of the others are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_corpus, stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _content() -> Column:
    """Two hashes of a turn's role and text; nulls differ from empty strings."""
    return F.struct(*(F.xxhash64(F.lit(seed), F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(f"hash{seed}") for seed in (1, 2)))


def _plain(text: Column) -> Column:
    """Text that can't be taken for a turn's start or end."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one starts with: conv_id, n_turns and text.

    Turns are ordered by `turn`, null first, then role and text; a turn logged twice in
    a conversation counts once. Of equal conversations the one with the smallest conv_id stays.
    Turns without a conv_id form one conversation. Null roles are rendered as "user"
    and null texts as empty, yet they aren't equal to those. Other columns are ignored.
    """
    hashed = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    narrow = stored(hashed.select("conv_id", "turn", "role", _content().alias("content")).distinct(), "turns")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = narrow.withColumn("position", F.row_number().over(in_order))
    starts = placed.select(
        "conv_id",
        "position",
        F.count("*").over(whole).alias("n_turns"),
        *(F.bit_xor(F.xxhash64("position", f"content.hash{seed}")).over(so_far).alias(f"hash{seed}") for seed in (1, 2)),
    )
    starts = stored(starts, "starts")
    key = ["position", "hash1", "hash2"]
    complete = starts.where("position = n_turns").groupBy(*key).agg(F.min_by("conv_id", F.struct(F.col("conv_id").isNull(), "conv_id")).alias("conv_id"))
    longer = starts.where("position < n_turns").select(*key).distinct()
    maximal = complete.join(longer, key, "left_anti").select(F.col("conv_id").alias("kept_id"), F.col("position").alias("n_turns"))

    turn = F.concat(F.lit(TURN_START), _plain(F.coalesce("role", F.lit("user"))), F.lit("\n"), _plain(F.col("text")), F.lit(TURN_END + "\n"))
    kept = hashed.withColumn("content", _content()).join(maximal, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "content", turn.alias("rendered"))))
    return kept.groupBy("conv_id", "n_turns").agg(F.array_join(ordered["rendered"], "").alias("text"))


def corpus_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the log that no longer one repeats, as a training text."""
    return format_conversations(read_corpus(spark, folder, "conversations"))
