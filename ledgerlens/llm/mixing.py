"""Mix sources to target weights by repeating and leaving out documents.

The words of each source are summed first; its target divided by that sum is the
rate at which its documents repeat. A document comes floor(rate) times, plus once
more with a chance equal to the fraction.

That chance is drawn for each document by itself, from a hash of its id and text, so
it needs no order of the documents and reruns give the same mix. The words taken of a source
miss its target by about their spread over that many draws: little for many
documents, more for a source of a few long ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import text_blocks, word_bounds
from ledgerlens.llm.tables import numbered, read_corpus, stored

WEIGHTS = (5, 2, 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        size = pa.array(np.diff(word_bounds(data, offsets)[2]))
        yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "source", "row", "hash")), size], names=["doc_id", "source", "row", "hash", "size"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The words to take from each source.

    `sizes` has source and source_size. Sources in order of their names,
    null last, weigh `weights`, repeating, and share `share` times all words; none gets
    more than `most` times its own size, and what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    weighed = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # sources reach their limits in the order of limit to weight; `level` is what each unit
    # of weight gets if all before this source are at their limits and no
    # others; it rises until the first source that it fits and falls from there on
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - before) / rest
    levels = weighed.withColumn("level", level).withColumn("fits", F.col("level") <= F.col("limit") / F.col("weight"))
    chosen = F.max(F.when(F.col("fits"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("chosen", chosen).select("source", "source_size", F.least("limit", F.coalesce(F.col("chosen") * F.col("weight"), "limit")).alias("target"))


def mixture(documents: DataFrame, row: str | None = None, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each document comes in the mix.

    Returns one row per row of `documents`: doc_id, row, source, size (words),
    source_size, target (of its source), copies and taken (size times copies). A null text has no
    words; documents without a source are a source of their own; sources without words
    get nothing. Rows with the same doc_id and text share their draw. `row`
    names a column with a distinct number for each row; without it rows are numbered here.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    text = F.col("text").cast("string")
    texts = documents.select("doc_id", F.col("source").cast("string").alias("source"), number.alias("row"), F.xxhash64(F.lit(seed), "doc_id", text).alias("hash"), text.alias("text"))
    sizes = stored(texts.mapInArrow(_count_words, "doc_id bigint, source string, row bigint, hash bigint, size bigint"), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    mixed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("rate", rate)

    draw = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    extra = F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    mixed = mixed.withColumn("copies", (F.floor("rate") + extra).cast("int"))
    return mixed.select("doc_id", "row", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: every row of `documents` as often as it comes, with all its columns."""
    rows, row = numbered(documents)
    copies = mixture(rows, row, weights, share, most, seed).where("copies > 0").select(F.col("row").alias(row), F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(copies.select(row), row).select(*documents.columns)


def corpus_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document."""
    return mixture(read_corpus(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
