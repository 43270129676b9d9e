"""Keep one document of each group with the same text.

Texts are equal when they agree after lower-casing A-Z. Most texts in a corpus have
no copy, so two passes with a Bloom filter keep them out of the shuffle:

1. Every text sets two places given by its hash; the filter has the places set
   more than once.
2. A text with a place that nobody else set has no copy and passes straight through.
   The others, true repeats and a few chance ones, are grouped by their whole hash.

The filter has a fixed number of bits, whatever the corpus. Eight or more for each
document keep chance repeats rare; with fewer, more rows are grouped and the
result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import numbered, read_corpus, stored

FILTER_BITS = 1 << 27
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; `lower` does so where a text is plain ASCII, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _repeated_places(texts: DataFrame, places: list[str]) -> DataFrame:
    """The filter: for each 64-bit word with a place set more than once, those bits."""
    each = texts.select(F.explode(F.array(*places)).alias("place")).groupBy("place").count().where("count > 1")
    return each.groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))


def exact_duplicates(documents: DataFrame, row: str | None = None, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Which document stays for each row of `documents`.

    Of equal texts the row with the largest doc_id stays (of several such rows, one).
    Returns doc_id, row, keep_id, group_size, kept and digest (the SHA-256 of the
    lower-cased text). A null text equals an empty one; a null doc_id is the smallest.
    `row` names a column with a distinct number for each row; without it rows are
    numbered here.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = F.col(row) if row else F.monotonically_increasing_id()
    texts = stored(documents.select("doc_id", number.alias("row"), F.unhex(F.sha2(ascii_lower(text), 256)).alias("digest")), "digests")

    placed = texts.withColumns({f"place{k}": F.pmod(F.xxhash64("digest", F.lit(k)), F.lit(filter_bits)) for k in (1, 2)})
    places = _repeated_places(placed, ["place1", "place2"])
    repeated = F.lit(True)
    for k in (1, 2):
        # at most filter_bits / 64 rows, so small enough for every executor
        placed = placed.join(F.broadcast(places.select(F.col("word").alias(f"word{k}"), F.col("bits").alias(f"bits{k}"))), F.expr(f"place{k} div 64 = word{k}"), "left")
        repeated &= F.coalesce(F.expr(f"getbit(bits{k}, cast(place{k} % 64 as int))"), F.lit(0)) == 1
    tested = placed.select("doc_id", "row", "digest", repeated.alias("repeated"))

    alone = tested.where("not repeated").select("doc_id", "row", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "digest")
    groups = tested.where("repeated").groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    grouped = tested.where("repeated").join(groups, "digest")
    return alone.unionByName(grouped.select("doc_id", "row", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that stay, with all their columns."""
    rows, row = numbered(documents)
    kept = exact_duplicates(rows, row).where("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*documents.columns)


def corpus_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the corpus, the one that stays of those with its text."""
    found = exact_duplicates(read_corpus(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
