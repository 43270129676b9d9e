"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import new_scratch_dir, table_path


_recorded: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written below the shared scratch folder and read back, so that later
    steps neither repeat its work nor depend on the executors that did it. The table
    stays until the folder is emptied, or see `recording`."""
    path = new_scratch_dir(df.sparkSession, name)
    if (made := _recorded.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recording() -> Iterator[list[str]]:
    """Collects the folders of the tables that `stored` writes meanwhile, for `remove_stored`."""
    made: list[str] = []
    token = _recorded.set(made)
    try:
        yield made
    finally:
        _recorded.reset(token)


def remove_stored(spark: SparkSession, made: list[str]) -> None:
    """Delete these tables, once nothing needs them any more, and empty the list."""
    context = spark.sparkContext
    while made:
        path = context._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def numbered(df: DataFrame, name: str = "row_number") -> tuple[DataFrame, str]:
    """A stored copy of `df` with a distinct number for every row, repeated rows
    included, and that column's name."""
    column = unused_name(df, name)
    return stored(df.withColumn(column, F.monotonically_increasing_id()), "rows"), column


def content_key(*columns: str) -> Column:
    """A struct that tells texts apart across tables without carrying them: 64 bits
    of hash over the columns and the length of the last, so that two different texts
    meet only when both agree."""
    return F.struct(F.xxhash64(*columns).alias("hash"), F.coalesce(F.octet_length(columns[-1]), F.lit(0)).alias("bytes"))


def likely_in(df: DataFrame, hashed: Column, wanted: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The rows of `df` whose hash is in the one column of `wanted`, and a few others.

    Run before a join, this keeps most rows without a partner out of its shuffle. Every
    executor gets a filter of at most `bits` / 64 rows, whatever the size of `wanted`.
    """
    place = lambda h: F.pmod(h, F.lit(bits))
    set_bits = wanted.select(place(F.col(wanted.columns[0])).alias("place")).groupBy(F.expr("place div 64").alias("_word"))
    words = set_bits.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("_bits"))
    at = place(hashed)
    found = df.join(F.broadcast(words), F.shiftright(at, 6) == F.col("_word"))
    return found.where(F.getbit("_bits", (at % 64).cast("int")) == 1).drop("_word", "_bits")
