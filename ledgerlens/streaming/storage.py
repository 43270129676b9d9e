"""Tables that streams write batch by batch, and how their storage stays bounded.

Each micro-batch writes a folder batch=<id> with a folder for each event month, so that a repeated
batch overwrites its own output. Over weeks these become very many small files. merge_batches
puts all batches so far into one folder beside the table, and readers take that with
the batches since. The stream can go on meanwhile, and whoever started to read
before isn't disturbed, as nothing is deleted here: outdated_folders lists what is no longer needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ledgerlens.plans.batch import STORE_PARTITION
from ledgerlens.sources import latest_complete, outdated_versions, read_if_any, write_table
from ledgerlens.spec import PAYMENTS_SCHEMA

BATCH_SCHEMA = StructType([*PAYMENTS_SCHEMA.fields, StructField("batch", IntegerType()), StructField(STORE_PARTITION, DateType())])


def _merged(table: str) -> str:
    return f"{table.rstrip('/')}_merged"


def _number(folder: str | None) -> int:
    return -1 if folder is None else int(folder.rsplit("=", 1)[1])


def read_dated_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table of payments by batch and event month, with these two; no rows before its first batch."""
    merged = latest_complete(spark, _merged(table), "upto")
    since = read_if_any(spark, table, BATCH_SCHEMA).where(F.col("batch") > _number(merged))
    return since if merged is None else spark.read.schema(BATCH_SCHEMA).parquet(merged).unionByName(since)


def merge_batches(spark: SparkSession, table: str) -> None:
    """Put all complete batches of the table into one folder, with few files for each event month.

    Rows keep the number of their batch, so that a batch that the stream repeats later can still tell them
    apart. If the job stops part way, readers go on with what was there before; merging
    again changes no row.
    """
    last = _number(latest_complete(spark, table, "batch"))
    if last > _number(latest_complete(spark, _merged(table), "upto")):
        rows = read_dated_batches(spark, table).where(F.col("batch") <= last)
        write_table(rows.hint("rebalance", STORE_PARTITION), f"{_merged(table)}/upto={last}", partition_by=(STORE_PARTITION,))


def outdated_folders(spark: SparkSession, table: str, retention: dt.timedelta) -> list[str]:
    """Folders of the table that can be deleted: batches, and earlier merges, that have been part
    of a later merge for longer than `retention`. The last merged batch stays, since its stream may
    still have to repeat it."""
    merged = outdated_versions(spark, _merged(table), retention, key="upto")
    last = latest_complete(spark, _merged(table), "upto", finished_before=dt.datetime.now(dt.timezone.utc) - retention)
    batches = outdated_versions(spark, table, dt.timedelta(0), key="batch")
    return merged + [folder for folder in batches if _number(folder) < _number(last)]
