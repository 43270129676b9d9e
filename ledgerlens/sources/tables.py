"""Reading and writing the project's Parquet tables.

Readers check the columns a job needs before any work starts; writers replace
a table's contents (whole, or only the partitions being rewritten).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from ledgerlens.spec import CORE_PAYMENTS_SCHEMA, PAYMENTS_SCHEMA

# Columns of payments whose values hardly repeat: dictionaries of them cost a quarter of a write's time and save no space.
DISTINCT_COLUMNS = ("transaction_id", "timestamp", "received_at")


class SchemaMismatch(ValueError):
    """A required column is missing or has another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, schema: StructType, what: str = "input") -> None:
    """Fail before any output when a column of `schema` is missing or mistyped."""
    have: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def checked(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """The columns of `schema`, in its order, after checking them."""
    require_columns(df, schema, what)
    return df.select(*[f.name for f in schema.fields])


def read_payments(spark: SparkSession, path: str, full: bool = True) -> DataFrame:
    """Read a payments table, checking its columns and types on entry.

    full=False asks only for the eleven columns the daily aggregation and the
    incident injectors use, so tables without merchant_id and received_at are
    accepted too.
    """
    schema = PAYMENTS_SCHEMA if full else CORE_PAYMENTS_SCHEMA
    return checked(spark.read.parquet(path), schema, f"payments at {path}")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, check and order its columns."""
    df = spark.read.parquet(path)
    return checked(df, schema, path) if schema is not None else df


def read_if_any(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path`, with no rows if there is none yet or a stopped
    write left its folder empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    only_written_partitions: bool = False,
) -> None:
    """Replace the table at `path` with `df`.

    With only_written_partitions, partitions that `df` has no rows for keep
    their files (dynamic partition overwrite), so an incremental run rewrites
    just the partitions it touches.
    """
    writer = df.write.mode("overwrite").options(**{f"parquet.enable.dictionary#{c}": "false" for c in DISTINCT_COLUMNS})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if partition_by:
        # stated here so that the session's own setting can't keep stale partitions
        writer = writer.option("partitionOverwriteMode", "dynamic" if only_written_partitions else "static")
    writer.parquet(path)


def _numbered_folders(spark: SparkSession, path: str, key: str) -> tuple[list[int], list[int]]:
    """Numbers n of the folders `key=n` in `path`, ascending: of all, and of those
    whose write came to its end."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path
    folder = hadoop_path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    numbers = sorted(int(n[len(key) + 1 :]) for n in names if n.startswith(f"{key}="))
    return numbers, [n for n in numbers if files.exists(hadoop_path(f"{path}/{key}={n}/_SUCCESS"))]


def _finished(spark: SparkSession, folder: str) -> dt.datetime:
    """When the write of a complete folder came to its end."""
    context = spark.sparkContext
    marker = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    status = marker.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(marker)
    return dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)


def latest_complete(spark: SparkSession, path: str, key: str, before: int | None = None, finished_before: dt.datetime | None = None) -> str | None:
    """The last completely written folder `key=n` in `path`; if given, with n below `before` and
    written by the time `finished_before`."""
    complete = [f"{path}/{key}={n}" for n in _numbered_folders(spark, path, key)[1] if before is None or n < before]
    if finished_before is not None:
        complete = [folder for folder in complete if _finished(spark, folder) <= finished_before]
    return complete[-1] if complete else None


def publish(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store `df` as the next version of the table at `path`.

    Readers (`read_published`) see the version before until this one is complete, so a
    stopped write loses nothing, and `df` may read the table that it replaces. Earlier
    versions stay for jobs that still read them; see outdated_versions for those to delete.
    """
    path = path.rstrip("/")
    versions, _ = _numbered_folders(df.sparkSession, path, "version")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/version={max(versions, default=0) + 1}")


def outdated_versions(spark: SparkSession, path: str, retention: dt.timedelta, key: str = "version", keep: int = 1) -> list[str]:
    """Folders `key=n` of the table at `path` that whoever keeps the storage can delete.

    A version, complete or not, is outdated once a later complete one has been there for longer than
    `retention`, the time that a reader may need to finish. The last `keep` complete
    versions always stay. Nothing is deleted here.
    """
    path = path.rstrip("/")
    numbers, complete = _numbered_folders(spark, path, key)
    if len(complete) <= keep:
        return []
    limit = dt.datetime.now(dt.timezone.utc) - retention

    def replaced(n: int) -> bool:
        return _finished(spark, f"{path}/{key}={next(c for c in complete if c > n)}") <= limit

    return [f"{path}/{key}={n}" for n in numbers if n < complete[-keep] and replaced(n)]


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """The table at `path`. A partitioned table without rows has no file that tells its
    columns; with a schema, it is read as an empty table of that."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if schema is None or e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)


def read_published(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The last complete version of the table at `path`; None before the first. A
    partitioned table needs its schema, in case it has no rows."""
    version = latest_complete(spark, path.rstrip("/"), "version")
    return None if version is None else read_partitioned(spark, version, schema)


def last_number(spark: SparkSession, path: str, key: str) -> int | None:
    """The largest n of the folders `key=n` in `path`, complete or not; None if there is none."""
    numbers, _ = _numbered_folders(spark, path, key)
    return max(numbers, default=None)


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from spark.checkpoint.dir, or from the folder given to
    SparkContext.setCheckpointDir. Only a local session without either gets a
    fresh folder of its own; a cluster session must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared scratch root for one run."""
    root = shared_scratch_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The POSIX path of a file: URI or plain path; None for other schemes."""
    if path.startswith("file:"):
        return "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return None
    return os.path.abspath(path)
