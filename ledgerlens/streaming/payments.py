"""Structured Streaming jobs over payments as they arrive.

Payments arrive as Parquet files in a landing folder; each job reads them
with the declared schema and keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off.

Sinks are exactly-once. Plain appends use Spark's file sink (its commit log
lists the files of each batch). Jobs that must also revise earlier results
use foreachBatch, and every write there is idempotent per batch: a batch
writes only into its own batch=<id> folder (overwritten if the batch is
replayed after a failure) or recomputes whole event dates from
stored rows. Replaying a batch therefore neither loses nor repeats rows.

State is kept as tables, not in executor memory: the raw rows received so
far, partitioned by event month, are what exact distinct counts and
de-duplication are recomputed from. A batch reads only the months it touches, and
of their rows only those of its dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import month_start, utc_date
from ledgerlens.operators import detect as det
from ledgerlens.operators import metrics as me
from ledgerlens.operators import quality as qa
from ledgerlens.plans.batch import STORE_PARTITION, read_daily_metrics, replace_dates, rows_of_dates, touched_dates
from ledgerlens.sources import SchemaMismatch, latest_complete, outdated_versions, require_columns, write_table
from ledgerlens.spec import (
    ANOMALY_COLUMNS,
    DEFAULT_SPEC,
    DELIVERY_KEY,
    PAYMENT_COLUMNS,
    PAYMENTS_SCHEMA,
    DetectionSpec,
)
from ledgerlens.streaming.storage import outdated_folders, read_dated_batches


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def check_landing_schema(spark: SparkSession, landing_dir: str) -> None:
    """Reject a landing folder whose files lack a payments column or hold
    one of another type, before the stream starts."""
    require_columns(spark.read.parquet(landing_dir), PAYMENTS_SCHEMA, f"payments stream at {landing_dir}")


def _missing_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each Parquet file that lacks payments columns, with their names."""
    for batch in batches:
        found = []
        for uri in batch.column(0).to_pylist():
            files, path = pafs.FileSystem.from_uri(uri)
            with files.open_input_file(path) as f:
                present = set(pq.read_schema(f).names)
            if missing := [c for c in PAYMENT_COLUMNS if c not in present]:
                found.append((uri, ", ".join(missing)))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], names=["file", "missing"])


def check_arrived_files(batch: DataFrame, file: str) -> None:
    """Reject a batch in which a file lacks a payments column, which the declared schema
    would fill with nulls. `file` is the batch's column with each row's file."""
    incomplete = batch.select(file).distinct().mapInArrow(_missing_columns, "file string, missing string").first()
    if incomplete is not None:
        raise SchemaMismatch(f"payments stream: {incomplete['file']} has no column {incomplete['missing']}")


def payment_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments arriving in `landing_dir`, read with the declared schema."""
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder(table: str, batch_id: int) -> str:
    return _join(table, f"batch={batch_id}")


def read_batches(spark: SparkSession, table: str, columns=PAYMENT_COLUMNS) -> DataFrame:
    """Rows of a table written as batch=<id> folders, without the folder columns."""
    return spark.read.parquet(table).select(*columns)


def ingest_payments(
    spark: SparkSession, landing_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append every delivery, unchanged, to a raw table.

    The file sink's commit log makes the append exactly-once across stops
    and restarts. Returns the raw table as read back.
    """
    stream = payment_stream(spark, landing_dir, files_per_batch)
    query = (
        stream.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(table)


def validate_stream(
    spark: SparkSession,
    landing_dir: str,
    clean_table: str,
    quarantine_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid payments to a clean table and invalid ones, with the
    first failing column as reason, to a quarantine table. A file that lacks a
    column stops the stream before any row of its batch is written."""
    check_landing_schema(spark, landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        check_arrived_files(batch, "file")
        # each write reads the arrived files again, which costs less than caching all columns
        payments = batch.drop("file")
        write_table(qa.valid_payments(payments), _batch_folder(clean_table, batch_id))
        write_table(qa.quarantined_payments(payments), _batch_folder(quarantine_table, batch_id))

    query = (
        payment_stream(spark, landing_dir, files_per_batch)
        .select("*", F.col("_metadata.file_path").alias("file"))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_batches(spark, clean_table)


def _with_event_month(df: DataFrame) -> DataFrame:
    return df.withColumn(STORE_PARTITION, month_start(utc_date("timestamp")))


def _stored_rows(batch: DataFrame, table: str, upto: int, dates: list) -> DataFrame:
    """Rows stored by the batches up to number `upto` for the given event dates, read in
    the session that Spark keeps for the batch's stream."""
    session = batch.sparkSession
    # late rows make many small files; counted as 4 MB each, as by default, they leave all large ones to a few tasks
    session.conf.set("spark.sql.files.openCostInBytes", "256k")
    return rows_of_dates(read_dated_batches(session, table).where(F.col("batch") <= upto), dates)


def deduplicate_stream(
    spark: SparkSession, landing_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Pass on only the first delivery of each payment.

    Within a batch the earliest received_at of each payment is kept; a
    payment already stored by an earlier batch is dropped. The earlier
    deliveries are looked up only on the event dates the batch
    touches (a redelivery has the same event time), in one grouping with the batch's own.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        dates = touched_dates(batch)
        seen = _stored_rows(batch, table, batch_id - 1, dates).select(*PAYMENT_COLUMNS, F.lit(True).alias("stored"))
        deliveries = batch.withColumn("stored", F.lit(False)).unionByName(seen)
        payments = deliveries.groupBy(*DELIVERY_KEY).agg(F.min("received_at").alias("received_at"), F.max("stored").alias("stored"))
        fresh = _with_event_month(payments.where(~F.col("stored")).select(*PAYMENT_COLUMNS))
        write_table(fresh.hint("rebalance", STORE_PARTITION), _batch_folder(table, batch_id), partition_by=(STORE_PARTITION,))

    query = (
        payment_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_dated_batches(spark, table).select(*PAYMENT_COLUMNS)


def _append_raw(batch: DataFrame, raw_table: str, batch_id: int) -> list:
    folder = _batch_folder(raw_table, batch_id)
    # by month: every task writes a file for each folder it has rows of, and late rows are of many dates
    write_table(_with_event_month(batch), folder, partition_by=(STORE_PARTITION,))
    # of the stored rows only the time is read, of the batch it would be every column
    return touched_dates(batch.sparkSession.read.schema(PAYMENTS_SCHEMA).parquet(folder))


def daily_metrics_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    on_batch: Callable[[DataFrame, int, list], None] | None = None,
) -> DataFrame:
    """Keep the daily metrics table equal to a full recomputation of the rows
    received so far, late rows included.

    Each batch is appended to a raw table partitioned by event month; then
    every event date the batch touches is recomputed from all its raw rows
    and replaces that date's cells in the table's next version.
    Distinct counts stay exact and an id seen twice counts once.
    """
    raw_table, cells_table = _join(out_dir, "raw"), _join(out_dir, "daily_metrics")

    def write(batch: DataFrame, batch_id: int) -> None:
        dates = _append_raw(batch, raw_table, batch_id)
        if not dates:
            return
        cells = me.daily_metrics(_stored_rows(batch, raw_table, batch_id, dates))
        replace_dates(spark, cells, dates, cells_table)
        if on_batch is not None:
            on_batch(read_daily_metrics(spark, cells_table), batch_id, dates)

    query = (
        payment_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_daily_metrics(spark, cells_table)


ALERT_KEY = ("transaction_date", "level", "dimension_value", "metric")


def anomaly_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    spec: DetectionSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Keep the anomalies table current as payments arrive and publish the
    alerts that appear, change or disappear.

    After the touched dates' cells are refreshed, flags from the earliest
    touched date onward are recomputed (earlier scores cannot change, since
    baselines only look back). Each batch writes a complete version of the
    table into its own folder and the differences from the version before
    (new, revised, withdrawn) into an alerts log. A version is never overwritten
    but by the same batch, so a batch that is replayed after a stop compares
    with the same version again and publishes the same alerts. Returns the
    latest version.
    """
    anomalies_table, alerts_table = _join(out_dir, "anomalies"), _join(out_dir, "alerts")

    def refresh(cells: DataFrame, batch_id: int, dates: list) -> None:
        days = [d for d in dates if d is not None]
        if not days:
            return
        first = min(days)
        fresh = det.anomalies_all_levels(cells, spec).where(F.col("transaction_date") >= F.lit(first))
        previous = _latest_version(spark, anomalies_table, before=batch_id)
        if previous is None:
            previous = spark.createDataFrame([], fresh.schema)
        kept = previous.where(F.col("transaction_date") < F.lit(first))
        version = _batch_folder(anomalies_table, batch_id)
        write_table(kept.unionByName(fresh), version)
        fresh = spark.read.schema(fresh.schema).parquet(version).where(F.col("transaction_date") >= F.lit(first))
        old = previous.where(F.col("transaction_date") >= F.lit(first)).alias("o")
        new = fresh.alias("n")
        cond = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in ALERT_KEY]
        diff = old.join(new, cond, "full_outer").select(
            *[F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in ALERT_KEY],
            F.when(F.col("o.metric").isNull(), "new")
            .when(F.col("n.metric").isNull(), "withdrawn")
            .when(
                ~F.col("o.zscore").eqNullSafe(F.col("n.zscore")) | ~F.col("o.metric_value").eqNullSafe(F.col("n.metric_value")),
                "revised",
            )
            .alias("change"),
            F.col("n.metric_value").alias("metric_value"),
            F.col("n.zscore").alias("zscore"),
        ).where(F.col("change").isNotNull())
        write_table(diff, _batch_folder(alerts_table, batch_id))

    daily_metrics_stream(spark, landing_dir, out_dir, checkpoint, files_per_batch, on_batch=refresh)
    return read_current_anomalies(spark, out_dir)


def _latest_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The version that the last batch (before the given one) wrote, if any did."""
    version = latest_complete(spark, table, "batch", before)
    return None if version is None else spark.read.parquet(version).select(*ANOMALY_COLUMNS)


def read_current_anomalies(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The anomalies as of the last batch of anomaly_alerts_stream; None before the first."""
    return _latest_version(spark, _join(out_dir, "anomalies"))


def outdated_stream_folders(spark: SparkSession, out_dir: str, retention: dt.timedelta) -> list[str]:
    """Folders in the output of daily_metrics_stream or anomaly_alerts_stream that can be deleted
    while the stream goes on: merged raw batches, and versions of the result tables that
    were replaced, for longer than `retention` in both cases. A batch that is repeated after a stop
    compares with the anomalies before it, so the last two versions of those stay."""
    metrics = outdated_versions(spark, _join(out_dir, "daily_metrics"), retention)
    anomalies = outdated_versions(spark, _join(out_dir, "anomalies"), retention, key="batch", keep=2)
    return outdated_folders(spark, _join(out_dir, "raw"), retention) + metrics + anomalies


def daily_counts_watermarked(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    allowance: str = "2 days",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Payments per UTC event day with bounded state.

    A day is finalised and appended once the event-time watermark (the
    largest event time seen minus `allowance`) has passed its end; rows for
    a finalised day are dropped. State holds only the open days.
    """
    stream = payment_stream(spark, landing_dir, files_per_batch).where(F.col("timestamp").isNotNull())
    counts = (
        stream.withWatermark("timestamp", allowance)
        .groupBy(F.window("timestamp", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("payments"))
        .select(utc_date(F.col("day.start")).alias("event_date"), "payments")
    )
    query = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(table)


ALERT_LOG_COLUMNS = ("batch", *ALERT_KEY, "change", "metric_value", "zscore")


def read_alert_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts anomaly_alerts_stream published, one row per new, revised or
    withdrawn alert, with the micro-batch that published it."""
    return spark.read.parquet(_join(out_dir, "alerts")).select(*ALERT_LOG_COLUMNS)


def replay_alert_log(log: DataFrame) -> DataFrame:
    """The alerts standing after the log: for each point its last change,
    unless that change withdrew it."""
    from pyspark.sql import Window

    last = Window.partitionBy(*ALERT_KEY).orderBy(F.col("batch").desc())
    latest = log.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
    return latest.where(F.col("change") != "withdrawn").select(*ALERT_KEY, "metric_value", "zscore")
