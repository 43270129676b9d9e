"""Batch jobs that write tables: the daily run, validation, de-duplication,
the month layout of raw payments, a restartable backfill and incremental
merges after late rows.

Every job replaces what it writes, so running it again on the same input
leaves the same tables. Intermediate results are handed on as written tables
(read back from storage) rather than as long lineages, so a lost executor
recomputes one stage, not the whole chain.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from ledgerlens.functions import month_start, utc_date, utc_instant
from ledgerlens.operators import detect as det
from ledgerlens.operators import drilldown as dd
from ledgerlens.operators import metrics as me
from ledgerlens.operators import quality as qa
from ledgerlens.operators import report as rp
from ledgerlens.operators.lateness import received_before, received_from
from ledgerlens.sources import last_number, publish, read_if_any, read_partitioned, read_payments, read_published, read_table, require_columns, write_table
from ledgerlens.spec import (
    ANOMALY_COLUMNS,
    CORE_PAYMENTS_SCHEMA,
    DAILY_METRICS_COLUMNS,
    DAILY_METRICS_SCHEMA,
    DEFAULT_SPEC,
    PAYMENTS_SCHEMA,
    DetectionSpec,
)

DAILY_METRICS_TABLE = "daily_metrics"
ANOMALIES_TABLE = "anomalies"
DRILLDOWN_TABLE = "drilldown"


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def daily_anomaly_run(
    spark: SparkSession, payments_path: str, out_dir: str, spec: DetectionSpec = DEFAULT_SPEC
) -> DataFrame:
    """The daily job: cells, anomalies and drill-down from all payments present.

    Checks the payments columns first, then publishes a new version of the
    tables daily_metrics, anomalies and drilldown under out_dir, each from the
    one before. Readers keep the earlier versions until the new ones are
    complete. Rerunning, also after a run that stopped part way, makes all three anew
    from the input. Returns the drill-down table as written, in its stated order.
    """
    write_daily_metrics(spark, payments_path, _join(out_dir, DAILY_METRICS_TABLE))
    write_anomalies(spark, _join(out_dir, DAILY_METRICS_TABLE), _join(out_dir, ANOMALIES_TABLE), spec)
    return write_drilldown(spark, _join(out_dir, ANOMALIES_TABLE), _join(out_dir, DRILLDOWN_TABLE), spec)


def write_daily_metrics(spark: SparkSession, payments_path: str, out_path: str) -> DataFrame:
    """Check the payments columns, then publish the daily metrics table,
    replacing earlier contents; returns it as written."""
    payments = read_payments(spark, payments_path, full=False)
    publish_daily_metrics(me.daily_metrics(payments), out_path)
    return read_daily_metrics(spark, out_path)


def read_result(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the last daily run into out_dir, by name."""
    stored = read_published(spark, _join(out_dir, table), DAILY_METRICS_SCHEMA if table == DAILY_METRICS_TABLE else None)
    if stored is None:
        raise FileNotFoundError(f"no {table} table has been published in {out_dir}")
    return stored


def _published_or_plain(spark: SparkSession, path: str) -> DataFrame:
    """A table that these jobs published, or any folder of Parquet files. Of the published
    ones only the daily metrics are partitioned, so only they can be without a file."""
    stored = read_published(spark, path, DAILY_METRICS_SCHEMA)
    return spark.read.parquet(path) if stored is None else stored


def _cells_from(spark: SparkSession, path: str) -> DataFrame:
    """Cells from a stored daily metrics table, or computed from payments."""
    df = _published_or_plain(spark, path)
    if "transaction_count" in df.columns:
        return df.select(*DAILY_METRICS_COLUMNS)
    return me.payment_cells(read_payments(spark, path, full=False))


def write_anomalies(
    spark: SparkSession, source_path: str, out_path: str, spec: DetectionSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish the anomalies table from payments or from a stored daily
    metrics table, replacing earlier contents; returns it as written."""
    publish(det.anomalies_all_levels(_cells_from(spark, source_path), spec), out_path)
    return read_published(spark, out_path)


def write_drilldown(
    spark: SparkSession, source_path: str, out_path: str, spec: DetectionSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish the drill-down table from a stored anomalies table (or from
    payments / daily metrics), replacing earlier contents; returns it in its stated order."""
    df = _published_or_plain(spark, source_path)
    if "zscore" in df.columns:
        anomalies = df.select(*ANOMALY_COLUMNS)
    else:
        anomalies = det.anomalies_all_levels(_cells_from(spark, source_path), spec)
    publish(dd.drilldown(anomalies, spec.total_level, ordered=False), out_path)
    return dd.in_order(read_published(spark, out_path))


REPORT_TABLE = "investigation_report"


def write_investigation_report(
    spark: SparkSession, results_dir: str, watchlist: DataFrame, spec: DetectionSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish the report that analysts browse, from the anomalies and drill-down tables that the
    last daily run stored in results_dir, beside them; returns it as written."""
    anomalies, drill = (read_result(spark, results_dir, table) for table in (ANOMALIES_TABLE, DRILLDOWN_TABLE))
    publish(rp.investigation_report(anomalies, drill, watchlist, spec.total_level), _join(results_dir, REPORT_TABLE))
    return read_result(spark, results_dir, REPORT_TABLE)


CHECKED_SCHEMA = StructType([*PAYMENTS_SCHEMA.fields, StructField("reason", StringType()), StructField("valid", BooleanType())])


def validate_payments(spark: SparkSession, payments_path: str, out_dir: str) -> DataFrame:
    """Split raw payments into valid rows and quarantined rows with a reason.

    A missing or mistyped column fails the job before anything is written. One pass
    over the input writes both tables: `valid=true` and `valid=false` in out_dir.
    Returns the valid rows.
    """
    flagged = qa.with_reason(read_payments(spark, payments_path))
    write_table(flagged.withColumn("valid", F.col("reason").isNull()), out_dir, partition_by=("valid",))
    return spark.read.schema(CHECKED_SCHEMA).parquet(out_dir).where("valid").select(*PAYMENTS_SCHEMA.fieldNames())


def prepare_payments(spark: SparkSession, payments_path: str, out_dir: str) -> DataFrame:
    """Turn raw deliveries into a clean table for the daily job.

    Labels that differ from an allowed one only in case or white space around them are repaired; then
    redeliveries are dropped, the first delivery staying. Rows that break the rules even so
    go to the table `quarantine` in out_dir as delivered, with the first failing column
    as reason; the rest make the table `clean`, which is returned. A missing or mistyped
    column fails the job before anything is written. Preparing the clean table again changes nothing.

    The payments are read twice: passing all rows through one stored table would
    write and read more than that.
    """
    payments = read_payments(spark, payments_path)
    write_table(qa.unrepairable_payments(payments), _join(out_dir, "quarantine"))
    clean = qa.deduplicate_deliveries(qa.valid_payments(qa.with_repaired_labels(payments)))
    write_table(clean, _join(out_dir, "clean"))
    return read_table(spark, _join(out_dir, "clean"), PAYMENTS_SCHEMA)


def deduplicate_payments(spark: SparkSession, payments_path: str, out_path: str) -> DataFrame:
    """Write payments with each multiply delivered payment kept once."""
    write_table(qa.deduplicate_deliveries(read_payments(spark, payments_path)), out_path)
    return read_table(spark, out_path, PAYMENTS_SCHEMA)


MONTH_SCHEMA = StructType([*PAYMENTS_SCHEMA.fields, StructField("event_month", DateType())])


def partition_payments_by_month(spark: SparkSession, payments_path: str, out_path: str) -> DataFrame:
    """Rewrite payments partitioned by the UTC month of their event time.

    Null timestamps get a partition of their own. Rows are shuffled by month into
    tasks of about equal size, large months over several, so that a month has few
    files. Later jobs that filter on event_month read only the matching folders.
    """
    payments = read_payments(spark, payments_path)
    laid_out = payments.withColumn("event_month", month_start(utc_date("timestamp")))
    write_table(laid_out.hint("rebalance", "event_month"), out_path, partition_by=("event_month",))
    return spark.read.schema(MONTH_SCHEMA).parquet(out_path).select(*MONTH_SCHEMA.fieldNames())


def _read_with_month(spark: SparkSession, path: str) -> DataFrame:
    """The payments columns of the daily aggregation, and event_month where the table is laid out by it."""
    payments = read_partitioned(spark, path, MONTH_SCHEMA)
    require_columns(payments, CORE_PAYMENTS_SCHEMA, f"payments at {path}")
    return payments.select(*CORE_PAYMENTS_SCHEMA.fieldNames(), *({STORE_PARTITION} & set(payments.columns)))


def _month_units(payments: DataFrame) -> list[dt.date | None]:
    """Event months present in payments, oldest first; None for null times.

    One row per month reaches the driver: the backfill schedules one job per
    month, so the list is its work plan.
    """
    month = F.col(STORE_PARTITION) if STORE_PARTITION in payments.columns else month_start(utc_date("timestamp"))
    rows = payments.select(month.alias("m")).distinct().collect()
    return sorted((r["m"] for r in rows), key=lambda m: (m is None, m))


def _unit_rows(payments: DataFrame, month: dt.date | None) -> DataFrame:
    if month is None:
        return rows_of_dates(payments, [None])
    days = calendar.monthrange(month.year, month.month)[1]
    return rows_of_dates(payments, [month + dt.timedelta(days=d) for d in range(days)])


def _unit_name(month: dt.date | None) -> str:
    return "null" if month is None else month.strftime("%Y-%m")


PUBLISHED = "published"


def _units_done(spark: SparkSession, done_path: str) -> set[str]:
    return {r["unit"] for r in read_if_any(spark, done_path, StructType([StructField("unit", StringType())])).collect()}


def _record_unit(spark: SparkSession, unit: str, done_path: str) -> None:
    spark.createDataFrame([(unit,)], "unit string").write.mode("append").parquet(done_path)


def backfill_daily_metrics(
    spark: SparkSession,
    payments_path: str,
    out_path: str,
    progress_path: str | None = None,
    on_unit_done: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build the daily metrics table one event month at a time, restartably.

    Each month (and the null-time rows as one more unit) is aggregated from only
    its rows and written to its own partition below progress_path; then its name is
    recorded there. A restart skips recorded units and redoes the
    interrupted one, whose partition is overwritten, so no cell is written
    twice. The table at out_path is published once all months are there. Another backfill after
    that starts anew, since payments of any month may have arrived meanwhile. From payments
    laid out by month (`partition_payments_by_month`), each unit reads only its folder.
    """
    payments = _read_with_month(spark, payments_path)
    progress_path = progress_path or f"{out_path.rstrip('/')}_progress"
    attempt = last_number(spark, progress_path, "backfill") or 1
    if PUBLISHED in _units_done(spark, _join(progress_path, f"backfill={attempt}/done")):
        attempt += 1
    months_path, done_path = (_join(progress_path, f"backfill={attempt}/{table}") for table in ("months", "done"))
    done = _units_done(spark, done_path)
    for month in _month_units(payments):
        unit = _unit_name(month)
        if unit in done:
            continue
        write_table(_by_month(me.daily_metrics(_unit_rows(payments, month))), months_path, (STORE_PARTITION,), only_written_partitions=True)
        _record_unit(spark, unit, done_path)
        if on_unit_done is not None:
            on_unit_done(unit)
    publish_daily_metrics(read_if_any(spark, months_path, DAILY_METRICS_SCHEMA), out_path)
    _record_unit(spark, PUBLISHED, done_path)
    return read_daily_metrics(spark, out_path)


STORE_PARTITION = "event_month"


def _by_month(cells: DataFrame) -> DataFrame:
    """Cells with their event month, one task and so one file for each: a month's
    cells are bounded by days times label combinations."""
    return cells.withColumn(STORE_PARTITION, month_start("transaction_date")).repartition(STORE_PARTITION)


def publish_daily_metrics(cells: DataFrame, path: str) -> None:
    """Store daily metrics as the table's next version, partitioned by event month (null dates apart)."""
    publish(_by_month(cells), path, partition_by=(STORE_PARTITION,))


def read_daily_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily metrics, as last published."""
    stored = read_published(spark, path, DAILY_METRICS_SCHEMA)
    if stored is None:
        raise FileNotFoundError(f"no daily metrics have been published at {path}")
    return stored.select(*DAILY_METRICS_COLUMNS)


def replace_dates(spark: SparkSession, fresh_cells: DataFrame, dates: list[dt.date | None], path: str) -> None:
    """Replace the stored cells of `dates` with `fresh_cells`.

    The cells of other dates are copied as they are into the table's next version:
    next to the payments they are few, and a stopped job leaves the version before intact.
    """
    merged = fresh_cells.select(*DAILY_METRICS_COLUMNS)
    stored = read_published(spark, path, DAILY_METRICS_SCHEMA)
    if stored is not None:
        day = F.col("transaction_date")
        kept = F.when(day.isNull(), None not in dates).otherwise(~day.isin([d for d in dates if d is not None]))
        merged = stored.where(kept).select(*DAILY_METRICS_COLUMNS).unionByName(merged)
    publish_daily_metrics(merged, path)


def touched_dates(batch: DataFrame) -> list[dt.date | None]:
    """Distinct UTC event dates of a batch of payments, None for null times.

    The list is bounded by the calendar (one entry per day touched), not by
    the number of rows.
    """
    return [r["d"] for r in batch.select(utc_date("timestamp").alias("d")).distinct().collect()]


def rows_of_dates(payments: DataFrame, dates: list[dt.date | None]) -> DataFrame:
    """Payments whose UTC event date is in `dates` (None: null timestamp).

    Consecutive dates are merged into timestamp ranges, so the filter is a
    handful of range predicates that reach the Parquet scan. Of payments laid
    out by month, only the folders of those months are read.
    """
    days = sorted(d for d in dates if d is not None)
    ranges: list[list[dt.date]] = []
    for d in days:
        if ranges and d == ranges[-1][1]:
            ranges[-1][1] = d + dt.timedelta(days=1)
        else:
            ranges.append([d, d + dt.timedelta(days=1)])
    ts = F.col("timestamp")
    cond = F.lit(False)
    for first, end in ranges:
        cond = cond | ((ts >= F.lit(utc_instant(first))) & (ts < F.lit(utc_instant(end))))
    if any(d is None for d in dates):
        cond = cond | ts.isNull()
    if STORE_PARTITION in payments.columns:
        month = F.col(STORE_PARTITION)
        within = month.isin(sorted({d.replace(day=1) for d in days}))
        cond = cond & (within | month.isNull() if None in dates else within)
    return payments.where(cond)


def daily_metrics_merge(spark: SparkSession, payments: DataFrame, stored_path: str, cutoff: dt.datetime) -> DataFrame:
    """Upsert stored daily metrics with the payments received at or after cutoff.

    Only the event dates present in that batch are recomputed, from every
    payment of those dates, so distinct counts stay exact across the cutoff.
    Merging the same batch again gives the same table.
    """
    merge_dates(spark, payments, touched_dates(received_from(payments, cutoff)), stored_path)
    return read_daily_metrics(spark, stored_path)


def merge_dates(spark: SparkSession, payments: DataFrame, dates: list[dt.date | None], stored_path: str) -> None:
    """Compute the stored cells of `dates` anew from all payments of these dates."""
    if dates:
        replace_dates(spark, me.daily_metrics(rows_of_dates(payments, dates)), dates, stored_path)


def anomalies_merge(
    spark: SparkSession,
    payments: DataFrame,
    cells_path: str,
    anomalies_path: str,
    cutoff: dt.datetime,
    spec: DetectionSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Bring stored daily metrics and anomalies up to date after late rows.

    The cells of touched dates are merged first. Scores only look back, so flags dated
    before the earliest touched date stay as stored, whatever settings they were made with; those from it on
    are scored anew from the merged cells, a small table. The touched dates follow from the
    payments alone, so a run that stopped part way can simply be repeated.
    """
    dates = touched_dates(received_from(payments, cutoff))
    merge_dates(spark, payments, dates, cells_path)
    first = min((d for d in dates if d is not None), default=None)
    if first is not None:
        day = F.col("transaction_date")
        fresh = det.anomalies_all_levels(read_daily_metrics(spark, cells_path), spec).where(day >= F.lit(first))
        stored = read_published(spark, anomalies_path)
        publish(fresh if stored is None else stored.where(day < F.lit(first)).unionByName(fresh), anomalies_path)
    return read_published(spark, anomalies_path)


def build_stored_tables(spark: SparkSession, payments: DataFrame, out_dir: str, cutoff: dt.datetime,
                        spec: DetectionSpec = DEFAULT_SPEC) -> tuple[str, str]:
    """Daily metrics (by date) and anomalies over rows received before cutoff."""
    cells_path, anomalies_path = _join(out_dir, DAILY_METRICS_TABLE), _join(out_dir, ANOMALIES_TABLE)
    early = received_before(payments, cutoff)
    publish_daily_metrics(me.daily_metrics(early), cells_path)
    write_anomalies(spark, cells_path, anomalies_path, spec)
    return cells_path, anomalies_path
