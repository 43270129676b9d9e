"""Ready-made jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder that holds the tables
(payments.parquet, watchlist.parquet, incident_plans.parquet, events.parquet)
and returns a lazy DataFrame; nothing is collected to the driver. Jobs that
write tables take a fresh folder below the shared scratch root
(spark.checkpoint.dir) and return what they wrote, read back.

The report jobs detect anomalies from payments, or, given `results`, the output folder
of a daily run, start from the tables stored there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import causes, charges, lasting, periods, settings
from ledgerlens.operators import detect as det
from ledgerlens.operators import drilldown as dd
from ledgerlens.operators import drivers as dr
from ledgerlens.operators import episodes as ep
from ledgerlens.operators import explain as ex
from ledgerlens.operators import metrics as me
from ledgerlens.operators import incidents as inc
from ledgerlens.operators import lateness as lt
from ledgerlens.operators import quality as qa
from ledgerlens.operators import reasons as rs
from ledgerlens.operators import report as rp
from ledgerlens.plans import batch
from ledgerlens.sources import new_scratch_dir, read_payments, read_table, table_path, write_table
from ledgerlens.spec import DAILY_LEVELS, DEFAULT_SPEC, DIMENSIONS, POOLED_METRICS, DetectionSpec, Level

# Preset parameters of the parameterised jobs.
LOOKUP_KEY = "2025-06-01 | avg_latency"
SHORT_WINDOW = DetectionSpec(window=7, threshold=2.5)
LATE_CUTOFF = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)
APPROX_LG_K = 12


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, table_path(data_dir, "payments"))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "watchlist"))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.payment_cells(payments(spark, data_dir))


def anomalies(
    spark: SparkSession, data_dir: str, spec: DetectionSpec = DEFAULT_SPEC, results: str | None = None
) -> DataFrame:
    if results is not None:
        return batch.read_result(spark, results, batch.ANOMALIES_TABLE)
    return det.anomalies_all_levels(cells(spark, data_dir), spec)


def drill(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    if results is not None:
        return batch.read_result(spark, results, batch.DRILLDOWN_TABLE)
    return dd.drilldown(anomalies(spark, data_dir), ordered=False)


def stored_cells(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Daily metrics as a stored table, for jobs that read them more than once."""
    if results is not None:
        return batch.read_result(spark, results, batch.DAILY_METRICS_TABLE)
    return daily_metrics(spark, data_dir)


# --- aggregation -----------------------------------------------------------


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics per UTC day and five stored labels, written as a table."""
    out = new_scratch_dir(spark, "daily-metrics")
    return batch.write_daily_metrics(spark, table_path(data_dir, "payments"), out)


def approx_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics with an HLL sketch distinct count (about 1.6% relative error)."""
    return me.daily_metrics(payments(spark, data_dir), approx_lg_k=APPROX_LG_K)


def merchant_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metric set per UTC day and merchant."""
    return me.merchant_daily_metrics(payments(spark, data_dir))


def approx_merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct payments per day and merchant."""
    return me.approx_merchant_metrics(payments(spark, data_dir), APPROX_LG_K)


def count_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of payments rows."""
    return me.count_rows(payments(spark, data_dir))


# --- detection -------------------------------------------------------------


def level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-level series the daily detector scores."""
    return det.level_rollup(cells(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of every series with its baseline and score."""
    return det.anomaly_scores(cells(spark, data_dir))


def anomalies_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies of all six preset levels and four metrics, written as a table."""
    out = new_scratch_dir(spark, "anomalies")
    return batch.write_anomalies(spark, table_path(data_dir, "payments"), out)


def anomalies_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies of one level; the preset is daily_region."""
    return det.anomalies_one_level(cells(spark, data_dir), Level("daily_region", ("region",)))


def anomalies_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies with a 7-point baseline and threshold 2.5."""
    return anomalies(spark, data_dir, SHORT_WINDOW)


def approx_anomalies_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies from cells whose distinct counts are HLL sketch estimates."""
    approx_cells = me.payment_cells(payments(spark, data_dir), approx_lg_k=APPROX_LG_K)
    return det.anomalies_all_levels(approx_cells)


def cell_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finest cell scored as its own daily series."""
    return det.cell_anomalies(cells(spark, data_dir))


def region_method_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-column level region by payment method."""
    return det.region_method_anomalies(cells(spark, data_dir))


def pooled_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All levels with pooled decline rate and pooled latency."""
    spec = DetectionSpec(metrics=POOLED_METRICS)
    return det.anomalies_all_levels(cells(spark, data_dir), spec)


def calendar_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All levels with a 30-calendar-day baseline over gap-filled days."""
    return det.detect(cells(spark, data_dir), DEFAULT_SPEC, calendar_days=True)


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall anomalies hour by hour."""
    hour_cells = me.payment_cells(payments(spark, data_dir), bucket="hour")
    return det.hourly_total_anomalies(hour_cells)


def merchant_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per merchant and metric."""
    return det.merchant_anomalies(_merchant_cells(spark, data_dir))


def _merchant_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.payment_cells(payments(spark, data_dir), "day", (*DIMENSIONS, "merchant_id"))


def merchant_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total anomalies paired with merchants flagged on the same date and metric."""
    return dd.merchant_drilldown(anomalies(spark, data_dir), det.merchant_anomalies(_merchant_cells(spark, data_dir)))


def combine_anomaly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default and short-window runs in one table, tagged by run."""
    c = cells(spark, data_dir)
    return rp.combine_runs(
        [
            ("default", det.anomalies_all_levels(c)),
            ("short_window", det.anomalies_all_levels(c, SHORT_WINDOW)),
        ]
    )


# --- drill-down and report ---------------------------------------------------


def drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total anomalies paired with segment anomalies, strongest segment first,
    written as a table in that order."""
    out = new_scratch_dir(spark, "drilldown")
    return batch.write_drilldown(spark, table_path(data_dir, "payments"), out)


def pooled_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments that moved with the total when every payment weighs the same."""
    return dd.drilldown(pooled_rate_anomalies(spark, data_dir), ordered=False)


def hourly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total anomalies paired with the segments flagged in the same hour,
    to place incidents within a day."""
    hour_cells = me.payment_cells(payments(spark, data_dir), bucket="hour")
    levels = tuple(Level(level.name.replace("daily", "hourly"), level.columns) for level in DAILY_LEVELS)
    spec = DetectionSpec(levels=levels, total_level="hourly_total", time_column="bucket_start")
    flags = det.detect(hour_cells, spec).withColumnRenamed("bucket_start", "transaction_date")
    pairs = dd.drilldown(flags, spec.total_level, ordered=False)
    return pairs.withColumnsRenamed({"transaction_date": "bucket_start", "daily_zscore": "hourly_zscore"})


def anomaly_episodes(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Flags of a series on consecutive days joined into incidents."""
    daily = cells(spark, data_dir) if results is None else stored_cells(spark, data_dir, results)
    return ep.anomaly_episodes(daily)


def anomaly_drivers(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Total anomalies scored again without each segment."""
    return dr.anomaly_drivers(stored_cells(spark, data_dir, results))


def _stored_payment_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with their latency sums as a stored table, for jobs that read them more than once."""
    out = new_scratch_dir(spark, "cells")
    found = cells(spark, data_dir)
    write_table(found, out)
    return spark.read.schema(found.schema).parquet(out)


def anomaly_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total anomalies with the narrowest combinations of labels that account for them."""
    stored = _stored_payment_cells(spark, data_dir)
    return causes.anomaly_root_causes(stored, det.anomalies_all_levels(stored))


def lasting_incidents(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Incidents of all series with their length, told from normal days only."""
    daily = cells(spark, data_dir) if results is None else stored_cells(spark, data_dir, results)
    return lasting.lasting_incidents(daily)


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments by month and year, overall and per segment, beside the year before."""
    return periods.calendar_summary(cells(spark, data_dir))


def decline_reason_shifts(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Decline reasons on days with an unusual decline rate beside their usual level."""
    counts = new_scratch_dir(spark, "decline-counts")
    write_table(rs.decline_counts(payments(spark, data_dir)), counts)
    return rs.decline_reason_shifts(spark.read.schema(rs.COUNTS_SCHEMA).parquet(counts), anomalies(spark, data_dir, results=results))


def breakdown_coverage(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Total anomalies with and without a segment breakdown."""
    return dd.breakdown_coverage(anomalies(spark, data_dir, results=results))


def anomaly_breakdown(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Segments of every anomaly ranked by score."""
    return dd.anomaly_breakdown(drill(spark, data_dir, results))


def watchlist_anomalies(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Total anomalies on the analysts' watchlist."""
    return rp.watchlist_anomalies(anomalies(spark, data_dir, results=results), watchlist(spark, data_dir))


def watchlist_status(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Every watched pair: found or not, score, segments."""
    return rp.watchlist_status(anomalies(spark, data_dir, results=results), watchlist(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Report rows for watched total anomalies."""
    return rp.anomaly_report(anomalies(spark, data_dir, results=results), watchlist(spark, data_dir))


def investigation_report(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Every total anomaly with display texts and moving segments, written as a table from the
    tables of a daily run; without `results`, the run comes first."""
    if results is None:
        results = new_scratch_dir(spark, "daily-run")
        batch.daily_anomaly_run(spark, table_path(data_dir, "payments"), results)
    return batch.write_investigation_report(spark, results, watchlist(spark, data_dir))


def anomaly_keys(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Report keys of total anomalies."""
    return rp.anomaly_keys(anomalies(spark, data_dir, results=results))


def anomaly_lookup(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """The total anomaly named by the preset report key."""
    return rp.anomaly_lookup(anomalies(spark, data_dir, results=results), LOOKUP_KEY)


def format_anomaly_values(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Display text of every anomaly."""
    return rp.format_anomaly_values(anomalies(spark, data_dir, results=results))


def breakdown_text(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Ranked segment breakdown of each anomaly as one text block."""
    return ex.breakdown_text(drill(spark, data_dir, results))


def explanation_prompts(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """One explanation request per anomaly with a breakdown."""
    return ex.explanation_prompts(drill(spark, data_dir, results), DEFAULT_SPEC.threshold)


def flagged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of flagged points per level and metric, a quick health view."""
    return anomalies(spark, data_dir).groupBy("level", "metric").agg(F.count(F.lit(1)).alias("points"))


# --- incidents -----------------------------------------------------------------



def incident_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "incident_plans"))


def inject_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset outage: 80% of visa payments in the west declined, 2024-08-01..03."""
    return inc.inject_outage(payments(spark, data_dir), inc.OUTAGE_SPAN, inc.OUTAGE_SLICE, "status", "declined", 0.8)


def inject_volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset spike: electronics rows tripled, 2025-02-01..07, fresh ids."""
    return inc.inject_copies(payments(spark, data_dir), inc.SPIKE_SPAN, inc.SPIKE_SLICE, 3.0)


def inject_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset slowdown: ach latency doubled, 2025-06-01..14."""
    return inc.inject_scale(payments(spark, data_dir), inc.LATENCY_SPAN, inc.LATENCY_SLICE, "processing_latency_ms", 2.0)


def inject_seasonal_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset surge: every row of December 1..14 of 2024 and 2025 doubled."""
    return inc.inject_copies(payments(spark, data_dir), inc.SURGE_SPAN, {}, 2.0)


def plant_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planned incident applied in ascending incident_id."""
    return inc.plant_incidents(payments(spark, data_dir), inc.load_plans(incident_plans(spark, data_dir)))


def incident_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments in each plan's slice on each affected day."""
    return inc.incident_slice_counts(payments(spark, data_dir), incident_plans(spark, data_dir))


def planted_incident_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan day: flagged overall, flagged in the plan's own segments."""
    return inc.planted_incident_recall(anomalies(spark, data_dir), incident_plans(spark, data_dir))


def compare_detection_settings(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Planned incident days caught, and flags elsewhere, for a grid of baselines and thresholds."""
    return settings.compare_detection_settings(stored_cells(spark, data_dir, results), incident_plans(spark, data_dir))


# --- data quality and lateness ---------------------------------------------------


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payments; invalid ones are written to a quarantine table."""
    out_dir = new_scratch_dir(spark, "validate")
    return batch.validate_payments(spark, table_path(data_dir, "payments"), out_dir)


def prepare_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments ready for the daily job: labels repaired, redeliveries dropped; rows that
    can't be repaired are written to a quarantine table."""
    return batch.prepare_payments(spark, table_path(data_dir, "payments"), new_scratch_dir(spark, "prepared"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per validation failure reason."""
    return qa.quarantine_summary(payments(spark, data_dir))


def deduplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with redeliveries collapsed to the first delivery."""
    out = new_scratch_dir(spark, "deduplicated")
    return batch.deduplicate_payments(spark, table_path(data_dir, "payments"), out)


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of equal charges at one merchant under different payment ids."""
    return charges.repeated_charges(payments(spark, data_dir))


def late_arrivals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, rows received after the day closed, largest delay."""
    return lt.late_arrivals_daily(payments(spark, data_dir), 0)


def late_row_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags added or removed by rows received after the preset cutoff."""
    return lt.late_row_flag_changes(payments(spark, data_dir), LATE_CUTOFF)


def event_hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector on the events table, by hour, overall and per event type."""
    return det.event_hourly_anomalies(read_table(spark, table_path(data_dir, "events")))


# --- table-writing runs ----------------------------------------------------------


def daily_anomaly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job writing daily_metrics, anomalies and drilldown."""
    return batch.daily_anomaly_run(spark, table_path(data_dir, "payments"), new_scratch_dir(spark, "daily-run"))


def partition_payments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments rewritten by UTC event month, read back."""
    out = new_scratch_dir(spark, "payments-by-month")
    return batch.partition_payments_by_month(spark, table_path(data_dir, "payments"), out)


def backfill_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments laid out by month, then daily metrics built month by month with
    recorded progress, each from its own folder."""
    out = new_scratch_dir(spark, "backfill")
    batch.partition_payments_by_month(spark, table_path(data_dir, "payments"), f"{out}/payments")
    return batch.backfill_daily_metrics(spark, f"{out}/payments", f"{out}/daily_metrics")


def daily_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics stored before the cutoff, then merged with later rows."""
    p = payments(spark, data_dir)
    out = new_scratch_dir(spark, "merge")
    cells_path, _ = batch.build_stored_tables(spark, p, out, LATE_CUTOFF)
    return batch.daily_metrics_merge(spark, p, cells_path, LATE_CUTOFF)


def anomalies_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies stored before the cutoff, then brought up to date."""
    p = payments(spark, data_dir)
    out = new_scratch_dir(spark, "merge")
    cells_path, anomalies_path = batch.build_stored_tables(spark, p, out, LATE_CUTOFF)
    return batch.anomalies_merge(spark, p, cells_path, anomalies_path, LATE_CUTOFF)


# --- explanations ------------------------------------------------------------------


def explain_with_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every explanation request answered once by an offline completion
    function, answers stored as a table."""
    out = new_scratch_dir(spark, "explanations")
    answered = ex.explain_with_function(
        explanation_prompts(spark, data_dir), ex.top_segment_hypothesis, f"{out}/calls"
    )
    answered.write.mode("overwrite").parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hypothesis for each overall anomaly that has a breakdown, from the hosted model's recorded replies."""
    replies = spark.read.parquet(table_path(data_dir, "model_replies"))
    return ex.explain_with_replies(explanation_prompts(spark, data_dir), replies)
