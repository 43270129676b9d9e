"""How late payments arrive, and what late rows change in detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import int_div, utc_date, utc_instant, utc_midnight
from ledgerlens.operators import detect as det
from ledgerlens.operators import metrics as me
from ledgerlens.spec import DEFAULT_SPEC, DetectionSpec


def late_arrivals_daily(payments: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Per UTC event date: rows, rows received after the day closed (next
    midnight UTC plus the grace), and the largest delay in whole seconds
    (rounded down; negative when rows arrive before their event time)."""
    day = utc_date("timestamp")
    closes = F.timestamp_seconds(
        F.unix_seconds(utc_midnight(F.date_add(day, 1))) + F.lit(int(grace_seconds))
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    dated = payments.where(F.col("timestamp").isNotNull()).select(
        day.alias("transaction_date"),
        (F.col("received_at") > closes).alias("_late"),
        delay_us.alias("_delay_us"),
    )
    agg = dated.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("_late").alias("late_rows"),
        F.max("_delay_us").alias("_max_us"),
    )
    max_s = int_div(F.col("_max_us") - F.pmod(F.col("_max_us"), F.lit(1_000_000)), F.lit(1_000_000))
    return agg.select("transaction_date", "total_rows", "late_rows", max_s.cast("long").alias("max_delay_seconds"))


def received_before(payments: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return payments.where(F.col("received_at") < F.lit(utc_instant(cutoff)))


def received_from(payments: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return payments.where(F.col("received_at") >= F.lit(utc_instant(cutoff)))


def late_row_flag_changes(payments: DataFrame, cutoff: dt.datetime, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Flags that appear (added) or disappear (removed) once rows received at
    or after the cutoff are counted, with the point's score in both runs.

    Both runs come from one pass over the payments: cells of all rows and of
    the rows received before the cutoff are aggregated together, scored as
    one table with a run column, and compared per point with one grouping.
    """
    key = ["transaction_date", "level", "dimension_value", "metric"]
    cells = me.cells_before_and_after(payments, F.col("received_at") < F.lit(utc_instant(cutoff)))
    scored = det.score_levels(cells, spec, partition_cols=("run",))
    flag = F.coalesce(F.abs(F.col("zscore")) > F.lit(float(spec.threshold)), F.lit(False))

    def of(run: str, value) -> F.Column:
        return F.max(F.when(F.col("run") == run, value))

    per_point = scored.groupBy(*key).agg(
        of("before", F.col("zscore")).alias("zscore_before"),
        of("after", F.col("zscore")).alias("zscore_after"),
        F.coalesce(of("before", flag), F.lit(False)).alias("_fb"),
        F.coalesce(of("after", flag), F.lit(False)).alias("_fa"),
    )
    return per_point.where(F.col("_fb") != F.col("_fa")).select(
        *key,
        F.when(F.col("_fa"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        "zscore_before",
        "zscore_after",
    )
