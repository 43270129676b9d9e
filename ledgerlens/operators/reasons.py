"""Why payments were declined on days with an unusual decline rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.operators.drilldown import split_levels
from ledgerlens.operators.series import ORDINAL, on_every_date, with_ordinals
from ledgerlens.spec import DEFAULT_SPEC, DetectionSpec

DECLINE_METRIC = "avg_decline_rate"
COUNTS_SCHEMA = "transaction_date date, reason string, rows bigint"


def short_reason(reason: str = "decline_reason") -> Column:
    """A decline reason without the message that some processors append after a colon."""
    return F.substring_index(reason, ":", 1)


def decline_counts(payments: DataFrame) -> DataFrame:
    """Declined rows by UTC date and reason. Dates with payments but no declined row
    have one row too, with rows 0 and no reason."""
    declined = F.coalesce(F.col("status") == "declined", F.lit(False))
    reason = F.when(declined, short_reason()).alias("reason")
    dated = payments.where(F.col("timestamp").isNotNull())
    return dated.groupBy(utc_date("timestamp").alias("transaction_date"), reason).agg(F.count_if(declined).alias("rows"))


def decline_reason_shifts(counts: DataFrame, anomalies: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Each decline reason's count on the days with an overall anomaly in the decline rate,
    beside its usual daily level.

    usual_rows is the mean over the `spec.window` latest earlier dates that have any payments (all,
    if fewer), where dates without the reason count as 0. A reason is listed for a day if
    a declined row has it on that day or in that baseline; null is a reason of its own.

    `counts`, from decline_counts, is read twice, so hand it in as a stored table.
    """
    calendar = with_ordinals(counts.select("transaction_date").distinct())
    daily, present = on_every_date(counts.where("rows > 0"), ["reason"], calendar)
    by_date = Window.partitionBy("reason").orderBy(ORDINAL)
    rows = F.when(F.col(present), F.col("rows")).otherwise(F.lit(0))
    shifts = daily.select(
        "transaction_date",
        "reason",
        rows.alias("declined_rows"),
        F.avg(rows).over(by_date.rowsBetween(-spec.window, -1)).alias("usual_rows"),
        F.max(present).over(by_date.rowsBetween(-spec.window, 0)).alias("listed"),
    )
    totals, _ = split_levels(anomalies, spec.total_level)
    days = totals.where(F.col("metric") == DECLINE_METRIC).select("transaction_date", F.col("zscore").alias("daily_zscore"))
    return shifts.where("listed").join(days, "transaction_date").select(
        "transaction_date", "reason", "daily_zscore", "declined_rows", "usual_rows"
    )
