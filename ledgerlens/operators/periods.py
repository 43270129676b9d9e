"""Payments by month and year, beside the same period a year earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum, utc_date, utc_midnight
from ledgerlens.operators.detect import GID, level_columns, member_value, rollup_levels
from ledgerlens.spec import DAILY_LEVELS, Level, Metric

PERIODS = ("month", "year")


def _ratio(part: str, whole: str) -> Column:
    return F.sum(part) / F.nullif(F.sum(whole), F.lit(0))


SUMMARY_METRICS: tuple[Metric, ...] = (
    Metric("transactions", lambda: F.sum("transaction_count")),
    Metric("successful_transactions", lambda: F.sum("successful_transactions")),
    Metric("declined_transactions", lambda: F.sum("declined_transactions")),
    Metric("total_amount", lambda: exact_sum("total_amount")),
    Metric("decline_rate", lambda: _ratio("declined_transactions", "transaction_count")),
    Metric("average_latency_ms", lambda: _ratio("latency_sum", "latency_count")),
)


def calendar_summary(cells: DataFrame, levels: tuple[Level, ...] = DAILY_LEVELS) -> DataFrame:
    """One row per month or year, dimension and member that has cells in it.

    The latency is the mean over payments, not over cells, so `cells` must come from
    payment_cells. A surge that returns every year shows in transactions_year_before and
    total_amount_year_before; both are null if the member had no payments in that period.
    Cells without a date are left out.
    """
    day = F.col("transaction_date")
    starts = F.array(*[F.struct(F.lit(p).alias("period"), utc_midnight(F.trunc(day, p)).alias("period_start")) for p in PERIODS])
    summary = rollup_levels(cells.where(day.isNotNull()).select("*", F.inline(starts)), levels, SUMMARY_METRICS, "period_start", ["period"])

    start = utc_date("period_start")
    same_season = Window.partitionBy("period", GID, *level_columns(levels), F.month(start)).orderBy("period_start")
    before = F.lag(F.struct(start.alias("start"), "transactions", "total_amount")).over(same_season)
    rows = summary.select("*", member_value(levels).alias("member"), before.alias("before"))
    a_year = F.col("before.start") == F.add_months(start, -12)
    return rows.select(
        "period",
        "period_start",
        "dimension",
        "member",
        *[m.name for m in SUMMARY_METRICS],
        *[F.when(a_year, F.col(f"before.{c}")).alias(f"{c}_year_before") for c in ("transactions", "total_amount")],
    )
