"""Roll payments up into cells: one row per time bucket and label combination.

This is the only step whose input grows with the number of payments, so it is
written as a single groupBy that Spark plans with map-side partial
aggregation. The exact distinct id count makes Spark aggregate in two phases
(first by cell and id, then by cell); both phases combine partially before
their shuffle, so a cell or merchant holding a large share of all rows sends
one partial row per map task rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    beyond_fixed_point,
    exact_avg,
    exact_sum,
    fixed_point,
    round_ratio_half_up,
    total_of_parts,
    utc_date,
    utc_hour_start,
    utc_midnight,
)
from ledgerlens.spec import DAILY_METRICS_COLUMNS, DIMENSIONS


def _cell_aggregates(distinct_ids: Column) -> list[Column]:
    # Amounts are summed exactly, so totals do not depend on the order rows meet in.
    return [
        distinct_ids.alias("transaction_count"),
        F.sum("processing_latency_ms").cast("long").alias("latency_sum"),
        F.count("processing_latency_ms").alias("latency_count"),
        F.count_if(F.col("status") == "success").alias("successful_transactions"),
        exact_sum("amount").alias("total_amount"),
        exact_avg("amount").alias("average_amount"),
        F.count_if(F.col("status") == "declined").alias("declined_transactions"),
    ]


def _finish_cells(agg: DataFrame) -> DataFrame:
    """Derived columns of a cell: rounded latency mean and status rates."""
    return agg.withColumns(
        {
            "average_latency_ms": round_ratio_half_up("latency_sum", "latency_count", 2),
            "success_rate": round_ratio_half_up("successful_transactions", "transaction_count", 4),
            "decline_rate": round_ratio_half_up("declined_transactions", "transaction_count", 4),
        }
    )


def payment_cells(
    payments: DataFrame,
    bucket: str = "day",
    dimensions: tuple[str, ...] = DIMENSIONS,
    approx_lg_k: int | None = None,
) -> DataFrame:
    """Cells of payments with everything the detectors need.

    bucket "day" keys cells by transaction_date (UTC), "hour" by bucket_start
    (start of the UTC hour). Labels are grouped as stored: case, spaces and
    nulls each make a cell of their own; a null timestamp gives a null bucket.
    Besides the daily metric columns the result keeps latency_sum and
    latency_count so pooled metrics can be rolled up exactly.

    approx_lg_k replaces the exact distinct count by an HLL sketch estimate
    (DataSketches HLL with 2**approx_lg_k buckets): one shuffle of small
    mergeable sketches instead of a shuffle of every distinct (cell, id)
    pair. Small cells stay exact or nearly so, because the sketch keeps a
    list of hashed ids until it fills up.
    """
    if bucket == "day":
        time_col, time_expr = "transaction_date", utc_date("timestamp")
    elif bucket == "hour":
        time_col, time_expr = "bucket_start", utc_hour_start("timestamp")
    else:
        raise ValueError(f"unknown bucket {bucket!r}")
    distinct_ids = (
        F.count_distinct("transaction_id") if approx_lg_k is None else approx_distinct("transaction_id", approx_lg_k)
    )
    agg = payments.groupBy(time_expr.alias(time_col), *dimensions).agg(*_cell_aggregates(distinct_ids))
    return _finish_cells(agg)


def approx_distinct(column: str, lg_k: int = 12) -> Column:
    """Aggregate: estimated number of distinct non-null values, from an HLL
    sketch with 2**lg_k buckets (relative standard error about
    1.04 / sqrt(2**lg_k), 1.6% for lg_k 12)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("long")


def cells_before_and_after(payments: DataFrame, before: Column, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Daily cells of all rows and of the rows where `before` holds, from one
    pass, as one table with a `run` column ("before" or "after").

    Written as the two-phase aggregation Spark uses for one distinct count:
    first by cell and id (partial sums of both runs), then by cell, where a
    run's distinct ids are the ids with at least one of its rows. Both phases
    combine map-side before their shuffle, and the payments are read once.
    """
    keys = [utc_date("timestamp").alias("transaction_date"), *dimensions]
    b = F.coalesce(before, F.lit(False))

    def parts(suffix: str, cond: Column | None) -> list[Column]:
        def pick(c: Column) -> Column:
            return c if cond is None else F.when(cond, c)

        lat, amt = pick(F.col("processing_latency_ms")), pick(F.col("amount"))
        return [
            F.count(pick(F.lit(1))).alias(f"rows{suffix}"),
            F.sum(lat).cast("long").alias(f"latency_sum{suffix}"),
            F.count(lat).alias(f"latency_count{suffix}"),
            F.count(pick(F.when(F.col("status") == "success", 1))).alias(f"successful{suffix}"),
            F.count(pick(F.when(F.col("status") == "declined", 1))).alias(f"declined{suffix}"),
            F.sum(fixed_point(amt)).alias(f"amount_fixed{suffix}"),
            F.sum(beyond_fixed_point(amt)).alias(f"amount_beyond{suffix}"),
            F.count(amt).alias(f"amount_count{suffix}"),
        ]

    by_id = payments.groupBy(*keys, "transaction_id").agg(*parts("_a", None), *parts("_b", b))
    cols = ["transaction_date", *dimensions]

    def totals(suffix: str) -> list[Column]:
        ids = F.col("transaction_id") if suffix == "_a" else F.when(F.col("rows_b") > 0, F.col("transaction_id"))
        amount_count = F.sum(f"amount_count{suffix}")
        total = total_of_parts(F.sum(f"amount_fixed{suffix}"), F.sum(f"amount_beyond{suffix}"))
        return [
            F.count(ids).alias(f"transaction_count{suffix}"),
            F.sum(f"rows{suffix}").alias(f"rows{suffix}"),
            F.sum(f"latency_sum{suffix}").alias(f"latency_sum{suffix}"),
            F.sum(f"latency_count{suffix}").alias(f"latency_count{suffix}"),
            F.sum(f"successful{suffix}").alias(f"successful_transactions{suffix}"),
            F.sum(f"declined{suffix}").alias(f"declined_transactions{suffix}"),
            total.alias(f"total_amount{suffix}"),
            (total / F.nullif(amount_count, F.lit(0))).alias(f"average_amount{suffix}"),
        ]

    by_cell = by_id.groupBy(*cols).agg(*totals("_a"), *totals("_b"))
    names = ["transaction_count", "latency_sum", "latency_count", "successful_transactions",
             "total_amount", "average_amount", "declined_transactions"]
    runs = F.array(
        F.struct(F.lit("after").alias("run"), *[F.col(f"{n}_a").alias(n) for n in names]),
        F.struct(F.lit("before").alias("run"), *[F.col(f"{n}_b").alias(n) for n in names]),
    )
    exploded = by_cell.select(*cols, F.col("rows_b"), F.explode(runs).alias("r"))
    long_cells = exploded.where((F.col("r.run") == "after") | (F.col("rows_b") > 0)).select(
        *cols, *[F.col(f"r.{n}").alias(n) for n in ["run", *names]]
    )
    return _finish_cells(long_cells)


def daily_metrics(payments: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """The daily metrics table: one row per UTC day and five stored labels.

    transaction_count counts distinct non-null ids; success and decline counts
    count rows, repeats included, so a rate can exceed 1. Latency mean and
    rates are rounded half up (2 and 4 decimals) with exact integer arithmetic.
    """
    cells = payment_cells(payments, "day", DIMENSIONS, approx_lg_k)
    return daily_metrics_from_cells(cells)


def daily_metrics_from_cells(cells: DataFrame) -> DataFrame:
    """Project cells onto the stored daily metrics columns."""
    return cells.withColumns(
        {
            "transaction_year": utc_midnight(F.trunc("transaction_date", "year")),
            "transaction_month": utc_midnight(F.trunc("transaction_date", "month")),
        }
    ).select(*DAILY_METRICS_COLUMNS)


def merchant_daily_metrics(payments: DataFrame) -> DataFrame:
    """Daily metric set per UTC day and stored merchant_id.

    The merchant population is heavily skewed (a few merchants carry a large
    share of rows); the two-phase distinct aggregation first spreads rows by
    (day, merchant, id), then combines per merchant map-side, so the busiest
    merchant never lands whole in one task.
    """
    cells = payment_cells(payments, "day", ("merchant_id",))
    return cells.select(
        "transaction_date",
        "merchant_id",
        "transaction_count",
        "average_latency_ms",
        "successful_transactions",
        "declined_transactions",
        "total_amount",
        "average_amount",
        "success_rate",
        "decline_rate",
    )


def approx_merchant_metrics(payments: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct payments per day and merchant, exact rows and amounts."""
    agg = payments.groupBy(utc_date("timestamp").alias("transaction_date"), "merchant_id").agg(
        approx_distinct("transaction_id", lg_k).alias("approx_transactions"),
        F.count(F.lit(1)).alias("payment_rows"),
        exact_sum("amount").alias("total_amount"),
    )
    return agg


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows of a table, as a lazy aggregate."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
