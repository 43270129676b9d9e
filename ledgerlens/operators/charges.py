"""Bursts of equal charges at one merchant, as double charging and card testing leave them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURST_GAP_SECONDS = 60


def repeated_charges(payments: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """One row per burst: rows of one merchant and amount, each at most `gap_seconds` after the
    one before, with at least two different payment ids.

    Redeliveries repeat an id, so they alone make no burst. extra_amount is what the burst
    charged beyond one payment. Rows without an id, time, merchant or amount are left out.

    Rows are put in order by merchant and amount, so a busy merchant's are spread over as
    many tasks as it has amounts. Single charges leave before ids are counted.
    """
    charge = ["merchant_id", "amount"]
    known = payments.where(~F.isnan("amount")).dropna(subset=["transaction_id", "timestamp", *charge])
    known = known.select(*charge, "timestamp", "transaction_id", (F.col("status") == "success").alias("successful"))
    in_time = Window.partitionBy(*charge).orderBy("timestamp")
    time, gap = F.unix_micros("timestamp"), gap_seconds * 1_000_000
    follows = F.coalesce(time - F.lag(time).over(in_time) <= gap, F.lit(False))
    followed = F.coalesce(F.lead(time).over(in_time) - time <= gap, F.lit(False))
    in_runs = known.withColumns({"starts": (~follows).cast("int"), "followed": followed}).where("starts = 0 OR followed")
    bursts = in_runs.withColumn("burst", F.sum("starts").over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    by_id = bursts.groupBy(*charge, "burst", "transaction_id").agg(
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"), F.max("successful").alias("successful")
    )
    found = by_id.groupBy(*charge, "burst").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count(F.lit(1)).alias("payments"),
        F.count_if("successful").alias("successful_payments"),
    )
    return found.where("payments > 1").select(
        *charge, "first_time", "last_time", "payments", "successful_payments", (F.col("amount") * (F.col("payments") - 1)).alias("extra_amount")
    )
