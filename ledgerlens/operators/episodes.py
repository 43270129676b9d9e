"""Join flags on consecutive days into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.detect import anomaly_scores
from ledgerlens.spec import DEFAULT_SPEC, DetectionSpec

SERIES = ("level", "member", "metric")


def anomaly_episodes(cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per unbroken run of days on which a series is flagged in one direction.

    A series is a level, member (the stored label, null for the null member and for the total) and
    metric; a day without a flag, or flagged the other way, ends the run. Days and not points
    count: a date on which the series has no cells ends the run too.

    peak_day is the day whose score is farthest from 0, the earliest of several. excess is what
    the run's values have above (or below) their expected ones in all.
    """
    up = F.col("zscore") > 0
    flags = anomaly_scores(cells, spec).where("flagged").withColumn("direction", F.when(up, "up").otherwise("down"))
    # within a run, date and row number grow alike, so their difference names the run
    in_order = Window.partitionBy(*SERIES, "direction").orderBy("transaction_date")
    runs = flags.withColumn("run", F.date_sub("transaction_date", F.row_number().over(in_order)))
    peak = F.max_by(F.struct("transaction_date", "zscore"), F.struct(F.abs("zscore"), -F.unix_date("transaction_date")))
    found = runs.groupBy(*SERIES, "direction", "run").agg(
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
        F.count(F.lit(1)).alias("flagged_days"),
        peak.alias("peak"),
        F.sum(F.col("metric_value") - F.col("expected_value")).alias("excess"),
    )
    return found.select(
        *SERIES,
        "direction",
        "first_day",
        "last_day",
        "flagged_days",
        F.col("peak.transaction_date").alias("peak_day"),
        F.col("peak.zscore").alias("peak_zscore"),
        "excess",
    )
