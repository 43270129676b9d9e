"""Link overall anomalies to the segment anomalies of the same date and metric.

Drill-down is co-occurrence, not attribution: every segment flagged on the
same date and metric as the total is listed, whatever its sign.

Instead of joining the anomalies table with itself, which would evaluate the
whole detection plan twice, one window partitioned by (date, metric) attaches
the total's score and the number of segment rows to every anomaly. A window
partition holds the flagged points of one date and metric, so its size is
bounded by the number of level members, not by the number of payments. The
total level has exactly one member, hence at most one total per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.spec import EMPTY_MEMBER_LABEL, TOTAL_LEVEL


def split_levels(anomalies: DataFrame, total_level: str = TOTAL_LEVEL.name) -> tuple[DataFrame, DataFrame]:
    """(total anomalies, segment anomalies)."""
    level = F.col("level")
    return anomalies.where(level == total_level), anomalies.where(level != total_level)


def annotate(anomalies: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """Every anomaly with the zscore of the total anomaly of its date and
    metric (daily_zscore, null if none), the number of segment anomalies
    there (segment_rows) and whether it is itself the total (is_total)."""
    w = Window.partitionBy("transaction_date", "metric")
    is_total = F.col("level") == total_level
    return anomalies.select(
        "*",
        is_total.alias("is_total"),
        F.max(F.when(is_total, F.col("zscore"))).over(w).alias("daily_zscore"),
        F.max(is_total).over(w).alias("_has_total"),
        F.count_if(~is_total).over(w).alias("segment_rows"),
    )


def in_order(pairs: DataFrame) -> DataFrame:
    """Drill-down rows by descending segment score, then date, metric, level and label."""
    return pairs.orderBy(F.col("dimension_zscore").desc(), "transaction_date", "metric", "level", "dimension_value")


def drilldown_from_annotated(
    annotated: DataFrame, empty_label: str = EMPTY_MEMBER_LABEL, ordered: bool = True
) -> DataFrame:
    """Drill-down rows from annotate(): segments whose date and metric also
    have a total anomaly."""
    pairs = annotated.where(~F.col("is_total") & F.col("_has_total")).select(
        "transaction_date",
        "metric",
        "daily_zscore",
        "level",
        F.when(F.col("dimension_value") == "", F.lit(empty_label))
        .otherwise(F.col("dimension_value"))
        .alias("dimension_value"),
        F.col("zscore").alias("dimension_zscore"),
    )
    return in_order(pairs) if ordered else pairs


def drilldown(
    anomalies: DataFrame,
    total_level: str = TOTAL_LEVEL.name,
    empty_label: str = EMPTY_MEMBER_LABEL,
    ordered: bool = True,
) -> DataFrame:
    """Pairs of a total anomaly and a segment anomaly of equal date and metric.

    daily_zscore is the total's score; level, dimension_value and
    dimension_zscore are the segment's. An empty member label (a null member)
    becomes `empty_label` at every level. With `ordered`, rows come in
    descending segment score, ties by date, metric, level and label, so the
    strongest drop comes last.
    """
    return drilldown_from_annotated(annotate(anomalies, total_level), empty_label, ordered)


def totals_with_breakdown(anomalies: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """Total anomalies with their number of drill-down rows (breakdown_rows)."""
    annotated = annotate(anomalies, total_level)
    return annotated.where(F.col("is_total")).select(
        *anomalies.columns, F.col("segment_rows").cast("long").alias("breakdown_rows")
    )


def breakdown_coverage(anomalies: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """Every total anomaly with its number of drill-down rows."""
    totals = totals_with_breakdown(anomalies, total_level)
    return totals.select(
        "transaction_date",
        "metric",
        "zscore",
        (F.col("breakdown_rows") > 0).alias("has_breakdown"),
        "breakdown_rows",
    )


def anomaly_breakdown(drill: DataFrame, date=None, metric: str | None = None) -> DataFrame:
    """Rank the segments of every anomaly (or one, given date and metric).

    rank 1 is the highest dimension_zscore; ties by level, then label.
    """
    if date is not None:
        drill = drill.where(F.col("transaction_date") == F.lit(date))
    if metric is not None:
        drill = drill.where(F.col("metric") == F.lit(metric))
    return ranked_segments(drill).select(
        "transaction_date", "metric", "rank", "level", "dimension_value", "dimension_zscore"
    )


def ranked_segments(drill: DataFrame) -> DataFrame:
    """Drill-down rows with their rank within (date, metric): 1 for the
    highest dimension_zscore, ties by level, then label."""
    w = Window.partitionBy("transaction_date", "metric").orderBy(
        F.col("dimension_zscore").desc(), "level", "dimension_value"
    )
    return drill.withColumn("rank", F.row_number().over(w).cast("int"))


def merchant_drilldown(anomalies: DataFrame, merchant_flags: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """Pairs of a total anomaly and a merchant anomaly of equal date and metric.

    There is at most one total for each date and metric, some kilobytes a year, so every task gets
    all of them: a day on which very many merchants are flagged stays spread over tasks.
    """
    totals, _ = split_levels(anomalies, total_level)
    t = totals.select("transaction_date", "metric", F.col("zscore").alias("daily_zscore"))
    m = merchant_flags.select(
        "transaction_date",
        "metric",
        F.col("dimension_value").alias("merchant_id"),
        F.col("zscore").alias("merchant_zscore"),
    )
    return m.join(F.broadcast(t), ["transaction_date", "metric"]).select(
        "transaction_date", "metric", "daily_zscore", "merchant_id", "merchant_zscore"
    )
