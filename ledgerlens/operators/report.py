"""Report tables over anomalies and drill-down: watchlist, keys, display text.

Everything here works on whole tables at once (joins, grouping, windows), so
a report for one anomaly is just a filter on the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import format_metric_value, key_date, key_metric, report_key, two_decimals
from ledgerlens.operators.drilldown import split_levels, totals_with_breakdown
from ledgerlens.spec import ANOMALY_COLUMNS, TOTAL_LEVEL


def watched_pairs(watchlist: DataFrame) -> DataFrame:
    """Distinct (watch_date, metric) pairs, metric kept exactly as stored."""
    return watchlist.select("watch_date", "metric").dropDuplicates(["watch_date", "metric"])


def watchlist_anomalies(anomalies: DataFrame, watchlist: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """Total anomalies whose date and metric are watched (exact match)."""
    totals, _ = split_levels(anomalies, total_level)
    pairs = watched_pairs(watchlist).select(
        F.col("watch_date").alias("transaction_date"), "metric"
    )
    return totals.join(pairs, ["transaction_date", "metric"], "left_semi").select(*ANOMALY_COLUMNS)


def watchlist_status(anomalies: DataFrame, watchlist: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """For every watched pair: flagged overall or not, its score, segment count."""
    t = totals_with_breakdown(anomalies, total_level).select(
        F.col("transaction_date").alias("watch_date"),
        "metric",
        "zscore",
        "breakdown_rows",
        F.lit(True).alias("_found"),
    )
    out = watched_pairs(watchlist).join(t, ["watch_date", "metric"], "left")
    return out.select(
        "watch_date",
        "metric",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "zscore",
        F.coalesce(F.col("breakdown_rows"), F.lit(0)).cast("long").alias("breakdown_rows"),
    )


def anomaly_report(anomalies: DataFrame, watchlist: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """Watched total anomalies with key, display text and segment count."""
    pairs = watched_pairs(watchlist).select(F.col("watch_date").alias("transaction_date"), "metric")
    watched = totals_with_breakdown(anomalies, total_level).join(
        pairs, ["transaction_date", "metric"], "left_semi"
    )
    return watched.select(
        report_key("transaction_date", "metric").alias("anomaly_key"),
        "transaction_date",
        "metric",
        "metric_value",
        "zscore",
        format_metric_value("metric", "metric_value").alias("value_text"),
        two_decimals("zscore").alias("zscore_text"),
        "breakdown_rows",
    )


def investigation_report(
    anomalies: DataFrame, drill: DataFrame, watchlist: DataFrame, total_level: str = TOTAL_LEVEL.name
) -> DataFrame:
    """What analysts browse: every total anomaly, watched or not, with its key, display
    texts and one row for each segment that moved with it (one row without a segment if none did)."""
    totals, _ = split_levels(anomalies, total_level)
    pairs = watched_pairs(watchlist).select(F.col("watch_date").alias("transaction_date"), "metric", F.lit(True).alias("_watched"))
    segments = drill.select("transaction_date", "metric", "level", "dimension_value", "dimension_zscore")
    day = ["transaction_date", "metric"]
    return totals.drop("level", "dimension_value").join(pairs, day, "left").join(segments, day, "left").select(
        report_key("transaction_date", "metric").alias("anomaly_key"),
        "transaction_date",
        "metric",
        "metric_value",
        "zscore",
        format_metric_value("metric", "metric_value").alias("value_text"),
        two_decimals("zscore").alias("zscore_text"),
        F.coalesce("_watched", F.lit(False)).alias("watched"),
        "level",
        "dimension_value",
        "dimension_zscore",
    )


def anomaly_keys(anomalies: DataFrame, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """Distinct report keys of total anomalies, and their parts split back."""
    totals, _ = split_levels(anomalies, total_level)
    keys = totals.select(report_key("transaction_date", "metric").alias("anomaly_key")).distinct()
    return keys.select(
        "anomaly_key",
        key_date("anomaly_key").alias("transaction_date"),
        key_metric("anomaly_key").alias("metric"),
    )


def anomaly_lookup(anomalies: DataFrame, key: str, total_level: str = TOTAL_LEVEL.name) -> DataFrame:
    """The total anomaly named by a report key; no row if none or unparsable.

    Total anomalies are unique per (date, metric), so at most one row comes back.
    """
    totals, _ = split_levels(anomalies, total_level)
    k = F.lit(key)
    match = (F.col("transaction_date") == key_date(k)) & (F.col("metric") == key_metric(k))
    return totals.where(match).select(*ANOMALY_COLUMNS)


def format_anomaly_values(anomalies: DataFrame) -> DataFrame:
    """Display text of every anomaly's value and score."""
    return anomalies.select(
        "transaction_date",
        "level",
        "dimension_value",
        "metric",
        "metric_value",
        "zscore",
        format_metric_value("metric", "metric_value").alias("value_text"),
        two_decimals("zscore").alias("zscore_text"),
    )


def combine_runs(runs: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Append anomaly tables of separately configured runs, tagged by run name.

    Rows are kept as they are: a point flagged by two runs appears once per run.
    """
    tagged = [df.select(F.lit(name).alias("run"), *ANOMALY_COLUMNS) for name, df in runs]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
