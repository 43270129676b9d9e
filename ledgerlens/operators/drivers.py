"""Which segments drive an overall anomaly.

A segment drives a day's anomaly if the day is no longer unusual without it. To tell that,
the overall series is scored again as if the segment's cells had never existed. There
are as many such series as segments, but none needs a pass over the cells: a
level's members split each day's cells among them, so what is left without
one member is the sum of what the others have. One aggregation gives every member's sums
and counts, and a window over a day's members adds up the others.

Sums are exact decimals, so a series made in this way equals one computed from
the remaining cells. All tables here are bounded by days times label values,
whatever the number of payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import beyond_fixed_point, fixed_point, total_of_parts
from ledgerlens.operators.detect import GID, flagged, level_columns, member_value, rollup_levels, score_series
from ledgerlens.operators.series import ORDINAL, on_every_date, with_ordinals
from ledgerlens.spec import DEFAULT_SPEC, DetectionSpec, Level, Metric

CELLS = "_cells"
PARTS = ("fixed", "beyond", "values")


def _parts(metric: Metric) -> list[Metric]:
    """The sums and the count from which a metric can be computed, also after adding up several."""
    column = metric.total_of or metric.mean_of
    if column is None:
        raise ValueError(f"metric {metric.name} is neither the total nor the mean of a column")
    aggregates = (lambda: F.sum(fixed_point(column)), lambda: F.sum(beyond_fixed_point(column)), lambda: F.count(column))
    return [Metric(f"{metric.name}_{part}", aggregate) for part, aggregate in zip(PARTS, aggregates)]


def _value(metric: Metric, part_of) -> Column:
    fixed, beyond, values = (part_of(f"{metric.name}_{part}") for part in PARTS)
    total = F.when(values > 0, total_of_parts(fixed, beyond))
    return total if metric.total_of else total / F.nullif(values, F.lit(0))


def series_without_segments(cells: DataFrame, levels: Sequence[Level], metrics: Sequence[Metric], window: int) -> DataFrame:
    """The overall series without each segment.

    One row per segment (a member of one of `levels`) and date that has cells, with
    the `metrics` of the cells outside the segment; remains tells whether there are any.
    near tells whether the segment has cells on the date or one of the `window` dates
    before it. Segments are told apart by GID and the levels' columns.
    """
    names = [p.name for m in metrics for p in _parts(m)]
    parts = [Metric(CELLS, lambda: F.count(F.lit(1))), *(p for m in metrics for p in _parts(m))]
    keys = [GID, *level_columns(levels)]
    members = rollup_levels(cells, levels, parts).withColumn("member", member_value(levels))

    in_level = Window.partitionBy("transaction_date", GID).orderBy(*keys[1:])
    before = in_level.rowsBetween(Window.unboundedPreceding, -1)
    after = in_level.rowsBetween(1, Window.unboundedFollowing)

    def others(part: str) -> Column:
        zero = F.lit(0)
        return (F.coalesce(F.sum(part).over(before), zero) + F.coalesce(F.sum(part).over(after), zero)).alias(part)

    segments = members.select("transaction_date", *keys, "level", "member", *[others(p) for p in (CELLS, *names)])
    totals = cells.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date")
    calendar = with_ordinals(totals.agg(*[p.aggregate().alias(f"all_{p.name}") for p in parts]))
    rows, present = on_every_date(segments, keys, calendar)

    def part_of(name: str) -> Column:
        return F.when(F.col(present), F.col(name)).otherwise(F.col(f"all_{name}"))

    recent = Window.partitionBy(*keys).orderBy(ORDINAL).rowsBetween(-window, 0)
    return rows.select(
        "transaction_date",
        *keys,
        "level",
        "member",
        (part_of(CELLS) > 0).alias("remains"),
        F.max(present).over(recent).alias("near"),
        *[_value(m, part_of).alias(m.name) for m in metrics],
    )


def anomaly_drivers(cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Every overall anomaly with each segment that may drive it.

    A segment is listed if it has cells on the anomaly's date or on one of the dates of its
    baseline. value_without and zscore_without are the day's value and score in the
    series without the segment; both are null when nothing else happened that day.
    vanishes: the day would not be flagged without the segment. member is the stored
    label, null for the null member.

    `cells` is read three times, so hand in a stored table, such as the daily metrics.
    """
    total = [level for level in spec.levels if not level.columns]
    segments = [level for level in spec.levels if level.columns]
    names = [m.name for m in spec.metrics]
    scored = score_series(rollup_levels(cells, total, spec.metrics), [GID], names, "transaction_date", spec.window)
    anomalies = flagged(scored, spec.threshold).select("transaction_date", "metric", "zscore")

    without = series_without_segments(cells, segments, spec.metrics, spec.window)
    keys = [GID, *level_columns(segments)]
    # dates on which nothing remains are no points of the series: as a series of their own they get no score
    rescored = score_series(without, [*keys, "remains"], names, "transaction_date", spec.window)
    pairs = rescored.where("near").select(
        "transaction_date",
        "metric",
        "level",
        "member",
        F.col("metric_value").alias("value_without"),
        F.col("zscore").alias("zscore_without"),
    )
    remains_unusual = F.abs(F.col("zscore_without")) > F.lit(float(spec.threshold))
    return pairs.join(anomalies, ["transaction_date", "metric"]).select(
        "transaction_date",
        "metric",
        "level",
        "member",
        "zscore",
        "value_without",
        "zscore_without",
        (~F.coalesce(remains_unusual, F.lit(False))).alias("vanishes"),
    )
