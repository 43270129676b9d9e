"""Trailing-baseline anomaly detection over many series at once.

The plan is the same for every level and metric:

    cells -> grouping sets (all levels in one Expand + Aggregate)
          -> one window partitioned by (level, member), ordered by time, for all metrics
          -> one row per metric
          -> filter |zscore| > threshold

so the cells are scanned once and there is one window shuffle, whatever the
number of levels and metrics. A window partition holds one row per time point
of one series, so a busy segment causes no skew here: the heavy lifting (rows
to cells) has already happened in the cell aggregation.

The baseline is the mean and sample standard deviation of the non-null
values among the `window` preceding points (rows, not days, unless the series
is gap-filled). The zscore is null when either is null or the deviation is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import member_label
from ledgerlens.spec import (
    ANOMALY_COLUMNS,
    CELL_METRICS,
    DAILY_LEVELS,
    DEFAULT_SPEC,
    DIMENSIONS,
    DetectionSpec,
    Level,
    Metric,
)

GID = "_gid"


def level_columns(levels: Sequence[Level]) -> list[str]:
    cols: list[str] = []
    for level in levels:
        for c in level.columns:
            if c not in cols:
                cols.append(c)
    return cols


def _grouping_ids(levels: Sequence[Level], cols: list[str]) -> dict[str, int]:
    """grouping_id() of each level: a set bit for each rolled-up column."""
    n = len(cols)
    ids: dict[str, int] = {}
    seen: dict[int, str] = {}
    for level in levels:
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in level.columns)
        if gid in seen:
            raise ValueError(f"levels {seen[gid]} and {level.name} group by the same columns")
        seen[gid] = level.name
        ids[level.name] = gid
    return ids


def _by_level(levels: Sequence[Level], ids: dict[str, int], value) -> Column:
    expr = None
    for level in levels:
        cond = F.col(GID) == ids[level.name]
        expr = F.when(cond, value(level)) if expr is None else expr.when(cond, value(level))
    return expr


def rollup_levels(
    df: DataFrame,
    levels: Sequence[Level] = DAILY_LEVELS,
    metrics: Sequence[Metric] = CELL_METRICS,
    time_col: str = "transaction_date",
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per time point, level and member, with every metric.

    All levels are computed by one grouping-sets aggregation. The level is
    taken from grouping_id(), never from nulls in the member columns, so a
    stored null (a real member) and a rolled-up column stay apart. Columns of
    a level keep the member's stored values; columns the level does not group
    by are null. Rows with a null time are left out. partition_cols (e.g. a
    run or tenant column) are kept in every grouping, so each of their
    values gets its own series.
    """
    cols = level_columns(levels)
    ids = _grouping_ids(levels, cols)
    sets = [[time_col, *partition_cols, *level.columns] for level in levels]
    aggs = [m.aggregate().alias(m.name) for m in metrics]
    grouped = (
        df.where(F.col(time_col).isNotNull())
        .groupingSets(sets, time_col, *partition_cols, *cols)
        .agg(F.grouping_id().alias(GID), *aggs)
    )
    return grouped.select(
        time_col,
        *partition_cols,
        GID,
        _by_level(levels, ids, lambda lv: F.lit(lv.name)).alias("level"),
        _by_level(levels, ids, lambda lv: F.lit(lv.dimension)).alias("dimension"),
        _by_level(levels, ids, lambda lv: member_label(lv.columns)).alias("dimension_value"),
        *cols,
        *[m.name for m in metrics],
    )


def score_series(
    wide: DataFrame,
    series_keys: Sequence[str],
    metric_names: Sequence[str],
    time_col: str,
    window: int,
    calendar_days: bool = False,
) -> DataFrame:
    """One row per point and metric, with metric, metric_value, expected_value,
    deviation and zscore in place of the metrics' columns.

    Each distinct combination of series_keys is a series ordered by time_col. Its
    rows are shuffled and sorted once for all metrics.
    The frame is the `window` preceding rows; with calendar_days it is the
    `window` preceding calendar days instead (time_col must be a date).
    """
    order = F.unix_date(time_col) if calendar_days else F.col(time_col)
    w = Window.partitionBy(*series_keys).orderBy(order)
    w = w.rangeBetween(-window, -1) if calendar_days else w.rowsBetween(-window, -1)

    def point(metric: str) -> Column:
        value = F.col(metric).cast("double")
        baseline = F.avg(value).over(w).alias("expected_value"), F.stddev_samp(value).over(w).alias("deviation")
        return F.struct(F.lit(metric).alias("metric"), value.alias("metric_value"), *baseline).alias(metric)

    others = [c for c in wide.columns if c not in metric_names]
    points = wide.select(*others, *[point(m) for m in metric_names])
    scored = points.select(*others, F.inline(F.array(*metric_names)))
    z = F.try_divide(F.col("metric_value") - F.col("expected_value"), F.nullif(F.col("deviation"), F.lit(0.0)))
    return scored.withColumn("zscore", z)


def score_levels(
    df: DataFrame,
    spec: DetectionSpec = DEFAULT_SPEC,
    calendar_days: bool = False,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Score every point of every level, member and metric series.

    Returns time, the partition columns, level, dimension, dimension_value,
    the member columns, metric, metric_value, expected_value, deviation and
    zscore.
    """
    time_col = spec.time_column
    parts = list(partition_cols)
    wide = rollup_levels(df, spec.levels, spec.metrics, time_col, parts)
    cols = level_columns(spec.levels)
    names = [m.name for m in spec.metrics]
    if calendar_days:
        wide = gap_fill_days(wide, [*parts, GID, *cols], names, time_col)
    return score_series(wide, [*parts, GID, *cols], names, time_col, spec.window, calendar_days)


def flagged(scored: DataFrame, threshold: float) -> DataFrame:
    """Points whose zscore is strictly above threshold or below -threshold."""
    return scored.where(F.abs(F.col("zscore")) > F.lit(float(threshold)))


def detect(df: DataFrame, spec: DetectionSpec = DEFAULT_SPEC, calendar_days: bool = False) -> DataFrame:
    """Anomalies of every level, member and metric, in the anomalies layout."""
    scored = score_levels(df, spec, calendar_days)
    return flagged(scored, spec.threshold).select(
        F.col(spec.time_column),
        "level",
        "dimension",
        "dimension_value",
        "metric",
        "metric_value",
        "expected_value",
        "zscore",
    )


def anomalies_all_levels(cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """The anomalies table from daily cells (or a stored daily metrics table)."""
    return detect(cells, spec).select(*ANOMALY_COLUMNS)


def anomalies_one_level(
    cells: DataFrame,
    level: Level = Level("daily_region", ("region",)),
    spec: DetectionSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Anomalies of one level given by zero, one or several grouping columns.

    Each combination of stored values is its own series, even when two
    members share a display label.
    """
    one = DetectionSpec(
        window=spec.window,
        threshold=spec.threshold,
        levels=(level,),
        metrics=spec.metrics,
        total_level=spec.total_level,
        time_column=spec.time_column,
    )
    return detect(cells, one).select(*ANOMALY_COLUMNS)


def member_value(levels: Sequence[Level]) -> Column:
    """A level's member as one value: the stored value of a one-column level
    (null for the null member), the display label of a level of several
    columns, null for a level without columns."""

    def value(level: Level) -> Column:
        if len(level.columns) == 1:
            return F.col(level.columns[0])
        if level.columns:
            return member_label(level.columns)
        return F.lit(None).cast("string")

    return _by_level(levels, _grouping_ids(levels, level_columns(levels)), value)


def level_rollup(cells: DataFrame, levels: Sequence[Level] = DAILY_LEVELS) -> DataFrame:
    """The series the daily detector scores, one row per date, level and member.

    member is the stored value of a one-column level (null for the null
    member), the display label for a level of several columns, and null for
    the total.
    """
    wide = rollup_levels(cells, levels, CELL_METRICS)
    return wide.select(
        "transaction_date",
        "level",
        "dimension",
        member_value(levels).alias("member"),
        "avg_decline_rate",
        "avg_latency",
        F.col("total_transactions").cast("long").alias("total_transactions"),
        "total_volume",
    )


def anomaly_scores(cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Every scored point, flagged or not, with its deviation."""
    scored = score_levels(cells, spec)
    return scored.select(
        "transaction_date",
        "level",
        member_value(spec.levels).alias("member"),
        "metric",
        "metric_value",
        "expected_value",
        "deviation",
        "zscore",
        F.coalesce(F.abs(F.col("zscore")) > F.lit(float(spec.threshold)), F.lit(False)).alias("flagged"),
    )


def gap_fill_days(wide: DataFrame, series_cols: Sequence[str], metric_names: Sequence[str], time_col: str) -> DataFrame:
    """Give every series a row for every day from its first date to the last
    date of the whole table. Added days have 0 for sums (names starting with
    total_) and null for means.

    One chain, no join: a window gives each point the next date its series
    has, and the point emits itself plus the missing days up to that date
    (or up to the table's last date, an aggregate of one row).
    """
    series = Window.partitionBy(*series_cols).orderBy(time_col)
    marked = wide.withColumns(
        {
            "_next": F.lead(time_col).over(series),
            "_end": wide.agg(F.max(time_col)).scalar(),
        }
    )
    upto = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_end"))
    exploded = marked.withColumn("_day", F.explode(F.sequence(F.col(time_col), upto)))
    present = F.col("_day") == F.col(time_col)

    def filled(m: str) -> Column:
        if m.startswith("total_"):
            return F.when(present, F.col(m).cast("double")).otherwise(F.lit(0.0)).alias(m)
        return F.when(present, F.col(m)).alias(m)

    others = [c for c in wide.columns if c not in (time_col, *metric_names)]
    return exploded.select(F.col("_day").alias(time_col), *others, *[filled(m) for m in metric_names])


def cell_anomalies(cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Every finest cell (five stored labels) scored as its own daily series.

    Cells are already one row per date and member, so no rollup is needed:
    the cell columns are renamed to the metric names and scored directly.
    """
    wide = cells.where(F.col("transaction_date").isNotNull()).select(
        "transaction_date",
        *DIMENSIONS,
        F.col("decline_rate").alias("avg_decline_rate"),
        F.col("average_latency_ms").alias("avg_latency"),
        F.col("transaction_count").alias("total_transactions"),
        F.col("total_amount").alias("total_volume"),
    )
    names = [m.name for m in CELL_METRICS]
    scored = score_series(wide, DIMENSIONS, names, "transaction_date", spec.window)
    return flagged(scored, spec.threshold).select(
        "transaction_date", *DIMENSIONS, "metric", "metric_value", "expected_value", "zscore"
    )


def region_method_anomalies(cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Two-column level region by payment method, member values kept apart."""
    level = Level("daily_region_payment_method", ("region", "payment_method"))
    one = DetectionSpec(window=spec.window, threshold=spec.threshold, levels=(level,))
    scored = score_levels(cells, one)
    return flagged(scored, spec.threshold).select(
        "transaction_date", "region", "payment_method", "metric", "metric_value", "expected_value", "zscore"
    )


def merchant_anomalies(merchant_cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Level daily_merchant over cells that also group by merchant_id."""
    one = DetectionSpec(
        window=spec.window,
        threshold=spec.threshold,
        levels=(Level("daily_merchant", ("merchant_id",)),),
    )
    return detect(merchant_cells, one).select(*ANOMALY_COLUMNS)


def hourly_total_anomalies(hour_cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Overall anomalies hour by hour from hourly cells."""
    one = DetectionSpec(
        window=spec.window,
        threshold=spec.threshold,
        levels=(Level("hourly_total"),),
        time_column="bucket_start",
    )
    return detect(hour_cells, one).select(
        "bucket_start", "metric", "metric_value", "expected_value", "zscore"
    )


# Event-table preset: hourly buckets of a generic event log.
EVENT_LEVELS: tuple[Level, ...] = (Level("hourly_total"), Level("hourly_event_type", ("event_type",)))
EVENT_METRICS: tuple[Metric, ...] = (
    Metric("event_count", lambda: F.count_distinct("event_id")),
    Metric("total_value", lambda: F.sum("value")),
)


def _stored_hour(ts: str) -> Column:
    """The hour of a time as stored, whatever the session's time zone."""
    t = F.col(ts).cast("timestamp_ntz")
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), zero, zero)


def event_hourly_anomalies(events: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """The same detector on an event log bucketed by hour of its stored time.

    Levels: the hourly total and each stored event_type (null included).
    Metrics: distinct non-null event ids and the sum of value. The distinct
    count is taken per level directly from the events (not summed over
    types), inside the same grouping-sets aggregation.
    """
    hourly = events.where(F.col("ts").isNotNull()).select(
        _stored_hour("ts").alias("bucket_start"),
        "event_type",
        "event_id",
        "value",
    )
    one = DetectionSpec(
        window=spec.window,
        threshold=spec.threshold,
        levels=EVENT_LEVELS,
        metrics=EVENT_METRICS,
        total_level="hourly_total",
        time_column="bucket_start",
    )
    return detect(hourly, one)
