"""Plant known incidents into a payments table, and check what detection found.

Rows outside all slices pass through one projection. Those in a slice are read once
more, by the time ranges of the plans, which reach the Parquet scan; each gets an
identity, and then all plans are applied to it one after the other, row by row. So the number of
plans adds neither reads nor shuffles, and only rows in slices are shuffled.

Random choices come from a hash of the seed, the plan and the row's identity,
never from rand(): equal input and seed give equal rows on any partitioning, and a retried
task makes the same choices. The identity is a hash of the row's content and its
number among exact repeats, so that repeats make choices of their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import random_id, uniform, utc_date, utc_instant, utc_midnight
from ledgerlens.spec import DIMENSIONS, INCIDENT_METRIC

ID_LENGTH = 5
DEFAULT_SEED = 42


@dataclass(frozen=True)
class CalendarSpan:
    """`days` consecutive dates from month/day in each of `years` (UTC)."""

    years: tuple[int, ...]
    month: int
    day: int
    days: int

    def ranges(self) -> list[tuple[dt.date, dt.date]]:
        """(first date, day after the last date) per year."""
        out = []
        for y in self.years:
            first = dt.date(y, self.month, 1) + dt.timedelta(days=self.day - 1)
            out.append((first, first + dt.timedelta(days=self.days)))
        return out

    @classmethod
    def between(cls, first: dt.date, last: dt.date) -> CalendarSpan:
        return cls((first.year,), first.month, first.day, (last - first).days + 1)


def in_span(span: CalendarSpan, ts: str = "timestamp") -> Column:
    """True when the UTC event date of ts lies in the span; false for null ts."""
    cond = None
    for first, end in span.ranges():
        part = (F.col(ts) >= F.lit(utc_instant(first))) & (F.col(ts) < F.lit(utc_instant(end)))
        cond = part if cond is None else cond | part
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)


def in_slice(labels: Mapping[str, str | None]) -> Column:
    """True when every given non-null label equals the row's column exactly.

    Case and spaces matter and a null column never matches.
    """
    cond = F.lit(True)
    for column, value in labels.items():
        if value is not None:
            cond = cond & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return cond


IDENTITY = "_identity"
COPY_NO = "_copy_no"

Change = Callable[[DataFrame], DataFrame]


def _dates_of(spans: Sequence[CalendarSpan]) -> Column:
    """Rows within the spans, as plain comparisons that a Parquet scan can use."""
    cond = F.lit(False)
    for first, end in {r for span in spans for r in span.ranges()}:
        cond = cond | ((F.col("timestamp") >= F.lit(utc_instant(first))) & (F.col("timestamp") < F.lit(utc_instant(end))))
    return cond


def change_slices(df: DataFrame, slices: Sequence[tuple[CalendarSpan, Mapping[str, str | None]]], change: Change) -> DataFrame:
    """`df` with `change` applied to the rows that are in any of `slices`. There, each row
    has an IDENTITY of its own; identical rows travel to it as one row with their number."""
    hit = F.lit(False)
    for span, labels in slices:
        hit = hit | (in_span(span) & in_slice(labels))
    counted = df.where(_dates_of([span for span, _ in slices])).where(hit).groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias("_repeats"))
    numbered = counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_repeats"))).alias("_number"))
    identified = numbered.select(*df.columns, F.xxhash64(*df.columns, "_number").alias(IDENTITY))
    return df.where(~hit).unionByName(change(identified).select(*df.columns))


def _overwritten(df: DataFrame, hit: Column, column: str, value: str | None) -> DataFrame:
    return df.withColumn(column, F.when(hit, F.lit(value).cast(df.schema[column].dataType)).otherwise(F.col(column)))


def inject_outage(
    df: DataFrame,
    span: CalendarSpan,
    labels: Mapping[str, str | None],
    column: str = "status",
    value: str = "declined",
    probability: float = 0.8,
    seed: int = DEFAULT_SEED,
    incident_id: int = 0,
    chosen: Column | None = None,
) -> DataFrame:
    """Set `column` to `value` for a random share of the slice rows.

    Each slice row is chosen independently with `probability`; `chosen` can
    replace the draw with a deterministic rule. Nothing else changes.
    """
    hit = in_span(span) & in_slice(labels)
    if chosen is not None:
        return _overwritten(df, hit & chosen, column, value)
    if IDENTITY in df.columns:
        draw = uniform(F.lit(seed), F.lit(incident_id), F.col(IDENTITY))
        return _overwritten(df, hit & (draw < F.lit(float(probability))), column, value)
    return change_slices(df, [(span, labels)], lambda rows: inject_outage(rows, span, labels, column, value, probability, seed, incident_id))


def inject_scale(
    df: DataFrame,
    span: CalendarSpan,
    labels: Mapping[str, str | None],
    column: str = "processing_latency_ms",
    factor: float | None = 2.0,
) -> DataFrame:
    """Multiply `column` by `factor` in the slice, rounded half up to an integer
    for integral columns; nulls stay null, and a null factor gives null."""
    hit = in_span(span) & in_slice(labels)
    target_type = df.schema[column].dataType
    scaled = F.col(column) * F.lit(factor).cast("double")
    if target_type.typeName() in ("integer", "long", "short", "byte"):
        scaled = F.round(scaled, 0)
    return df.withColumn(column, F.when(hit, scaled.cast(target_type)).otherwise(F.col(column)))


def _copied(df: DataFrame, hit: Column, copies: Column, copy_id: Column, id_column: str) -> DataFrame:
    """Rows numbered 0 as they are, followed by `copies` of each slice row under other ids."""
    number = F.explode(F.sequence(F.lit(0), F.when(hit, F.greatest(copies, F.lit(0))).otherwise(F.lit(0))))
    return df.withColumn(COPY_NO, number).withColumn(id_column, F.when(F.col(COPY_NO) == 0, F.col(id_column)).otherwise(copy_id))


def inject_copies(
    df: DataFrame,
    span: CalendarSpan,
    labels: Mapping[str, str | None],
    factor: float | None,
    seed: int = DEFAULT_SEED,
    incident_id: int = 0,
    copy_id: Callable[[DataFrame, Column], Column] | None = None,
    id_column: str = "transaction_id",
) -> DataFrame:
    """Each slice row gains factor-1 copies that differ only in their id.

    A fractional factor adds the last copy to a hashed share of the rows, so
    the expected row count is factor times the slice. Copy ids are fresh ones of 5 letters or
    digits; `copy_id(df, copy_no)` can replace them with a deterministic rule, for a whole
    factor. A null factor adds no copies.
    """
    if factor is None:
        return df
    hit, whole, extra = in_span(span) & in_slice(labels), int(factor), float(factor) - int(factor)
    if copy_id is not None and not extra:
        return _copied(df, hit, F.lit(whole - 1), copy_id(df, F.col(COPY_NO)), id_column).drop(COPY_NO)
    if IDENTITY not in df.columns:
        return change_slices(df, [(span, labels)], lambda rows: inject_copies(rows, span, labels, factor, seed, incident_id, copy_id, id_column))
    drawn = uniform(F.lit(seed), F.lit(incident_id), F.lit("extra"), F.col(IDENTITY)) < F.lit(extra)
    own = F.xxhash64(F.lit(seed), F.lit(incident_id), F.col(COPY_NO), F.col(IDENTITY))
    fresh = copy_id(df, F.col(COPY_NO)) if copy_id else random_id(ID_LENGTH, own)
    copied = _copied(df, hit, F.lit(whole - 1) + drawn.cast("int"), fresh, id_column)
    return copied.withColumn(IDENTITY, F.when(F.col(COPY_NO) == 0, F.col(IDENTITY)).otherwise(own)).drop(COPY_NO)


# Preset incidents: a gateway outage, a burst of traffic, a slow processor and
# a holiday season.
OUTAGE_SPAN = CalendarSpan((2024,), 8, 1, 3)
OUTAGE_SLICE = {"card_network": "visa", "region": "west"}
SPIKE_SPAN = CalendarSpan((2025,), 2, 1, 7)
SPIKE_SLICE = {"merchant_category": "electronics"}
LATENCY_SPAN = CalendarSpan((2025,), 6, 1, 14)
LATENCY_SLICE = {"payment_method": "ach"}
SURGE_SPAN = CalendarSpan((2024, 2025), 12, 1, 14)


@dataclass(frozen=True)
class IncidentPlan:
    """One planned incident, as a row of the incident plans table."""

    incident_id: int
    kind: str
    first_day: dt.date
    days: int
    years: tuple[int, ...]
    labels: dict = field(default_factory=dict, hash=False)
    target_column: str | None = None
    new_value: str | None = None
    probability: float | None = None
    factor: float | None = None

    @property
    def span(self) -> CalendarSpan:
        return CalendarSpan(tuple(self.years), self.first_day.month, self.first_day.day, self.days)


PRESET_PLANS = (
    IncidentPlan(101, "outage", dt.date(2024, 8, 1), 3, (2024,), OUTAGE_SLICE, "status", "declined", 0.8),
    IncidentPlan(102, "volume_spike", dt.date(2025, 2, 1), 7, (2025,), SPIKE_SLICE, factor=3.0),
    IncidentPlan(103, "latency", dt.date(2025, 6, 1), 14, (2025,), LATENCY_SLICE, "processing_latency_ms", factor=2.0),
    IncidentPlan(104, "seasonal_surge", dt.date(2024, 12, 1), 14, (2024, 2025), factor=2.0),
)


def load_plans(plans: DataFrame) -> list[IncidentPlan]:
    """The plans in ascending incident_id.

    Plans are a small table of settings: each one becomes a step of the Spark
    plan, so they are brought to the driver.
    """
    rows = plans.orderBy("incident_id").collect()
    out = []
    for r in rows:
        labels = r["slice"].asDict() if r["slice"] is not None else {}
        out.append(
            IncidentPlan(
                incident_id=int(r["incident_id"]),
                kind=r["kind"],
                first_day=r["first_day"],
                days=int(r["days"]),
                years=tuple(int(y) for y in (r["years"] or [])),
                labels=labels,
                target_column=r["target_column"],
                new_value=r["new_value"],
                probability=r["probability"],
                factor=r["factor"],
            )
        )
    return out


def apply_plan(
    df: DataFrame,
    plan: IncidentPlan,
    seed: int = DEFAULT_SEED,
    chosen: Column | None = None,
    copy_id: Callable[[DataFrame, Column], Column] | None = None,
) -> DataFrame:
    """Apply one plan by kind: outage, latency, volume_spike or seasonal_surge."""
    if plan.kind == "outage":
        return inject_outage(
            df, plan.span, plan.labels, plan.target_column or "status", plan.new_value,
            float(plan.probability if plan.probability is not None else 1.0), seed, plan.incident_id, chosen,
        )
    if plan.kind == "latency":
        return inject_scale(df, plan.span, plan.labels, plan.target_column or "processing_latency_ms", plan.factor)
    if plan.kind in ("volume_spike", "seasonal_surge"):
        return inject_copies(df, plan.span, plan.labels, plan.factor, seed, plan.incident_id, copy_id)
    raise ValueError(f"unknown incident kind {plan.kind!r}")


def plant_incidents(df: DataFrame, plans: Sequence[IncidentPlan], seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply every plan in ascending incident_id, each to the previous result."""
    if not plans:
        return df

    def apply_all(rows: DataFrame) -> DataFrame:
        for plan in sorted(plans, key=lambda p: p.incident_id):
            rows = apply_plan(rows, plan, seed)
        return rows

    return change_slices(df, [(plan.span, plan.labels) for plan in plans], apply_all)


def plan_days(plans: DataFrame) -> DataFrame:
    """One row per plan and affected date, computed on the cluster."""
    exploded = plans.where(F.col("days") > 0).select(
        "incident_id",
        "kind",
        "slice",
        "first_day",
        F.explode("years").alias("year"),
        F.col("days"),
    ).select(
        "incident_id",
        "kind",
        "slice",
        F.explode(
            F.sequence(
                F.date_add(F.make_date("year", F.month("first_day"), F.lit(1)), F.dayofmonth("first_day") - 1),
                F.date_add(F.make_date("year", F.month("first_day"), F.lit(1)), F.dayofmonth("first_day") + F.col("days") - 2),
            )
        ).alias("event_date"),
    )
    return exploded


def incident_slice_counts(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """Payments in each plan's slice on each of its days (0 when none).

    Payments are first counted per UTC date and five labels, so the join with
    the plan days works on cells, not on payments.
    """
    days = plan_days(plans)
    ends = days.agg(F.min("event_date").alias("first"), F.date_add(F.max("event_date"), 1).alias("end"))
    within = (F.col("timestamp") >= utc_midnight(ends.select("first").scalar())) & (F.col("timestamp") < utc_midnight(ends.select("end").scalar()))
    counts = payments.where(within).groupBy(utc_date("timestamp").alias("event_date"), *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    days = days.alias("d")
    c = counts.alias("c")
    cond = [F.col("d.event_date") == F.col("c.event_date")]
    for dim in DIMENSIONS:
        field_value = F.col(f"d.slice.{dim}")
        cond.append(field_value.isNull() | (F.col(f"c.{dim}") == field_value))
    joined = days.join(c, cond, "left")
    return joined.groupBy(F.col("d.incident_id").alias("incident_id"), F.col("d.event_date").alias("event_date")).agg(
        F.coalesce(F.sum("c._rows"), F.lit(0)).cast("long").alias("slice_rows")
    )


def incident_metric() -> Column:
    """The metric that shows an incident of the row's kind."""
    expr = None
    for kind, metric in INCIDENT_METRIC.items():
        expr = F.when(F.col("kind") == kind, metric) if expr is None else expr.when(F.col("kind") == kind, metric)
    return expr


def planted_incident_recall(anomalies: DataFrame, plans: DataFrame, total_level: str = "daily_total") -> DataFrame:
    """For each plan day: was its metric flagged overall, and in its own slice?

    A segment counts when its level's column is a non-null field of the plan's
    slice and its label equals that field exactly.
    """
    days = plan_days(plans).withColumn("metric", incident_metric())
    totals = (
        anomalies.where(F.col("level") == total_level)
        .select(F.col("transaction_date").alias("event_date"), "metric", F.lit(True).alias("_total"))
        .dropDuplicates(["event_date", "metric"])
    )
    fields = days.select(
        "incident_id",
        "event_date",
        "metric",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"slice.{d}").alias("value")) for d in DIMENSIONS])
        ).alias("f"),
    ).where(F.col("f.value").isNotNull())
    segments = anomalies.where(F.col("level") != total_level).select(
        F.col("transaction_date").alias("event_date"), "metric", "dimension", "dimension_value"
    )
    seg_hits = (
        fields.join(
            segments,
            (fields["event_date"] == segments["event_date"])
            & (fields["metric"] == segments["metric"])
            & (F.col("f.dimension") == segments["dimension"])
            & (F.col("f.value") == segments["dimension_value"]),
            "left_semi",
        )
        .select("incident_id", "event_date", F.lit(True).alias("_segment"))
        .dropDuplicates(["incident_id", "event_date"])
    )
    out = days.join(totals, ["event_date", "metric"], "left").join(seg_hits, ["incident_id", "event_date"], "left")
    return out.select(
        F.col("incident_id").cast("long").alias("incident_id"),
        "event_date",
        "metric",
        F.coalesce(F.col("_total"), F.lit(False)).alias("total_flagged"),
        F.coalesce(F.col("_segment"), F.lit(False)).alias("segment_flagged"),
    )
