"""Choose the detector's settings by what they find of known incidents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.detect import score_levels
from ledgerlens.operators.incidents import incident_metric, plan_days
from ledgerlens.spec import DEFAULT_SPEC, DIMENSIONS, TOTAL_LEVEL, DetectionSpec

BASELINES = (7, 14, 30, 60)
THRESHOLDS = (2.5, 3.0, 3.5, 4.0)
SETTING = ["baseline_points", "threshold"]
_TOLERANCE = 1e-9


def flags_by_setting(cells: DataFrame, baselines: Sequence[int], thresholds: Sequence[float], spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """The flags of every baseline length with every threshold. Each length scores all series
    once; `cells` is read for each, so hand in a stored table."""
    scored = [score_levels(cells, replace(spec, window=n)).withColumn("baseline_points", F.lit(n)) for n in baselines]
    size = F.abs("zscore")
    passed = F.filter(F.array(*[F.lit(float(t)) for t in thresholds]), lambda t: size > t + _TOLERANCE)
    return reduce(DataFrame.unionByName, scored).select(
        "baseline_points", F.explode(passed).alias("threshold"), F.col("transaction_date").alias("event_date"), "metric", "dimension", "dimension_value"
    )


def compare_detection_settings(
    cells: DataFrame, plans: DataFrame, baselines: Sequence[int] = BASELINES, thresholds: Sequence[float] = THRESHOLDS, spec: DetectionSpec = DEFAULT_SPEC
) -> DataFrame:
    """For every setting and incident plan, how many of the plan's days were caught, beside the
    number of the setting's flags on days without any incident.

    A day is caught if the incident's metric is flagged overall or for a label that the plan asks
    for. All tables are bounded by days, labels and settings.
    """
    flags = flags_by_setting(cells, baselines, thresholds, spec)
    days = plan_days(plans).withColumn("metric", incident_metric())
    overall = F.struct(F.lit(TOTAL_LEVEL.dimension).alias("dimension"), F.lit("all").alias("dimension_value"))
    labels = [F.struct(F.lit(d).alias("dimension"), F.col(f"slice.{d}").alias("dimension_value")) for d in DIMENSIONS]
    signs = days.select("incident_id", "event_date", "metric", F.inline(F.array(overall, *labels))).where("dimension_value is not null")
    caught = flags.join(signs, ["event_date", "metric", "dimension", "dimension_value"]).groupBy(*SETTING, "incident_id").agg(F.count_distinct("event_date").alias("caught_days"))
    outside = flags.join(days.select("event_date").distinct(), "event_date", "left_anti").groupBy(*SETTING).agg(F.count("*").alias("outside_flags"))

    lengths = days.groupBy("incident_id").agg(F.count_distinct("event_date").alias("incident_days"))
    settings = F.explode(F.array(*[F.struct(F.lit(n).alias("baseline_points"), F.lit(float(t)).alias("threshold")) for n in baselines for t in thresholds]))
    rows = plans.select("incident_id", settings.alias("setting")).select("setting.*", "incident_id")
    rows = rows.join(lengths, "incident_id", "left").join(caught, [*SETTING, "incident_id"], "left").join(outside, SETTING, "left")
    return rows.select(*SETTING, "incident_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("incident_days", "caught_days", "outside_flags")])
