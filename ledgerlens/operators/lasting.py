"""How long incidents lasted.

The trailing baseline of the daily detector takes in every day, so after some days of an outage
the outage is what it expects. Here only normal days enter the baseline, until a
shift has lasted for a whole baseline and so is the new normal.

Whether a day is normal depends on the verdicts on the days before it, which no window
function can express. Each series is therefore gone through in order by a small Python
function. A series has one value a day, whatever the number of payments, and Spark
deals the series over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.detect import level_rollup
from ledgerlens.spec import CELL_METRICS, DEFAULT_SPEC, DetectionSpec

SERIES = ["level", "member", "metric"]
INCIDENT_SCHEMA = (
    "level string, member string, metric string, direction string, first_day date, last_day date, points bigint, usual_value double, mean_value double"
)
_TOLERANCE = 1e-9


def judge_points(values: list[float], window: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each value in order, 1 or -1 if it is unusually high or low against the latest
    `window` normal ones before it, else 0; and the mean it was compared with."""
    verdicts, usual = np.zeros(len(values), dtype=int), np.full(len(values), np.nan)
    normal: list[float] = []
    unusual: list[float] = []  # since the last normal value
    for i, value in enumerate(values):
        if len(normal) > 1:
            usual[i] = mean = sum(normal) / len(normal)
            if min(normal) != max(normal):
                score = (value - mean) / math.sqrt(sum((x - mean) ** 2 for x in normal) / (len(normal) - 1))
                verdicts[i] = np.sign(score) if abs(score) > threshold + _TOLERANCE else 0
        if verdicts[i]:
            unusual.append(value)
            if len(unusual) < window:
                continue
            normal, unusual = normal + unusual, []
        else:
            normal, unusual = [*normal, value], []
        normal = normal[-window:]
    return verdicts, usual


def _incidents(window: int, threshold: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(series: tuple, points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("transaction_date", ignore_index=True)
        values = points["value"].to_numpy()
        verdicts, usual = judge_points(values.tolist(), window, threshold)
        found = []
        for verdict, places in groupby(range(len(values)), key=lambda i: verdicts[i]):
            if verdict:
                own = list(places)
                days = points["transaction_date"][own[0]], points["transaction_date"][own[-1]]
                found.append((*series, "up" if verdict > 0 else "down", *days, len(own), usual[own[0]], values[own].mean()))
        return pd.DataFrame(found, columns=[field.split()[0] for field in INCIDENT_SCHEMA.split(", ")])

    return run


def lasting_incidents(cells: DataFrame, spec: DetectionSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per longest run of unusual points of a series, all up or all down.

    A point is unusual if it is more than `spec.threshold` standard deviations from the mean of the
    `spec.window` latest earlier normal points of its level, member and metric. After
    `spec.window` unusual points in a row, these count as normal for what follows. usual_value
    is the mean that the first day was compared with, mean_value that of the run. Days on which a
    series has no value don't end a run.
    """
    named = [F.struct(F.lit(m.name).alias("metric"), F.col(m.name).cast("double").alias("value")) for m in CELL_METRICS]
    points = level_rollup(cells, spec.levels).select("transaction_date", "level", "member", F.inline(F.array(*named)))
    return points.where("value is not null").groupBy(*SERIES).applyInPandas(_incidents(spec.window, spec.threshold), INCIDENT_SCHEMA)
