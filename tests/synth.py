"""Synthetic payments with known distributions, for load tests and for
checking that detection finds planted incidents.

Rows come from spark.range(n), and every random column is a hash of the
seed, the column's name and the row id, so the table is the same whatever
the number of partitions or executors, and a lost task regenerates exactly
the rows it had. Everything is a built-in expression: no Python runs on
executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import random_id, uniform
from ledgerlens.operators import incidents as inc
from ledgerlens.spec import CORE_PAYMENT_COLUMNS

# Label weights of the generated payments (share of rows), as the data model
# describes them.
CATEGORY_WEIGHTS = (("retail", 0.30), ("food_bev", 0.30), ("services", 0.20), ("electronics", 0.10), ("saas", 0.10))
METHOD_WEIGHTS = (("card", 0.70), ("ach", 0.25), ("wire", 0.05))
NETWORK_WEIGHTS = (("discover", 0.08), ("amex", 0.12), ("mastercard", 0.30), ("visa", 0.50))
REGION_WEIGHTS = (("midwest", 0.17), ("west", 0.25), ("south", 0.28), ("northeast", 0.30))
SIZE_WEIGHTS = (("enterprise", 0.10), ("mid-market", 0.30), ("smb", 0.60))
STATUS_WEIGHTS = (("failed", 0.01), ("declined", 0.05), ("success", 0.94))
REASON_WEIGHTS = (("network_error", 0.10), ("card_expired", 0.20), ("fraud_suspected", 0.20), ("insufficient_funds", 0.50))

# Amount per category: (shape, low, span). uniform: low + span*u;
# low_skew: low + span*u^2; high_skew: low + span*(1 - u^2).
AMOUNT_SHAPES = {
    "retail": ("uniform", 1.0, 10000.0),
    "saas": ("low_skew", 2.0, 5000.0),
    "food_bev": ("low_skew", 2.0, 500.0),
    "electronics": ("high_skew", 50.0, 2000.0),
    "services": ("uniform", 10.0, 9990.0),
}

# Processing latency per payment method: whole ms from low to high inclusive.
LATENCY_RANGES = {"card": (100, 499), "ach": (500, 1999), "wire": (1000, 4999)}

DEFAULT_ROWS = 5_000_000
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_DAYS = 730


def draw(seed: int, name: str) -> Column:
    """A uniform draw in [0, 1) for column `name` of the row with this id."""
    return uniform(F.lit(seed), F.lit(name), F.col("id"))


def weighted_choice(u: Column, weights: Sequence[tuple[str, float]]) -> Column:
    """The label whose cumulative weight band holds u (weights sum to 1)."""
    expr = None
    bound = 0.0
    for label, weight in weights[:-1]:
        bound += weight
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(weights[-1][0])
    return expr.otherwise(last) if expr is not None else last


def amount(category: Column, u: Column, shapes: dict = AMOUNT_SHAPES) -> Column:
    """Amount with a shape chosen by category, rounded to 2 decimals."""
    expr = None
    for label, (shape, low, span) in shapes.items():
        if shape == "uniform":
            value = F.lit(low) + F.lit(span) * u
        elif shape == "low_skew":
            value = F.lit(low) + F.lit(span) * u * u
        elif shape == "high_skew":
            value = F.lit(low) + F.lit(span) * (F.lit(1.0) - u * u)
        else:
            raise ValueError(f"unknown amount shape {shape!r}")
        cond = category == label
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.round(expr, 2)


def latency(method: Column, u: Column, ranges: dict = LATENCY_RANGES) -> Column:
    """Uniform whole-ms latency in the range of the payment method."""
    expr = None
    for label, (low, high) in ranges.items():
        value = F.floor(F.lit(low) + F.lit(high - low + 1) * u)
        cond = method == label
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.cast("int")


def timestamps(u: Column, start: dt.date, days: int) -> Column:
    """Uniform whole-second instants over `days` days from `start` (UTC)."""
    epoch = int(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(epoch) + F.floor(u * F.lit(days * 86400)))


def base_transactions(
    spark: SparkSession,
    n: int = DEFAULT_ROWS,
    start: dt.date = DEFAULT_START,
    days: int = DEFAULT_DAYS,
    seed: int = 42,
    id_length: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """n payments with the eleven core columns and no incidents.

    Ids are `id_length` letters and digits and may collide by chance, as
    real short ids do. Card networks exist only for cards and decline
    reasons only for declines.
    """
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)

    def u(name: str) -> Column:
        return draw(seed, name)

    category = weighted_choice(u("merchant_category"), CATEGORY_WEIGHTS)
    method = weighted_choice(u("payment_method"), METHOD_WEIGHTS)
    status = weighted_choice(u("status"), STATUS_WEIGHTS)
    staged = rows.select(
        "id",
        random_id(id_length, F.lit(seed), F.lit("transaction_id"), F.col("id")).alias("transaction_id"),
        timestamps(u("timestamp"), start, days).alias("timestamp"),
        category.alias("merchant_category"),
        method.alias("payment_method"),
        weighted_choice(u("region"), REGION_WEIGHTS).alias("region"),
        weighted_choice(u("merchant_size"), SIZE_WEIGHTS).alias("merchant_size"),
        status.alias("status"),
    )
    out = staged.select(
        "transaction_id",
        "timestamp",
        "merchant_category",
        amount(F.col("merchant_category"), u("amount")).alias("amount"),
        "payment_method",
        F.when(F.col("payment_method") == "card", weighted_choice(u("card_network"), NETWORK_WEIGHTS)).alias("card_network"),
        "region",
        "merchant_size",
        latency(F.col("payment_method"), u("processing_latency_ms")).alias("processing_latency_ms"),
        "status",
        F.when(F.col("status") == "declined", weighted_choice(u("decline_reason"), REASON_WEIGHTS)).alias("decline_reason"),
    )
    return out.select(*CORE_PAYMENT_COLUMNS)


# The four incidents planted into generated data, in the order they are
# applied: outage, volume spike, slowdown, seasonal surge.
PRESET_PLANS: tuple[inc.IncidentPlan, ...] = (
    inc.IncidentPlan(101, "outage", dt.date(2024, 8, 1), 3, (2024,), {"region": "west", "card_network": "visa"},
                     "status", "declined", 0.8, None),
    inc.IncidentPlan(102, "volume_spike", dt.date(2025, 2, 1), 7, (2025,), {"merchant_category": "electronics"},
                     None, None, None, 3.0),
    inc.IncidentPlan(103, "latency", dt.date(2025, 6, 1), 14, (2025,), {"payment_method": "ach"},
                     "processing_latency_ms", None, None, 2.0),
    inc.IncidentPlan(104, "seasonal_surge", dt.date(2024, 12, 1), 14, (2024, 2025), {}, None, None, None, 2.0),
)


def synth_transactions(
    spark: SparkSession,
    n: int = DEFAULT_ROWS,
    start: dt.date = DEFAULT_START,
    days: int = DEFAULT_DAYS,
    seed: int = 42,
    plans: Sequence[inc.IncidentPlan] = PRESET_PLANS,
    partitions: int | None = None,
) -> DataFrame:
    """Generated payments with the planned incidents applied in order."""
    return inc.plant_incidents(base_transactions(spark, n, start, days, seed, partitions=partitions), plans, seed)


def write_counted(df: DataFrame, path: str) -> int:
    """Write a table (replacing it) and return its row count, measured by an
    observation during the write rather than by a second pass."""
    from pyspark.sql import Observation

    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])
