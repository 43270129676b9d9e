"""Schemas, label domains, levels, metrics and detector settings.

Everything a job needs to know about the payment data model lives here, so the
operators stay generic: they take column names, levels and metrics as
arguments and the payment layout is only the default preset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlens.functions.columns import exact_avg, exact_sum

# The five label columns that make up a daily cell, in stored order.
DIMENSIONS: tuple[str, ...] = (
    "region",
    "merchant_category",
    "merchant_size",
    "payment_method",
    "card_network",
)

PAYMENTS_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("merchant_category", StringType()),
        StructField("amount", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("card_network", StringType()),
        StructField("region", StringType()),
        StructField("merchant_size", StringType()),
        StructField("processing_latency_ms", IntegerType()),
        StructField("status", StringType()),
        StructField("decline_reason", StringType()),
        StructField("merchant_id", StringType()),
        StructField("received_at", TimestampType()),
    ]
)
PAYMENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in PAYMENTS_SCHEMA.fields)

# The first eleven columns are what the daily aggregation and the incident
# injectors need; merchant_id and received_at are only used by merchant,
# lateness and streaming jobs.
CORE_PAYMENT_COLUMNS: tuple[str, ...] = PAYMENT_COLUMNS[:11]
CORE_PAYMENTS_SCHEMA = StructType(PAYMENTS_SCHEMA.fields[:11])

# Columns that identify one delivered payment: every column but received_at.
DELIVERY_KEY: tuple[str, ...] = PAYMENT_COLUMNS[:12]

# Allowed labels per column for validation. A None entry means a null is valid.
LABEL_DOMAINS: dict[str, tuple[str | None, ...]] = {
    "merchant_category": ("retail", "food_bev", "services", "electronics", "saas"),
    "payment_method": ("card", "ach", "wire"),
    "card_network": (None, "visa", "mastercard", "amex", "discover"),
    "region": ("midwest", "west", "south", "northeast"),
    "merchant_size": ("enterprise", "mid-market", "smb"),
    "status": ("success", "declined", "failed"),
    "decline_reason": (
        None,
        "insufficient_funds",
        "fraud_suspected",
        "card_expired",
        "network_error",
    ),
}
# Columns that must simply be present (non-null) in a valid row.
REQUIRED_NON_NULL: tuple[str, ...] = ("transaction_id", "timestamp")

DAILY_METRICS_COLUMNS: tuple[str, ...] = (
    "transaction_date",
    *DIMENSIONS,
    "transaction_count",
    "average_latency_ms",
    "successful_transactions",
    "total_amount",
    "average_amount",
    "declined_transactions",
    "transaction_year",
    "transaction_month",
    "success_rate",
    "decline_rate",
)

_COUNTS = ("transaction_count", "successful_transactions", "declined_transactions")
_TYPES = {"transaction_date": DateType(), "transaction_year": TimestampType(), "transaction_month": TimestampType()}
_TYPES |= dict.fromkeys(DIMENSIONS, StringType()) | dict.fromkeys(_COUNTS, LongType())
DAILY_METRICS_SCHEMA = StructType([StructField(c, _TYPES.get(c, DoubleType())) for c in DAILY_METRICS_COLUMNS])

ANOMALY_COLUMNS: tuple[str, ...] = (
    "transaction_date",
    "level",
    "dimension",
    "dimension_value",
    "metric",
    "metric_value",
    "expected_value",
    "zscore",
)

DRILLDOWN_COLUMNS: tuple[str, ...] = (
    "transaction_date",
    "metric",
    "daily_zscore",
    "level",
    "dimension_value",
    "dimension_zscore",
)


@dataclass(frozen=True)
class Level:
    """A named grouping of the series: no columns is the overall total."""

    name: str
    columns: tuple[str, ...] = ()

    @property
    def dimension(self) -> str:
        return ", ".join(self.columns) if self.columns else "none"


@dataclass(frozen=True)
class Metric:
    """A named aggregate over the rows (usually cells) of one series point.

    `total_of` or `mean_of` names the column whose exact sum or mean the aggregate is,
    if it is one; such metrics can be told for part of the rows from sums kept for others.
    """

    name: str
    aggregate: Callable[[], Column]
    total_of: str | None = None
    mean_of: str | None = None


TOTAL_LEVEL = Level("daily_total")

# The six preset levels of the daily detector.
DAILY_LEVELS: tuple[Level, ...] = (
    TOTAL_LEVEL,
    Level("daily_region", ("region",)),
    Level("daily_payment_method", ("payment_method",)),
    Level("daily_merchant_category", ("merchant_category",)),
    Level("daily_merchant_size", ("merchant_size",)),
    Level("daily_card_network", ("card_network",)),
)

# Detection metrics over daily cells: rates and latency are unweighted means of
# the cell values (a cell of one payment weighs as much as a cell of a
# thousand); counts and volume are sums. Means and sums are exact (see
# functions.exact_sum), so scores do not depend on partitioning.
CELL_METRICS: tuple[Metric, ...] = (
    Metric("avg_decline_rate", lambda: exact_avg("decline_rate"), mean_of="decline_rate"),
    Metric("avg_latency", lambda: exact_avg("average_latency_ms"), mean_of="average_latency_ms"),
    Metric("total_transactions", lambda: F.sum("transaction_count"), total_of="transaction_count"),
    Metric("total_volume", lambda: exact_sum("total_amount"), total_of="total_amount"),
)

# Pooled alternatives: every payment weighs the same. They need the latency
# sums and counts that the cell table keeps besides the rounded mean.
POOLED_METRICS: tuple[Metric, ...] = (
    Metric(
        "pooled_decline_rate",
        lambda: F.try_divide(
            F.sum("declined_transactions").cast("double"),
            F.nullif(F.sum("transaction_count"), F.lit(0)).cast("double"),
        ),
    ),
    Metric(
        "pooled_latency",
        lambda: F.try_divide(
            F.sum("latency_sum").cast("double"),
            F.nullif(F.sum("latency_count"), F.lit(0)).cast("double"),
        ),
    ),
)

# Which detection metric shows each kind of planted incident.
INCIDENT_METRIC: dict[str, str] = {
    "outage": "avg_decline_rate",
    "latency": "avg_latency",
    "volume_spike": "total_transactions",
    "seasonal_surge": "total_transactions",
}


@dataclass(frozen=True)
class DetectionSpec:
    """Trailing-baseline detector settings.

    window: number of preceding points (rows, not days) in the baseline.
    threshold: a point is flagged when |zscore| is strictly above it.
    levels, metrics: what to score; the daily payment preset by default.
    total_level: name of the level that drill-down treats as the overall one.
    """

    window: int = 30
    threshold: float = 3.0
    levels: tuple[Level, ...] = DAILY_LEVELS
    metrics: tuple[Metric, ...] = CELL_METRICS
    total_level: str = TOTAL_LEVEL.name
    time_column: str = "transaction_date"


DEFAULT_SPEC = DetectionSpec()

# Label given to an empty member label in drill-down output: the null card
# network stands for the non-card payment methods.
EMPTY_MEMBER_LABEL = "non-card"
