"""The narrowest combination of labels that accounts for an overall anomaly.

A slice fixes the values of some dimensions, such as one card network in one region. Its excess on a
day is what it has above (or below) its usual daily level, and excesses add up: those of
all values of a dimension make the excess of the whole. So the excess is computed once
for every combination of five labels and then rolled up to all slices together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum
from ledgerlens.operators.drilldown import split_levels
from ledgerlens.operators.series import LAST, ORDINAL, with_ordinals
from ledgerlens.spec import DEFAULT_SPEC, DIMENSIONS, DetectionSpec

SLICE_DIMENSIONS = ("region", "merchant_category", "merchant_size", "payment_method", "card_network")
LEAST_SHARE = 0.8
_TOLERANCE = 1e-9

# The additive quantity of a cell behind each metric: rates and means don't add up.
QUANTITIES = {
    "avg_decline_rate": "declined_transactions",
    "avg_latency": "latency_sum",
    "total_transactions": "transaction_count",
    "total_volume": "total_amount",
}


def _fixes(place: int, fixed: Column) -> Column:
    """Whether a slice fixes the dimension at this place; `fixed` has a bit for each."""
    return fixed.bitwiseAND(1 << place) != 0


def _excess_by_cell(cells: DataFrame, anomalies: DataFrame, window: int) -> DataFrame:
    """For each anomaly and combination of labels, the quantity on the day (own) and in all on
    the dates of its baseline (earlier), with the number of these (dates)."""
    calendar = with_ordinals(cells.where("transaction_date is not null").select("transaction_date").distinct()).drop(LAST)
    first = F.greatest(F.col(ORDINAL) - window, F.lit(1))
    spans = anomalies.join(calendar, "transaction_date").select(
        "transaction_date", "metric", F.col(ORDINAL).alias("_day"), (F.col(ORDINAL) - first).alias("dates"), F.explode(F.sequence(first, ORDINAL)).alias(ORDINAL)
    )
    days = spans.join(calendar.withColumnRenamed("transaction_date", "_date"), ORDINAL)
    quantity = F.coalesce(*[F.when(F.col("metric") == m, F.col(c).cast("double")) for m, c in QUANTITIES.items()], F.lit(0.0))
    values = days.join(cells.withColumnRenamed("transaction_date", "_date"), "_date").withColumn("quantity", quantity)
    own = F.col(ORDINAL) == F.col("_day")
    return values.groupBy("transaction_date", "metric", "dates", *DIMENSIONS).agg(
        exact_sum(F.when(own, F.col("quantity")).otherwise(0.0)).alias("own"), exact_sum(F.when(own, 0.0).otherwise(F.col("quantity"))).alias("earlier")
    )


def anomaly_root_causes(cells: DataFrame, anomalies: DataFrame, spec: DetectionSpec = DEFAULT_SPEC, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every overall anomaly with each slice that has at least `least_share` of its excess, unless
    fixing further values gives another such slice.

    excess is the slice's quantity on the day (see QUANTITIES) less its mean over the `spec.window`
    latest earlier dates with any payments, where dates without the slice count 0. share is its part
    of the overall excess; anomalies without any have no rows. dimensions names the fixed
    columns, whose stored values follow (null is a value too); other columns are null.

    `cells`, from payment_cells, is read several times, so hand in a stored table. The tables here are
    bounded by anomalies and label combinations.
    """
    day = ["transaction_date", "metric"]
    totals, _ = split_levels(anomalies, spec.total_level)
    by_cell = _excess_by_cell(cells, totals.select(*day), spec.window)
    n = len(SLICE_DIMENSIONS)
    slices = [[*day, "dates", *[c for k, c in enumerate(SLICE_DIMENSIONS) if mask >> k & 1]] for mask in range(1 << n)]
    # grouping() is 0 for a column that the slice fixes
    fixed = sum((F.lit(1) - F.grouping(c).cast("int")) * (1 << k) for k, c in enumerate(SLICE_DIMENSIONS))
    rolled = by_cell.groupingSets(slices, *day, "dates", *SLICE_DIMENSIONS).agg(
        fixed.alias("fixed"), (exact_sum("own") - exact_sum("earlier") / F.nullif(F.col("dates"), F.lit(0))).alias("excess")
    )
    whole = F.max(F.when(F.col("fixed") == 0, F.col("excess"))).over(Window.partitionBy(*day))
    large = rolled.withColumn("share", F.col("excess") / F.nullif(whole, F.lit(0.0))).where(F.col("share") >= least_share - _TOLERANCE)

    # each such slice rules out those that fix only some of its values
    masks = F.filter(F.sequence(F.lit(0), F.lit((1 << n) - 1)), lambda m: m.bitwiseAND(F.col("fixed")) == m)
    wider = large.withColumn("of", F.explode(masks)).select(
        *day,
        F.col("of").alias("fixed"),
        *[F.when(_fixes(k, F.col("of")), F.col(c)).alias(c) for k, c in enumerate(SLICE_DIMENSIONS)],
        F.when(F.col("of") == F.col("fixed"), F.struct("excess", "share")).alias("found"),
    )
    # a large slice that nothing rules out meets only itself
    narrowest = wider.groupBy(*day, "fixed", *SLICE_DIMENSIONS).agg(F.count("*").alias("meets"), F.max("found").alias("found")).where("meets = 1 and found is not null")
    names = F.concat_ws(", ", *[F.when(_fixes(k, F.col("fixed")), F.lit(c)) for k, c in enumerate(SLICE_DIMENSIONS)])
    return narrowest.select(*day, F.when(F.col("fixed") == 0, "none").otherwise(names).alias("dimensions"), *SLICE_DIMENSIONS, "found.excess", "found.share")
