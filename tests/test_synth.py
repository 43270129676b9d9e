"""The payment generator: distributions, determinism and planted incidents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import detect as det
from ledgerlens.operators import metrics as me
from ledgerlens.operators.incidents import SURGE_SPAN, in_span
from tests import synth


@pytest.fixture(scope="module")
def generated(spark):
    return synth.base_transactions(spark, 200_000, seed=5, partitions=4).cache()


def _shares(df, column, where=None):
    rows = (df.where(where) if where is not None else df).groupBy(column).count().collect()
    total = sum(r["count"] for r in rows)
    return {r[column]: r["count"] / total for r in rows}


@pytest.mark.parametrize(
    "column, weights, where",
    [
        ("merchant_category", synth.CATEGORY_WEIGHTS, None),
        ("payment_method", synth.METHOD_WEIGHTS, None),
        ("region", synth.REGION_WEIGHTS, None),
        ("merchant_size", synth.SIZE_WEIGHTS, None),
        ("status", synth.STATUS_WEIGHTS, None),
        ("card_network", synth.NETWORK_WEIGHTS, "payment_method = 'card'"),
        ("decline_reason", synth.REASON_WEIGHTS, "status = 'declined'"),
    ],
)
def test_label_shares(generated, column, weights, where):
    shares = _shares(generated, column, where)
    for label, weight in weights:
        assert abs(shares[label] - weight) < 0.01 + 0.05 * weight


def test_conditional_columns_and_ranges(generated):
    assert generated.where((F.col("payment_method") != "card") & F.col("card_network").isNotNull()).count() == 0
    assert generated.where((F.col("status") != "declined") & F.col("decline_reason").isNotNull()).count() == 0
    for method, (low, high) in synth.LATENCY_RANGES.items():
        r = generated.where(F.col("payment_method") == method).agg(F.min("processing_latency_ms"), F.max("processing_latency_ms")).first()
        assert low <= r[0] and r[1] <= high and r[1] - r[0] > (high - low) * 0.9
    r = generated.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert r[0] >= dt.datetime(2024, 1, 1) and r[1] < dt.datetime(2025, 12, 31)
    saas = generated.where(F.col("merchant_category") == "saas").agg(F.avg("amount")).first()[0]
    assert saas == pytest.approx(2 + 5000 / 3, rel=0.03)
    ids = generated.select("transaction_id").limit(1000).collect()
    assert all(len(r[0]) == 5 and r[0].isalnum() for r in ids)


def test_same_rows_on_any_partitioning(spark):
    a = synth.synth_transactions(spark, 20_000, seed=9, partitions=1)
    b = synth.synth_transactions(spark, 20_000, seed=9, partitions=6)
    assert sorted(a.collect()) == sorted(b.collect())


def test_write_counted(spark, tmp_path):
    df = synth.base_transactions(spark, 1234, seed=1)
    assert synth.write_counted(df, str(tmp_path / "t")) == 1234


def test_planted_incidents_are_found(spark):
    planted = synth.synth_transactions(spark, 400_000, seed=3, partitions=8)
    base = synth.base_transactions(spark, 400_000, seed=3, partitions=8)
    surge_rows = base.where(in_span(SURGE_SPAN)).count()
    spike = base.where(in_span(synth.PRESET_PLANS[1].span) & (F.col("merchant_category") == "electronics")).count()
    assert planted.count() == base.count() + surge_rows + 2 * spike
    flags = det.anomalies_all_levels(me.payment_cells(planted)).where(F.col("level") == "daily_total")
    found = {(r.transaction_date, r.metric) for r in flags.collect()}
    for day, metric in [
        (dt.date(2024, 12, 1), "total_transactions"),
        (dt.date(2025, 2, 1), "total_transactions"),
        (dt.date(2025, 6, 1), "avg_latency"),
        (dt.date(2025, 12, 1), "total_transactions"),
    ]:
        assert (day, metric) in found
