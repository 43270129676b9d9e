"""Incident injection, validation and de-duplication on built and real rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import incidents as inc
from ledgerlens.operators import quality as qa
from ledgerlens.plans import jobs
from ledgerlens.sources import SchemaMismatch, read_payments, require_columns
from ledgerlens.spec import PAYMENT_COLUMNS, PAYMENTS_SCHEMA

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def slice_rows(spark):
    # 20,000 visa payments in the west on 2024-08-02, plus rows outside the slice:
    # wrong day, other region, respelt label, null network and null timestamp.
    base = spark.range(20000).select(
        F.concat(F.lit("id"), F.col("id").cast("string")).alias("transaction_id"),
        F.lit(dt.datetime(2024, 8, 2, 12, tzinfo=UTC)).alias("timestamp"),
        F.lit("retail").alias("merchant_category"),
        (F.col("id") % 100).cast("double").alias("amount"),
        F.lit("card").alias("payment_method"),
        F.lit("visa").alias("card_network"),
        F.lit("west").alias("region"),
        F.lit("smb").alias("merchant_size"),
        (F.col("id") % 300 + 100).cast("int").alias("processing_latency_ms"),
        F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("decline_reason"),
        F.lit("mch_0000000001").alias("merchant_id"),
        F.lit(dt.datetime(2024, 8, 2, 12, 1, tzinfo=UTC)).alias("received_at"),
    )
    odd = spark.createDataFrame(
        [
            ("o1", dt.datetime(2024, 8, 4, 0, 0, tzinfo=UTC), "retail", 1.0, "card", "visa", "west", "smb", 100, "success", None, "m", dt.datetime(2024, 8, 4, tzinfo=UTC)),
            ("o2", dt.datetime(2024, 8, 2, tzinfo=UTC), "retail", 1.0, "card", "visa", "south", "smb", 100, "success", None, "m", dt.datetime(2024, 8, 4, tzinfo=UTC)),
            ("o3", dt.datetime(2024, 8, 2, tzinfo=UTC), "retail", 1.0, "card", "Visa", "west", "smb", 100, "success", None, "m", dt.datetime(2024, 8, 4, tzinfo=UTC)),
            ("o4", dt.datetime(2024, 8, 2, tzinfo=UTC), "retail", 1.0, "card", None, "west", "smb", 100, "success", None, "m", dt.datetime(2024, 8, 4, tzinfo=UTC)),
            ("o5", None, "retail", 1.0, "card", "visa", "west", "smb", 100, "success", None, "m", dt.datetime(2024, 8, 4, tzinfo=UTC)),
        ],
        PAYMENTS_SCHEMA,
    )
    return base.unionByName(odd)


def test_outage_share_and_untouched_rows(slice_rows):
    out = inc.inject_outage(slice_rows, inc.OUTAGE_SPAN, inc.OUTAGE_SLICE, "status", "declined", 0.8, seed=7)
    assert out.count() == slice_rows.count()
    hit = out.where(F.col("transaction_id").startswith("id"))
    share = hit.where(F.col("status") == "declined").count() / hit.count()
    assert abs(share - 0.8) < 0.02
    others = {r.transaction_id: r.status for r in out.where(F.col("transaction_id").startswith("o")).collect()}
    assert set(others.values()) == {"success"}
    assert out.where(F.col("decline_reason").isNotNull()).count() == 0


def test_injection_does_not_depend_on_partitioning(slice_rows):
    a = inc.inject_outage(slice_rows.repartition(1), inc.OUTAGE_SPAN, inc.OUTAGE_SLICE, seed=3)
    b = inc.inject_outage(slice_rows.repartition(7), inc.OUTAGE_SPAN, inc.OUTAGE_SLICE, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    c = inc.inject_copies(slice_rows.repartition(3), inc.CalendarSpan((2024,), 8, 2, 1), {"region": "west"}, 3.0, seed=3)
    d = inc.inject_copies(slice_rows.repartition(5), inc.CalendarSpan((2024,), 8, 2, 1), {"region": "west"}, 3.0, seed=3)
    assert sorted(c.collect()) == sorted(d.collect())


def test_copies_get_fresh_ids(slice_rows):
    span = inc.CalendarSpan((2024,), 8, 2, 1)
    out = inc.inject_copies(slice_rows, span, {"card_network": "visa", "region": "west"}, 3.0, seed=11)
    # 20,000 slice rows (o3 is respelt, o4 has a null network) gain two copies each.
    assert out.count() == slice_rows.count() + 2 * 20000
    new = out.join(slice_rows.select("transaction_id"), "transaction_id", "left_anti")
    assert new.count() == 40000
    assert all(re.fullmatch(r"[A-Za-z0-9]{5}", r.transaction_id) for r in new.limit(500).collect())
    assert new.select("transaction_id").distinct().count() > 39000


def test_latency_scaled_half_up(spark):
    rows = spark.createDataFrame(
        [("a", dt.datetime(2025, 6, 3, tzinfo=UTC), "ach", 3), ("b", dt.datetime(2025, 6, 3, tzinfo=UTC), "ach", None),
         ("c", dt.datetime(2025, 6, 3, tzinfo=UTC), "card", 3)],
        "transaction_id string, timestamp timestamp, payment_method string, processing_latency_ms int",
    )
    out = inc.inject_scale(rows, inc.LATENCY_SPAN, inc.LATENCY_SLICE, "processing_latency_ms", 1.5)
    assert {r.transaction_id: r.processing_latency_ms for r in out.collect()} == {"a": 5, "b": None, "c": 3}


def test_planted_incident_counts_on_real_rows(spark, sf001):
    payments = jobs.payments(spark, sf001)
    plans = inc.load_plans(jobs.incident_plans(spark, sf001))
    planted = inc.plant_incidents(payments, plans)
    counts = {r.incident_id: r.slice_rows for r in jobs.incident_slice_counts(spark, sf001).groupBy("incident_id").agg(F.sum("slice_rows").alias("slice_rows")).collect()}
    # Copies add (factor - 1) rows per slice row; slices of later plans see earlier copies,
    # which these slices do not overlap, so the count is exact.
    extra = sum(int(p.factor - 1) * counts[p.incident_id] for p in plans if p.kind in ("volume_spike", "seasonal_surge"))
    assert planted.count() == payments.count() + extra


def test_validation_reason_is_first_failing_column(spark):
    rows = [
        ("a", dt.datetime(2024, 1, 1, tzinfo=UTC), "retail", 1.0, "card", "visa", "west", "smb", 1, "success", None, "m", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        (None, None, "Retail", 1.0, "card", "visa", "west", "smb", 1, "success", None, "m", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("b", dt.datetime(2024, 1, 1, tzinfo=UTC), "retail ", 1.0, "crypto", "visa", "west", "smb", 1, "success", None, "m", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("c", dt.datetime(2024, 1, 1, tzinfo=UTC), "retail", 1.0, "ach", None, "west ", "smb", 1, "success", None, "m", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("d", dt.datetime(2024, 1, 1, tzinfo=UTC), "retail", 1.0, "card", "visa", "west", "smb", 1, "declined", "insufficient_funds: made-up long processor text", "m", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("e", dt.datetime(2024, 1, 1, tzinfo=UTC), "retail", None, "card", "visa", "west", "smb", None, "pending", None, None, dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, PAYMENTS_SCHEMA)
    reasons = {r.transaction_id: r.reason for r in qa.with_reason(df).collect()}
    assert reasons == {"a": None, None: "transaction_id", "b": "merchant_category", "c": "region", "d": "decline_reason", "e": "status"}
    assert [r.transaction_id for r in qa.valid_payments(df).collect()] == ["a"]


def test_schema_check_fails_before_output(spark, tmp_path):
    bad = spark.createDataFrame([("x", 1)], "transaction_id string, amount int")
    with pytest.raises(SchemaMismatch):
        require_columns(bad, PAYMENTS_SCHEMA)
    path = str(tmp_path / "bad")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_payments(spark, path)


def test_deduplicate_keeps_first_delivery(spark):
    t = dt.datetime(2024, 5, 1, tzinfo=UTC)
    rows = [
        ("a", t, "retail", 1.0, "card", None, "west", "smb", 1, "success", None, "m", dt.datetime(2024, 5, 2, tzinfo=UTC)),
        ("a", t, "retail", 1.0, "card", None, "west", "smb", 1, "success", None, "m", dt.datetime(2024, 5, 1, 5, tzinfo=UTC)),
        ("a", t, "retail", 1.0, "card", None, "west", "smb", 1, "success", None, "m", dt.datetime(2024, 5, 1, 5, tzinfo=UTC)),
        ("a", t, "Retail", 1.0, "card", None, "west", "smb", 1, "success", None, "m", dt.datetime(2024, 5, 3, tzinfo=UTC)),
        (None, None, None, None, None, None, None, None, None, None, None, None, dt.datetime(2024, 5, 4, tzinfo=UTC)),
        (None, None, None, None, None, None, None, None, None, None, None, None, dt.datetime(2024, 5, 2, tzinfo=UTC)),
    ]
    out = qa.deduplicate_deliveries(spark.createDataFrame(rows, PAYMENTS_SCHEMA))
    got = sorted((r.merchant_category or "", r.received_at) for r in out.collect())
    assert got == [("", dt.datetime(2024, 5, 2)), ("Retail", dt.datetime(2024, 5, 3)), ("retail", dt.datetime(2024, 5, 1, 5))]
    assert out.columns == list(PAYMENT_COLUMNS)


def test_all_plans_share_their_reads(spark, data_root):
    from ledgerlens.plans import jobs

    plan = jobs.plant_incidents(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "received_at" in line]
    assert len(scans) == 2 and plan.count("Exchange") == 1
    assert any("GreaterThanOrEqual(timestamp" in line for line in scans)


def test_any_white_space_around_labels_is_ignored(spark):
    """Each character of the basic plane around a label made up for the test."""
    codes = spark.range(1, 0xD800).union(spark.range(0xE000, 0x10000))
    around = codes.select("id", F.concat(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')"), F.lit("WeSt")).alias("region"))
    repaired = around.withColumn("repaired", qa.repaired_label("region"))
    assert "regexp" not in repaired._jdf.queryExecution().optimizedPlan().toString()  # too slow for each label of each payment
    found = {r.id for r in repaired.where("repaired = 'west'").collect()}
    assert found == {r.id for r in around.where(F.col("region").rlike(r"^[\s\p{Z}\x{85}]WeSt$")).collect()}
    assert len(found) == 25
