"""Tables without rows, amounts of any size, and runs repeated after more payments came."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum
from ledgerlens.operators import metrics as me
from ledgerlens.plans import batch, jobs
from ledgerlens.sources import publish, read_payments, read_published, table_path
from ledgerlens.spec import ANOMALY_COLUMNS, DAILY_METRICS_COLUMNS, DAILY_METRICS_SCHEMA, PAYMENTS_SCHEMA


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([9.9e14] * 120, 9.9e14 * 120),
        ([1e17, 0.01, -1e17, 0.02, 123456789012345.67, -123456789012345.67] * 50, 1.5),
        ([1e14 + 0.25, 1e16, -1e16, 3e15, 0.1, 0.2, -3e15], 1e14 + 0.55),
        ([1e21, 1.0, -1e21], 1.0),
        ([1.5, math.inf, 1e16], math.inf),
        ([math.inf, 1.0, -math.inf], math.nan),
        ([1.0, math.nan, math.inf], math.nan),
        ([None, None], None),
        ([None, 2.25], 2.25),
    ],
)
def test_amounts_add_up_in_any_order(spark, amounts, total):
    # amounts made up for the test
    found = set()
    for order, parts in itertools.product((amounts, amounts[::-1], sorted(amounts, key=str)), (1, 5)):
        rows = spark.createDataFrame([(a,) for a in order], "amount double").repartition(parts)
        found.add(str(rows.agg(exact_sum("amount")).first()[0]))
    assert found == {str(total)}


def test_large_amounts_in_a_cell(spark, small):
    one = read_payments(spark, table_path(small, "payments")).where("timestamp is not null").limit(1)
    huge = one.withColumn("amount", F.explode(F.array_repeat(F.lit(9.9e14), 120))).select(*one.columns)
    assert me.daily_metrics(huge).first().total_amount == 9.9e14 * 120


@pytest.fixture
def nothing(spark, tmp_path):
    folder = str(tmp_path / "tables")
    spark.createDataFrame([], PAYMENTS_SCHEMA).write.parquet(table_path(folder, "payments"))
    spark.createDataFrame([], "watch_date date, metric string, note string").write.parquet(table_path(folder, "watchlist"))
    return folder


@pytest.mark.parametrize(
    "job",
    [
        "daily_metrics", "daily_anomaly_run", "backfill_daily_metrics", "daily_metrics_merge", "anomalies_merge", "anomaly_drivers",
        "anomaly_episodes", "decline_reason_shifts", "prepare_payments", "investigation_report", "partition_payments_by_month",
    ],
)
def test_no_payments_give_empty_tables(spark, nothing, small, job):
    assert getattr(jobs, job)(spark, nothing).collect() == []


def test_stored_schema_is_that_of_the_metrics(spark, small):
    cells = me.daily_metrics(jobs.payments(spark, small))
    assert [(f.name, f.dataType) for f in cells.schema] == [(f.name, f.dataType) for f in DAILY_METRICS_SCHEMA]
    assert cells.columns == list(DAILY_METRICS_COLUMNS)


def test_backfill_after_more_payments(spark, small, tmp_path):
    source, out = str(tmp_path / "payments"), str(tmp_path / "daily_metrics")
    payments = jobs.payments(spark, small)
    payments.where("received_at < '2025-06-01'").write.parquet(source)
    batch.backfill_daily_metrics(spark, source, out)
    payments.where("received_at >= '2025-06-01'").write.mode("append").parquet(source)
    units = []
    full = batch.backfill_daily_metrics(spark, source, out, on_unit_done=units.append)
    assert len(units) >= 24
    assert _rows(full) == _rows(me.daily_metrics(payments))


def test_merge_keeps_flags_before_the_batch(spark, small, tmp_path):
    payments = jobs.payments(spark, small)
    late = payments.where("timestamp >= '2025-12-01'").withColumn("received_at", F.lit(dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)))
    both = payments.where("received_at < '2026-01-01' and timestamp < '2025-12-01'").unionByName(late)
    cutoff = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    cells, flags = batch.build_stored_tables(spark, both, str(tmp_path), cutoff)
    # a flag as another setting would have made it, on a day that the batch doesn't touch
    other = read_published(spark, flags).limit(1).withColumns({"transaction_date": F.lit(dt.date(2024, 2, 3)), "zscore": F.lit(2.6)})
    publish(read_published(spark, flags).unionByName(other), flags)
    merged = batch.anomalies_merge(spark, both, cells, flags, cutoff)
    fresh = jobs.det.anomalies_all_levels(me.payment_cells(both)).select(*ANOMALY_COLUMNS)
    assert _rows(merged) == _rows(fresh.unionByName(other))
    assert _rows(batch.anomalies_merge(spark, both, cells, flags, cutoff)) == _rows(merged)


def test_preparing_again_changes_nothing(spark, odd, tmp_path):
    once = batch.prepare_payments(spark, table_path(odd, "payments"), str(tmp_path / "once"))
    again = batch.prepare_payments(spark, str(tmp_path / "once" / "clean"), str(tmp_path / "again"))
    assert _rows(once) == _rows(again)
    assert spark.read.parquet(str(tmp_path / "again" / "quarantine")).count() == 0


def test_labels_are_repaired(spark, small, tmp_path):
    # spellings made up for the test
    good = jobs.payments(spark, small).where("card_network = 'visa' and region = 'west'").limit(1)
    spelt = {"region": " WEST\t ", "card_network": "Visa ", "decline_reason": "Card_Expired : try another card: or call"}
    good.withColumns({c: F.lit(v) for c, v in spelt.items()}).write.parquet(str(tmp_path / "in"))
    good.withColumns({"region": F.lit("we st"), "card_network": F.lit(" VISA")}).write.mode("append").parquet(str(tmp_path / "in"))
    clean = batch.prepare_payments(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [(r.region, r.card_network, r.decline_reason) for r in clean] == [("west", "visa", "card_expired")]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.region, r.card_network, r.reason) for r in bad] == [("we st", " VISA", "region")]


def test_episodes_cover_all_flags(spark, odd):
    days = jobs.anomaly_episodes(spark, odd).agg(F.sum("flagged_days")).first()[0]
    assert days == jobs.anomalies(spark, odd).count()
