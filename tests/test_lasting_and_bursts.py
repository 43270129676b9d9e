"""Cases for incident lengths and repeated charges. All payments and cells here are made up for the tests."""

import datetime as dt
from statistics import mean, stdev

from pyspark.sql import functions as F

from ledgerlens.operators.charges import repeated_charges
from ledgerlens.operators.lasting import lasting_incidents
from ledgerlens.plans import jobs
from ledgerlens.spec import DetectionSpec


def incidents_of(points, window=30, threshold=3):
    """Brute force: for each point, the normal ones before it are found anew."""
    normal, verdicts, usual = [], [], []
    for i, (_, value) in enumerate(points):
        base = [points[k][1] for k in sorted(normal)[-window:]]
        usual.append(mean(base) if base else None)
        z = (value - mean(base)) / stdev(base) if len(set(base)) > 1 else 0
        verdicts.append("up" if z > threshold + 1e-9 else "down" if z < -threshold - 1e-9 else None)
        if verdicts[i] is None:
            normal.append(i)
            continue
        since = i - max((k for k in range(i) if verdicts[k] is None or k in normal), default=-1)
        if since == window:
            normal.extend(range(i - window + 1, i + 1))
    found, start = [], 0
    for i in range(1, len(points) + 1):
        if i == len(points) or verdicts[i] != verdicts[start]:
            if verdicts[start]:
                found.append((verdicts[start], points[start][0], points[i - 1][0], i - start, usual[start], mean(v for _, v in points[start:i])))
            start = i
    return found


def test_lasting_incidents_of_the_payments(spark, sf001, odd):
    for folder in (sf001, odd):
        series = {}
        metrics = ("avg_decline_rate", "avg_latency", "total_transactions", "total_volume")
        for r in jobs.level_rollup(spark, folder).orderBy("transaction_date").collect():
            for m in metrics:
                if r[m] is not None:
                    series.setdefault((r.level, r.member, m), []).append((r.transaction_date, float(r[m])))
        expected = {(*key, *found[:4]): found[4:] for key, points in series.items() for found in incidents_of(points)}
        got = {tuple(r)[:7]: tuple(r)[7:] for r in jobs.lasting_incidents(spark, folder).collect()}
        assert got.keys() == expected.keys()
        assert all(abs(a - b) <= 1e-9 * max(1, abs(b)) for k in got for a, b in zip(got[k], expected[k]))


def test_a_lasting_shift_becomes_normal(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    values = [10, 11, 10, 11, 10, 90, 91, 90, 91, 90, 91, 10]
    rows = [(day(i), "west", v) for i, v in enumerate(values)]
    cells = spark.createDataFrame(rows, "transaction_date date, region string, transaction_count bigint")
    others = ("merchant_category", "merchant_size", "payment_method", "card_network")
    cells = cells.select("*", *[F.lit(None).cast("string").alias(c) for c in others], *[F.lit(None).cast("double").alias(c) for c in ("decline_rate", "average_latency_ms", "total_amount")])
    found = lasting_incidents(cells, DetectionSpec(window=4)).where("level = 'daily_total'").collect()
    # four days up, then the new level is normal, and falling back is unusual
    assert [(r.direction, r.first_day, r.points) for r in sorted(found, key=lambda r: r.first_day)] == [("up", day(5), 4), ("down", day(11), 1)]
    assert lasting_incidents(cells.limit(0)).count() == 0


def test_bursts(spark):
    at = lambda seconds: dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    rows = [("a", at(0), "m", 5.0, "success"), ("b", at(60), "m", 5.0, "declined"), ("c", at(120), "m", 5.0, "success"), ("d", at(180.001), "m", 5.0, "success")]
    rows += [("e", at(0), "n", 5.0, None), ("e", at(10), "n", 5.0, None)]  # one payment delivered twice
    rows += [("f", at(0), "m", float("nan"), None), ("g", at(0), "m", float("nan"), None), (None, at(1), "m", 5.0, None), ("h", None, "m", 5.0, None)]
    payments = spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, merchant_id string, amount double, status string")
    found = repeated_charges(payments.union(payments)).collect()
    assert [(r.merchant_id, r.payments, r.successful_payments, r.extra_amount) for r in found] == [("m", 3, 2, 10.0)]
    assert repeated_charges(payments, gap_seconds=61).first().payments == 4
    # ids are counted without a copy of the rows for each count
    assert "Expand" not in repeated_charges(payments)._jdf.queryExecution().optimizedPlan().toString()


def test_single_charges_around_bursts(spark):
    at = lambda seconds: dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    times = {"a": 0, "b": 100, "c": 100, "d": 500, "e": 1000, "f": 1050, "g": 1100, "h": 2000}
    rows = [(i, at(s), "m", 5.0, "success") for i, s in times.items()]
    payments = spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, merchant_id string, amount double, status string")
    found = sorted((r.first_time.minute * 60 + r.first_time.second, r.payments) for r in repeated_charges(payments).collect())
    assert found == [(100, 2), (1000, 3)]
