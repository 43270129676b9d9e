"""Small hand-built cases for the rules that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlens.operators import detect as det
from ledgerlens.operators import drilldown as dd
from ledgerlens.operators import metrics as me
from ledgerlens.operators import report as rp
from ledgerlens.spec import ANOMALY_COLUMNS, PAYMENTS_SCHEMA

UTC = dt.timezone.utc


def _payments(spark, rows):
    full = []
    for r in rows:
        base = dict(
            transaction_id=None, timestamp=None, merchant_category="retail", amount=None, payment_method="card",
            card_network="visa", region="west", merchant_size="smb", processing_latency_ms=None, status="success",
            decline_reason=None, merchant_id="mch_0000000001", received_at=dt.datetime(2026, 1, 1, tzinfo=UTC),
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in PAYMENTS_SCHEMA.fields))
    return spark.createDataFrame(full, PAYMENTS_SCHEMA)


def _ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


@pytest.fixture(scope="module")
def aggregation_case(spark):
    # One duplicate id, a null key, a failed payment and a midnight boundary.
    return _payments(
        spark,
        [
            dict(transaction_id="t1", timestamp=_ts(2024, 3, 15, 9), amount=10.0, processing_latency_ms=100),
            dict(transaction_id="t2", timestamp=_ts(2024, 3, 15, 10), amount=20.0, processing_latency_ms=101, status="declined"),
            dict(transaction_id="t2", timestamp=_ts(2024, 3, 15, 23, 59, 59), amount=30.0, processing_latency_ms=101, status="declined"),
            dict(transaction_id="t3", timestamp=_ts(2024, 3, 15, 12), amount=40.0, processing_latency_ms=900, status="failed",
                 payment_method="ach", card_network=None),
            dict(transaction_id="t4", timestamp=_ts(2024, 3, 16, 0, 0, 0), amount=50.0, processing_latency_ms=200),
        ],
    )


def test_daily_cells(aggregation_case):
    rows = {
        (r["transaction_date"], r["card_network"]): r
        for r in me.daily_metrics(aggregation_case).collect()
    }
    visa = rows[(dt.date(2024, 3, 15), "visa")]
    assert (visa.transaction_count, visa.average_latency_ms, visa.successful_transactions, visa.declined_transactions) == (2, 100.67, 1, 2)
    assert (visa.total_amount, visa.average_amount, visa.success_rate, visa.decline_rate) == (60.0, 20.0, 0.5, 1.0)
    assert visa.transaction_month == dt.datetime(2024, 3, 1) and visa.transaction_year == dt.datetime(2024, 1, 1)
    ach = rows[(dt.date(2024, 3, 15), None)]
    assert (ach.transaction_count, ach.average_latency_ms, ach.successful_transactions, ach.declined_transactions) == (1, 900.0, 0, 0)
    assert (ach.success_rate, ach.decline_rate) == (0.0, 0.0)
    nxt = rows[(dt.date(2024, 3, 16), "visa")]
    assert (nxt.transaction_count, nxt.average_latency_ms, nxt.success_rate) == (1, 200.0, 1.0)
    assert len(rows) == 3


def test_total_level_uses_unweighted_cell_means(aggregation_case):
    series = det.level_rollup(me.payment_cells(aggregation_case)).where(
        (F.col("level") == "daily_total") & (F.col("transaction_date") == dt.date(2024, 3, 15))
    ).collect()
    (row,) = series
    assert row.avg_decline_rate == 0.5
    assert row.avg_latency == pytest.approx(500.335)
    assert (row.total_transactions, row.total_volume) == (3, 100.0)


def test_half_up_rounding_is_exact(spark):
    # 4027 / 40 = 100.675 exactly: halves go up.
    df = spark.createDataFrame([(4027, 40), (-4027, 40), (1, 3), (5, 0)], "n long, d long")
    from ledgerlens.functions import round_ratio_half_up

    got = [r[0] for r in df.select(round_ratio_half_up("n", "d", 2)).collect()]
    assert got == [100.68, -100.68, 0.33, None]


def _series(spark, values, step_days=1):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i * step_days), "s", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "transaction_date date, series string, m double")


def _scores(spark, values, step_days=1):
    scored = det.score_series(_series(spark, values, step_days), ["series"], ["m"], "transaction_date", 30)
    return [r.zscore for r in scored.orderBy("transaction_date").collect()]


@pytest.mark.parametrize(
    "values, step, expected",
    [
        ([10, 12, 20], 1, [None, None, 6.363961]),
        ([10, 12, 2], 1, [None, None, -6.363961]),
        ([10, 12, 20], 100, [None, None, 6.363961]),
        ([9, 10, 11, 13], 1, [None, None, 2.121320, 3.0]),
        ([5, 5, 5, 500], 1, [None, None, None, None]),
    ],
)
def test_trailing_scores(spark, values, step, expected):
    got = _scores(spark, values, step)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def test_a_shift_hides_itself(spark):
    got = _scores(spark, [99, 101] * 15 + [200] * 4)
    assert got[-4:] == pytest.approx([98.319208, 5.286731, 3.676012, 2.948103], abs=1e-6)
    flagged = [abs(z) > 3 for z in got if z is not None]
    assert flagged[-4:] == [True, True, True, False]


def test_baseline_is_thirty_points(spark):
    left = _scores(spark, [1000] + [99, 101] * 15 + [110])
    assert left[-1] == pytest.approx(9.831921, abs=1e-6)
    inside = _scores(spark, [1000] + ([99, 101] * 15)[:29] + [110])
    assert inside[-1] == pytest.approx(-0.121506, abs=1e-6)


def test_later_rows_never_change_earlier_scores(spark):
    values = [3, 5, 4, 8, 2, 9, 1, 7]
    short = _scores(spark, values)
    longer = _scores(spark, values + [100, 200])
    assert longer[: len(short)] == short


def test_scores_survive_positive_rescaling(spark):
    values = [3, 5, 4, 8, 2, 9, 1, 7, 30]
    a = _scores(spark, values)
    b = _scores(spark, [2.5 * v + 7 for v in values])
    for x, y in zip(a, b):
        assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9)


def _anomalies(spark, rows):
    return spark.createDataFrame(
        [Row(**dict(zip(ANOMALY_COLUMNS, r))) for r in rows],
        "transaction_date date, level string, dimension string, dimension_value string, metric string, "
        "metric_value double, expected_value double, zscore double",
    )


@pytest.fixture(scope="module")
def drill_case(spark):
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    return _anomalies(
        spark,
        [
            (d1, "daily_total", "none", "all", "avg_latency", 600.0, 400.0, 5.0),
            (d1, "daily_payment_method", "payment_method", "ach", "avg_latency", 2000.0, 1000.0, 9.0),
            (d1, "daily_card_network", "card_network", "", "avg_latency", 1500.0, 1000.0, 7.0),
            (d1, "daily_region", "region", "west", "avg_latency", 100.0, 400.0, -12.0),
            (d1, "daily_region", "region", "south", "total_volume", 9.0, 1.0, 4.0),
            (d2, "daily_total", "none", "all", "total_volume", 1234.5, 2000.0, -3.5),
        ],
    )


def test_drilldown_pairs_and_order(drill_case):
    rows = dd.drilldown(drill_case).collect()
    assert [(r.dimension_value, r.dimension_zscore, r.daily_zscore) for r in rows] == [
        ("ach", 9.0, 5.0),
        ("non-card", 7.0, 5.0),
        ("west", -12.0, 5.0),
    ]


def test_breakdown_rank_and_coverage(drill_case):
    ranked = dd.anomaly_breakdown(dd.drilldown(drill_case, ordered=False)).orderBy("rank").collect()
    assert [(r.rank, r.dimension_value) for r in ranked] == [(1, "ach"), (2, "non-card"), (3, "west")]
    cover = {r.metric: (r.has_breakdown, r.breakdown_rows) for r in dd.breakdown_coverage(drill_case).collect()}
    assert cover == {"avg_latency": (True, 3), "total_volume": (False, 0)}


def test_watchlist_report_and_lookup(spark, drill_case):
    watch = spark.createDataFrame(
        [(dt.date(2025, 6, 1), "avg_latency", "x"), (dt.date(2025, 6, 1), "avg_latency", "x"),
         (dt.date(2025, 6, 2), "Avg_Latency ", None)],
        "watch_date date, metric string, note string",
    )
    report = rp.anomaly_report(drill_case, watch).collect()
    assert [(r.anomaly_key, r.value_text, r.zscore_text, r.breakdown_rows) for r in report] == [
        ("2025-06-01 | avg_latency", "600.00", "5.00", 3)
    ]
    status = {(r.watch_date, r.metric): (r.found, r.breakdown_rows) for r in rp.watchlist_status(drill_case, watch).collect()}
    assert status == {(dt.date(2025, 6, 1), "avg_latency"): (True, 3), (dt.date(2025, 6, 2), "Avg_Latency "): (False, 0)}
    assert rp.anomaly_lookup(drill_case, "2025-06-01 | avg_latency").count() == 1
    assert rp.anomaly_lookup(drill_case, "2025-06-01 avg_latency").count() == 0
    assert rp.anomaly_lookup(drill_case, "2025-13-01 | avg_latency").count() == 0
    keys = rp.anomaly_keys(drill_case).collect()
    assert {(k.anomaly_key, k.transaction_date, k.metric) for k in keys} == {
        ("2025-06-01 | avg_latency", dt.date(2025, 6, 1), "avg_latency"),
        ("2025-06-02 | total_volume", dt.date(2025, 6, 2), "total_volume"),
    }


def test_display_text(spark):
    df = spark.createDataFrame(
        [("avg_decline_rate", 0.0835), ("total_transactions", 13698.0), ("total_volume", 1234.5),
         ("total_transactions", -1234567.0), ("avg_latency", -2.0)],
        "metric string, v double",
    )
    from ledgerlens.functions import format_metric_value

    got = [r[0] for r in df.select(format_metric_value("metric", "v")).collect()]
    assert got == ["8.35%", "13,698", "1234.50", "-1,234,567", "-2.00"]


def test_one_level_with_two_columns_keeps_members_apart(spark):
    # ('a', NULL) and (NULL, 'a') share the label "a" but are separate series.
    rows = []
    for i in range(40):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        for region, method, n in (("a", None, 10 + (i % 2)), (None, "a", 50 + (i % 3))):
            rows.append((day, region, "retail", "smb", method, None, n, 100.0, 0.0, n * 1.0))
    cells = spark.createDataFrame(
        rows,
        "transaction_date date, region string, merchant_category string, merchant_size string, "
        "payment_method string, card_network string, transaction_count long, average_latency_ms double, "
        "decline_rate double, total_amount double",
    )
    from ledgerlens.spec import Level

    scored = det.score_levels(
        cells, det.DetectionSpec(levels=(Level("pair", ("region", "payment_method")),))
    ).where(F.col("metric") == "total_transactions")
    means = {(r.region, r.payment_method): r.expected_value for r in scored.where(F.col("transaction_date") == dt.date(2024, 2, 9)).collect()}
    assert means[("a", None)] < 12 and means[(None, "a")] > 49
