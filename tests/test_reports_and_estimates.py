"""Reports, explanation text and approximate counts on the shared tables."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.explain import PROMPT_TEMPLATE
from ledgerlens.plans import jobs
from ledgerlens.plans import jobs_sql as q
from tests.compare import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name, sql",
    [
        ("format_anomaly_values", q.FORMAT_ANOMALY_VALUES_SQL),
        ("anomaly_report", q.ANOMALY_REPORT_SQL),
        ("planted_incident_recall", q.PLANTED_INCIDENT_RECALL_SQL),
        ("inject_latency", q.INJECT_LATENCY_SQL),
        ("breakdown_text", q.BREAKDOWN_TEXT_SQL),
        ("explanation_prompts", q.explanation_prompts_sql(PROMPT_TEMPLATE)),
    ],
)
def test_report_jobs_match_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, d), duck(sql, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_breakdown_text_and_prompts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = duck(q.BREAKDOWN_COUNTS_SQL, d)
    text = jobs.breakdown_text(spark, d)
    assert_same_rows(
        text.select("transaction_date", "metric", "daily_zscore", F.col("entries").cast("long").alias("breakdown_rows")),
        expected,
    )
    ranked = {}
    for r in jobs.anomaly_breakdown(spark, d).collect():
        ranked.setdefault((r.transaction_date, r.metric), []).append(r)
    for row in text.collect():
        lines = row.breakdown.split("\n")
        assert len(lines) == row.entries
        segs = sorted(ranked[(row.transaction_date, row.metric)], key=lambda r: r.rank)
        for line, seg in zip(lines, segs):
            assert line == f"{seg.level} | {seg.dimension_value} | {seg.dimension_zscore:.2f}"
    prompts = jobs.explanation_prompts(spark, d)
    assert_same_rows(prompts.drop("prompt"), expected)
    for p in prompts.collect():
        assert p.transaction_date.strftime("%Y-%m-%d") in p.prompt
        assert p.metric in p.prompt and f"{p.daily_zscore:.2f}" in p.prompt and " 3 " in p.prompt
        assert p.prompt.count("\n") >= p.breakdown_rows


def _relative_errors(spark, approx, exact, key, est_col, exact_col):
    joined = approx.alias("a").join(exact.alias("e"), [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in key])
    rows = joined.select(F.col(f"a.{est_col}").alias("est"), F.col(f"e.{exact_col}").alias("exact")).collect()
    assert len(rows) == exact.count() == approx.count()
    errs = []
    for r in rows:
        if r.exact == 0:
            assert r.est == 0
        else:
            errs.append((r.est - r.exact) / r.exact)
    return errs


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_approx_daily_metrics_within_stated_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    key = ["transaction_date", "region", "merchant_category", "merchant_size", "payment_method", "card_network"]
    approx, exact = jobs.approx_daily_metrics(spark, d), jobs.daily_metrics(spark, d)
    errs = _relative_errors(spark, approx, exact, key, "transaction_count", "transaction_count")
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05
    assert max(abs(e) for e in errs) <= 0.20
    same = [c for c in exact.columns if c not in ("transaction_count", "success_rate", "decline_rate")]
    assert_same_rows(approx.select(*same), exact.select(*same).toPandas())


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_approx_merchant_metrics_within_stated_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    approx = jobs.approx_merchant_metrics(spark, d)
    exact = jobs.merchant_daily_metrics(spark, d)
    errs = _relative_errors(spark, approx, exact, ["transaction_date", "merchant_id"], "approx_transactions", "transaction_count")
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05
    assert max(abs(e) for e in errs) <= 0.20
    rows = duck(
        "SELECT CAST(timezone('UTC', \"timestamp\") AS DATE) AS transaction_date, merchant_id, "
        "CAST(COUNT(*) AS BIGINT) AS payment_rows, SUM(amount) AS total_amount FROM payments GROUP BY ALL",
        d,
    )
    assert_same_rows(approx.select("transaction_date", "merchant_id", "payment_rows", "total_amount"), rows)


def test_breakdown_for_one_anomaly_equals_its_slice_of_all(spark, data_root):
    from ledgerlens.operators import drilldown as dd

    d = f"{data_root}/sf0.01"
    drill = dd.drilldown(jobs.anomalies(spark, d), ordered=False)
    everything = dd.anomaly_breakdown(drill)
    first = everything.orderBy("transaction_date", "metric").first()
    one = dd.anomaly_breakdown(drill, first.transaction_date, first.metric)
    same = everything.where((F.col("transaction_date") == first.transaction_date) & (F.col("metric") == first.metric))
    assert sorted(one.collect()) == sorted(same.collect())
    assert [r["rank"] for r in one.orderBy("rank").collect()] == list(range(1, one.count() + 1))


def test_late_arrivals_with_grace_match_brute_force(spark, data_root):
    import pandas as pd

    from ledgerlens.operators.lateness import late_arrivals_daily

    d = f"{data_root}/odd"
    grace = 6 * 3600
    got = {r.transaction_date: (r.total_rows, r.late_rows, r.max_delay_seconds)
           for r in late_arrivals_daily(jobs.payments(spark, d), grace).collect()}
    pdf = pd.read_parquet(f"{d}/payments.parquet", columns=["timestamp", "received_at"]).dropna(subset=["timestamp"])
    ts = pdf["timestamp"].dt.tz_convert("UTC")
    rec = pdf["received_at"].dt.tz_convert("UTC")
    day = ts.dt.floor("D")
    closes = day + pd.Timedelta(days=1) + pd.Timedelta(seconds=grace)
    delay = (rec - ts) // pd.Timedelta(microseconds=1)
    frame = pd.DataFrame({"day": day.dt.date, "late": rec > closes, "delay": delay})
    expected = {
        k: (len(g), int(g["late"].sum()), int(g["delay"].max() // 1_000_000))
        for k, g in frame.groupby("day")
    }
    assert got == expected
