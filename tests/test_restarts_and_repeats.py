"""What a stopped and repeated write leaves behind, and identical rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import detect as det
from ledgerlens.operators import explain as ex
from ledgerlens.operators import incidents as inc
from ledgerlens.operators.metrics import daily_metrics
from ledgerlens.plans import batch, jobs
from ledgerlens.session import recommended_conf
from ledgerlens.sources import outdated_versions, publish, read_payments, read_published, table_path, write_table
from ledgerlens.streaming import payments as sp
from ledgerlens.streaming.storage import merge_batches, read_dated_batches
from tests.compare import assert_same_rows


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_identical_rows_get_ids_and_draws_of_their_own(spark, small):
    one = read_payments(spark, table_path(small, "payments")).where("card_network = 'visa'").limit(1)
    row = one.withColumn("timestamp", F.lit(dt.datetime(2024, 12, 3, tzinfo=dt.timezone.utc)))
    same = row.select(*row.columns, F.explode(F.sequence(F.lit(1), F.lit(400)))).select(*row.columns)
    span = inc.CalendarSpan((2024,), 12, 1, 14)
    for parts in (1, 7):
        copied = inc.inject_copies(same.repartition(parts), span, {}, 3.0)
        old = row.first().transaction_id
        new = [r.transaction_id for r in copied.collect() if r.transaction_id != old]
        assert copied.count() == 1200 and len(new) == len(set(new)) == 800
        declined = inc.inject_outage(same.repartition(parts), span, {}, value="out", probability=0.5).where("status = 'out'").count()
        assert 140 < declined < 260


def test_plans_with_nulls(spark, odd):
    payments = jobs.payments(spark, odd)
    assert jobs.plant_incidents(spark, odd).count() >= payments.count()
    span = inc.CalendarSpan((2024, 2025), 1, 1, 366)
    assert inc.inject_copies(payments, span, {}, None).count() == payments.count()
    assert inc.inject_scale(payments, span, {}, factor=None).where(inc.in_span(span) & F.col("processing_latency_ms").isNotNull()).count() == 0


def test_presets_are_the_planned_incidents(spark, small):
    planned = inc.load_plans(jobs.incident_plans(spark, small).where("incident_id <= 104"))
    given = lambda p: (p.incident_id, p.kind, p.span, {k: v for k, v in p.labels.items() if v}, p.target_column, p.new_value, p.probability, p.factor)
    assert [given(p) for p in planned] == [given(p) for p in inc.PRESET_PLANS]


def test_full_write_leaves_no_old_partition(spark, tmp_path):
    path, key = str(tmp_path / "t"), "spark.sql.sources.partitionOverwriteMode"
    assert key not in recommended_conf(1 << 40, 100)
    spark.conf.set(key, "dynamic")
    try:
        for rows in ([(1, "a"), (2, "b")], [(3, "b")]):
            write_table(spark.createDataFrame(rows, "n int, part string"), path, partition_by=("part",))
    finally:
        spark.conf.unset(key)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "b")]


def test_replayed_batch_publishes_the_same_alerts(spark, small, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    payments = read_payments(spark, table_path(small, "payments"))
    for k, part in enumerate((payments.where("received_at < '2025-06-01'"), payments.where("received_at >= '2025-06-01'"))):
        part.coalesce(1).write.mode("append").parquet(landing)
        current = sp.anomaly_alerts_stream(spark, landing, out, progress)
    log = sorted(map(str, sp.read_alert_log(spark, out).collect()))
    flags = sorted(map(str, current.collect()))
    # the stream stopped after the batch's tables were written but before that was recorded
    shutil.rmtree(f"{progress}/commits")
    os.mkdir(f"{progress}/commits")
    again = sp.anomaly_alerts_stream(spark, landing, out, progress)
    assert sorted(map(str, again.collect())) == flags
    assert sorted(map(str, sp.read_alert_log(spark, out).collect())) == log


def test_stopped_write_leaves_the_version_before(spark, tmp_path):
    path = str(tmp_path / "t")
    assert read_published(spark, path) is None
    publish(spark.range(3), path)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error("stopped for the test")).alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        publish(broken, path)
    os.makedirs(f"{path}/version=7/_temporary")  # as a killed job leaves it
    assert read_published(spark, path).count() == 3
    publish(read_published(spark, path).where("id > 0"), path)
    assert read_published(spark, path).count() == 2


def test_stopped_merge_keeps_all_dates(spark, small, tmp_path, monkeypatch):
    payments, cutoff = jobs.payments(spark, small), dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc)
    cells, flags = batch.build_stored_tables(spark, payments, str(tmp_path), cutoff)
    rows = lambda path: sorted(map(str, read_published(spark, path).collect()))
    before = rows(cells), rows(flags)

    def stopped(df, path, partition_by=()):
        os.makedirs(f"{path}/version=2/event_month=2025-12-01")
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(batch, "publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            batch.anomalies_merge(spark, payments, cells, flags, cutoff)
    assert (rows(cells), rows(flags)) == before
    merged = batch.anomalies_merge(spark, payments, cells, flags, cutoff)
    assert sorted(map(str, merged.collect())) == sorted(map(str, jobs.anomalies(spark, small).collect()))


def test_months_prune_the_scan(spark, small, tmp_path):
    path = str(tmp_path / "months")
    batch.partition_payments_by_month(spark, table_path(small, "payments"), path)
    laid_out = spark.read.parquet(path)
    dates = [dt.date(2025, 3, 31), dt.date(2025, 4, 1), None]
    found = batch.rows_of_dates(laid_out, dates)
    assert {f.split("event_month=")[1].split("/")[0] for f in laid_out.inputFiles()} > {"2025-03-01", "2025-04-01"}
    assert "PartitionFilters: [(event_month" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == batch.rows_of_dates(jobs.payments(spark, small), dates).count() > 0
    per_month = [f.rsplit("/", 1)[0] for f in laid_out.inputFiles()]
    assert len(per_month) == len(set(per_month))


def test_reports_from_stored_results(spark, sf001, tmp_path):
    results = str(tmp_path)
    batch.daily_anomaly_run(spark, table_path(sf001, "payments"), results)
    for job in (jobs.anomaly_report, jobs.watchlist_status, jobs.anomaly_lookup, jobs.anomaly_keys, jobs.breakdown_coverage, jobs.explanation_prompts):
        stored = job(spark, sf001, results=results)
        assert "payments.parquet" not in " ".join(stored.inputFiles())
        assert sorted(map(str, stored.collect())) == sorted(map(str, job(spark, sf001).collect()))


def test_later_file_without_a_column_is_rejected(spark, small, tmp_path):
    landing, clean, bad, progress = (str(tmp_path / n) for n in ("landing dir", "clean", "bad", "progress"))
    payments = read_payments(spark, table_path(small, "payments")).limit(50)
    payments.coalesce(1).write.parquet(landing)
    valid = sp.validate_stream(spark, landing, clean, bad, progress).count()
    payments.drop("amount").coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="amount"):
        sp.validate_stream(spark, landing, clean, bad, progress)
    assert spark.read.parquet(clean).count() == valid > 0


def test_hours_are_those_stored(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2024-03-10 02:30:15.5' as ts")
        assert times.select(det._stored_hour("ts").cast("string")).first()[0] == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_recorded_replies(spark):
    # replies made up for the test
    day = dt.date(2025, 1, 2)
    answer = '{"content": [{"type": "text", "text": "%s"}]}'
    replies = [(1, "a", 429, "{}"), (2, "a", 200, answer % " "), (3, "a", 200, answer % "first"), (4, "a", 200, answer % "second"), (5, "b", 200, '{"content": [{"ty'), (6, "c", 503, "{}"), (7, "c", None, None)]
    replies = spark.createDataFrame([(i, day, m, s, b) for i, m, s, b in replies], "reply_id bigint, transaction_date date, metric string, http_status int, body string")
    prompts = spark.createDataFrame([(day, m, 4.0, "?") for m in "abcd"], "transaction_date date, metric string, daily_zscore double, prompt string")
    found = {r.metric: (r.hypothesis, r.error) for r in ex.explain_with_replies(prompts, replies).collect()}
    assert found == {"a": ("first", None), "b": (None, "no text in the answer"), "c": (None, "timed out"), "d": (None, "no reply")}


def test_outdated_versions(spark, tmp_path):
    path = str(tmp_path / "table")
    none, day = dt.timedelta(0), dt.timedelta(days=1)
    assert outdated_versions(spark, path, none) == []
    for n in range(3):
        publish(spark.range(n), path)
    os.makedirs(f"{path}/version=4/_temporary")  # as a killed job leaves it
    assert outdated_versions(spark, path, none) == [f"{path}/version={n}" for n in (1, 2)]
    assert outdated_versions(spark, path, none, keep=2) == [f"{path}/version=1"]
    assert outdated_versions(spark, path, day) == []
    publish(spark.range(9), path)
    assert outdated_versions(spark, path, none) == [f"{path}/version={n}" for n in (1, 2, 3, 4)]
    os.utime(f"{path}/version=2/_SUCCESS", (0, 0))
    assert outdated_versions(spark, path, day) == [f"{path}/version=1"]
    assert read_published(spark, path).count() == 9


def test_streams_go_on_from_merged_batches(spark, small, tmp_path):
    landing, metrics, firsts = (str(tmp_path / name) for name in ("landing", "metrics", "firsts"))
    rows = read_payments(spark, table_path(small, "payments")).where("timestamp is null or date(timestamp) between '2025-12-01' and '2025-12-08'").cache()

    def arrive(part):
        rows.where(F.pmod(F.xxhash64("transaction_id", "received_at"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(landing)

    def run():
        cells = sp.daily_metrics_stream(spark, landing, metrics, f"{metrics}-progress", 1)
        return cells, sp.deduplicate_stream(spark, landing, firsts, f"{firsts}-progress", 1)

    for part in range(3):
        arrive(part)
        run()
    before = read_dated_batches(spark, f"{metrics}/raw").collect()
    earlier_reader = read_dated_batches(spark, f"{metrics}/raw")
    os.makedirs(f"{metrics}/raw_merged/upto=2/_temporary")  # as a killed merge leaves it
    for table in (f"{metrics}/raw", firsts, f"{metrics}/raw"):
        merge_batches(spark, table)
    assert sorted(map(str, read_dated_batches(spark, f"{metrics}/raw").collect())) == sorted(map(str, before))
    assert earlier_reader.count() == len(before)
    outdated = sp.outdated_stream_folders(spark, metrics, dt.timedelta(0))
    assert outdated == [f"{metrics}/raw/batch=0", f"{metrics}/raw/batch=1", f"{metrics}/daily_metrics/version=1", f"{metrics}/daily_metrics/version=2"]
    assert sp.outdated_stream_folders(spark, metrics, dt.timedelta(days=1)) == []
    for folder in outdated:
        shutil.rmtree(folder)

    arrive(3)
    cells, first_deliveries = run()
    assert_same_rows(cells, daily_metrics(rows).toPandas())
    key = [c for c in rows.columns if c != "received_at"]
    assert first_deliveries.count() == first_deliveries.select(*key).distinct().count() == rows.select(*key).distinct().count()
