"""Table-writing runs: reruns, restarts, merges, streams and plan shape."""

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import detect as det
from ledgerlens.operators import metrics as me
from ledgerlens.plans import batch, jobs
from ledgerlens.sources import read_published, table_path
from ledgerlens.spec import PAYMENTS_SCHEMA
from ledgerlens.streaming import payments as sp

CUTOFF = dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple((v is None, "" if v is None else v) for v in r) for r in df.collect()))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_daily_run_rerun_gives_equal_tables(spark, small, tmp_path):
    out = str(tmp_path / "run")
    src = table_path(small, "payments")
    first = _rows(batch.daily_anomaly_run(spark, src, out))
    tables = {t: _rows(read_published(spark, f"{out}/{t}")) for t in ("daily_metrics", "anomalies", "drilldown")}
    second = _rows(batch.daily_anomaly_run(spark, src, out))
    assert first == second
    for t, rows in tables.items():
        assert _rows(read_published(spark, f"{out}/{t}")) == rows
    assert first == _rows(jobs.drilldown(spark, small))


def test_backfill_restarts_where_it_stopped(spark, small, tmp_path):
    out = str(tmp_path / "backfill" / "daily_metrics")
    src = table_path(small, "payments")
    done = []

    def stop_after_three(unit):
        done.append(unit)
        if len(done) == 3:
            raise KeyboardInterrupt("stopped for the test")

    with pytest.raises(KeyboardInterrupt):
        batch.backfill_daily_metrics(spark, src, out, on_unit_done=stop_after_three)
    resumed = []
    final = batch.backfill_daily_metrics(spark, src, out, on_unit_done=resumed.append)
    assert not set(done) & set(resumed)
    assert _rows(final) == _rows(jobs.daily_metrics(spark, small))


def test_merges_equal_full_recompute_and_are_idempotent(spark, small, tmp_path):
    payments = jobs.payments(spark, small)
    cells_path, anomalies_path = batch.build_stored_tables(spark, payments, str(tmp_path / "m"), CUTOFF)
    before_cut = _rows(batch.read_daily_metrics(spark, cells_path))
    merged = _rows(batch.anomalies_merge(spark, payments, cells_path, anomalies_path, CUTOFF))
    assert merged == _rows(jobs.anomalies_all_levels(spark, small))
    assert _rows(batch.read_daily_metrics(spark, cells_path)) == _rows(jobs.daily_metrics(spark, small))
    assert before_cut != _rows(batch.read_daily_metrics(spark, cells_path))
    again = _rows(batch.anomalies_merge(spark, payments, cells_path, anomalies_path, CUTOFF))
    assert again == merged


def test_month_layout_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "months")
    back = batch.partition_payments_by_month(spark, table_path(small, "payments"), out)
    assert _rows(back.drop("event_month")) == _rows(jobs.payments(spark, small))
    assert any(p.endswith("event_month=__HIVE_DEFAULT_PARTITION__") for p in glob.glob(f"{out}/*")) == (
        jobs.payments(spark, small).where(F.col("timestamp").isNull()).count() > 0
    )


def _stage(spark, small, folder, parts=4):
    rows = spark.read.parquet(table_path(small, "payments"))
    rows.repartitionByRange(parts, "received_at").sortWithinPartitions("received_at").write.parquet(folder)
    files = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    for i, f in enumerate(files):
        os.utime(f, (1_600_000_000 + 60 * i, 1_600_000_000 + 60 * i))
    return files


def test_stream_ingest_resumes_without_loss_or_repeats(spark, small, tmp_path):
    staged = str(tmp_path / "staged")
    files = _stage(spark, small, staged)
    landing = tmp_path / "landing"
    landing.mkdir()
    for f in files[:2]:
        shutil.copy2(f, landing)
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    sp.ingest_payments(spark, str(landing), table, ckpt, files_per_batch=1)
    for f in files[2:]:
        shutil.copy2(f, landing)
    out = sp.ingest_payments(spark, str(landing), table, ckpt, files_per_batch=1)
    assert _rows(out) == _rows(jobs.payments(spark, small))


def test_stream_daily_metrics_survive_a_failed_batch(spark, small, tmp_path):
    staged = str(tmp_path / "staged")
    _stage(spark, small, staged)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    seen = []

    def fail_once(cells, batch_id, dates):
        seen.append(batch_id)
        if batch_id == 1 and seen.count(1) == 1:
            raise RuntimeError("executor lost, made up for the test")

    with pytest.raises(Exception):
        sp.daily_metrics_stream(spark, staged, out, ckpt, 1, on_batch=fail_once)
    final = sp.daily_metrics_stream(spark, staged, out, ckpt, 1, on_batch=fail_once)
    assert seen.count(1) == 2
    assert _rows(final) == _rows(jobs.daily_metrics(spark, small))


def test_stream_batch_with_late_rows_of_many_dates_writes_few_files(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # made up for the test: every file brings rows of the same 59 days
    times = spark.range(0, 59 * 8, 1, 4).select(F.timestamp_seconds(F.lit(1_735_689_600) + F.floor(F.col("id") % 59) * 86_400).alias("timestamp"), "id")
    rows = times.select(*[
        F.col("timestamp") if f.name in ("timestamp", "received_at") else F.col("id").cast(f.dataType).alias(f.name) for f in PAYMENTS_SCHEMA
    ]).toDF(*PAYMENTS_SCHEMA.fieldNames())
    rows.write.parquet(landing)
    cells = sp.daily_metrics_stream(spark, landing, out, str(tmp_path / "progress"))
    assert _rows(cells) == _rows(me.daily_metrics(rows))
    assert cells.select("transaction_date").distinct().count() == 59
    assert len(glob.glob(f"{out}/raw/batch=0/*/*.parquet")) <= 4 * 2  # files that arrived, months


def test_stream_stores_ids_and_times_without_dictionaries(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # made up for the test: ids and times repeat, so that dictionaries of them would be kept
    values = spark.range(0, 400, 1, 1).select((F.col("id") % 40).alias("id"))
    rows = values.select(*[
        (F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id")) if f.name in ("timestamp", "received_at") else F.col("id").cast(f.dataType)).alias(f.name)
        for f in PAYMENTS_SCHEMA
    ])
    rows.write.parquet(landing)
    cells = sp.daily_metrics_stream(spark, landing, out, str(tmp_path / "progress"))
    assert _rows(cells) == _rows(me.daily_metrics(rows))
    (stored,) = glob.glob(f"{out}/raw/batch=0/*/*.parquet")
    columns = pq.ParquetFile(stored).metadata.row_group(0).to_dict()["columns"]
    assert {c["path_in_schema"] for c in columns if not c["has_dictionary_page"]} >= {"transaction_id", "timestamp", "received_at"}
    assert any(c["has_dictionary_page"] for c in columns if c["path_in_schema"] == "region")


def test_stream_dedupe_equals_batch(spark, small, tmp_path):
    staged = str(tmp_path / "staged")
    _stage(spark, small, staged)
    out = sp.deduplicate_stream(spark, staged, str(tmp_path / "o"), str(tmp_path / "c"), 1)
    assert _rows(out) == _rows(jobs.deduplicate_payments(spark, small))


def test_detection_plan_shape(spark, sf001):
    plan = det.anomalies_all_levels(me.payment_cells(jobs.payments(spark, sf001)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Window [") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "decline_reason" not in scan and "received_at" not in scan


def test_cells_do_not_depend_on_partitioning(spark, sf001):
    p = jobs.payments(spark, sf001)
    assert _rows(me.daily_metrics(p.repartition(1))) == _rows(me.daily_metrics(p.repartition(11)))


def test_late_row_flag_changes_at_a_scale_with_changes(spark, data_root):
    from ledgerlens.plans import jobs_sql as q
    from tests.compare import assert_same_rows, duck

    d = os.path.join(data_root, "sf0.1")
    got = jobs.late_row_flag_changes(spark, d)
    assert got.count() > 0
    assert_same_rows(got, duck(q.LATE_ROW_FLAG_CHANGES_SQL, d))


def test_one_pass_before_and_after_cells_equal_two_passes(spark, sf001):
    from ledgerlens.operators.lateness import received_before

    payments = jobs.payments(spark, sf001)
    cut = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    both = me.cells_before_and_after(payments, F.col("received_at") < F.lit(cut))
    cols = list(me.daily_metrics(payments).columns)
    for run, rows in (("after", payments), ("before", received_before(payments, cut))):
        one = me.daily_metrics_from_cells(both.where(F.col("run") == run))
        assert _rows(one.select(*cols)) == _rows(me.daily_metrics(rows))


def test_all_levels_equal_union_of_single_levels(spark, sf001):
    from ledgerlens.spec import DAILY_LEVELS

    cells = me.payment_cells(jobs.payments(spark, sf001))
    together = _rows(det.anomalies_all_levels(cells))
    apart = []
    for level in DAILY_LEVELS:
        apart += _rows(det.anomalies_one_level(cells, level))
    assert together == sorted(apart)


def test_anomalies_do_not_depend_on_partitioning(spark, sf001):
    p = jobs.payments(spark, sf001)
    a = det.anomalies_all_levels(me.payment_cells(p.repartition(2)))
    b = det.anomalies_all_levels(me.payment_cells(p.repartition(13)))
    assert _rows(a) == _rows(b)


def _stage_below_first_exchange(plan: str) -> list[str]:
    lines = plan.splitlines()
    first = max(i for i, line in enumerate(lines) if "Exchange" in line)
    return lines[first:]


def test_big_aggregations_combine_before_shuffling(spark, sf001):
    from ledgerlens.operators import quality as qa

    p = jobs.payments(spark, sf001)
    for df in (me.payment_cells(p), qa.deduplicate_deliveries(p), me.approx_merchant_metrics(p)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        below = "\n".join(_stage_below_first_exchange(plan))
        assert "partial_" in below, plan


def test_hot_merchant_and_hot_id_stay_exact(spark):
    # A made-up table where one merchant and one repeated id carry a third of the rows.
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("t"), F.col("id").cast("string"))).alias("transaction_id"),
        F.lit(dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)).alias("timestamp"),
        F.lit("retail").alias("merchant_category"),
        F.lit(1.25).alias("amount"),
        F.lit("card").alias("payment_method"),
        F.lit("visa").alias("card_network"),
        F.lit("west").alias("region"),
        F.lit("smb").alias("merchant_size"),
        F.lit(100).alias("processing_latency_ms"),
        F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("decline_reason"),
        F.when(F.col("id") % 3 == 0, F.lit("mch_hot")).otherwise(F.lit("mch_other")).alias("merchant_id"),
        F.lit(dt.datetime(2024, 5, 1, 13, tzinfo=dt.timezone.utc)).alias("received_at"),
    ).repartition(16)
    cells = {r.merchant_id: r for r in me.merchant_daily_metrics(rows).collect()}
    assert cells["mch_hot"].transaction_count == 1 and cells["mch_hot"].successful_transactions == 10000
    assert cells["mch_other"].transaction_count == 20000
    assert cells["mch_hot"].total_amount == 12500.0


def test_stream_validate_and_dedupe_resume(spark, small, tmp_path):
    staged = str(tmp_path / "staged")
    files = _stage(spark, small, staged)
    landing = tmp_path / "landing"
    landing.mkdir()
    for f in files[:2]:
        shutil.copy2(f, landing)
    runs = []
    for _ in range(2):
        clean = sp.validate_stream(spark, str(landing), str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "vc"), 1)
        firsts = sp.deduplicate_stream(spark, str(landing), str(tmp_path / "dedupe"), str(tmp_path / "dc"), 1)
        runs.append((clean, firsts))
        for f in files[2:]:
            shutil.copy2(f, landing)
    clean, firsts = runs[-1]
    from ledgerlens.operators import quality as qa

    assert _rows(clean) == _rows(qa.valid_payments(jobs.payments(spark, small)))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).drop("batch")
    assert quarantined.count() + clean.count() == jobs.payments(spark, small).count()
    assert _rows(firsts) == _rows(jobs.deduplicate_payments(spark, small))


def test_stream_validation_caches_no_batch(spark, small, tmp_path, monkeypatch):
    cached = []
    kept = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df.columns) or kept(df, *level))
    _stage(spark, small, str(tmp_path / "landing"))
    clean = sp.validate_stream(spark, *(str(tmp_path / n) for n in ("landing", "clean", "bad", "progress")))
    assert clean.count() > 0 and spark.read.parquet(str(tmp_path / "bad")).count() > 0
    assert cached == []


def test_watermarked_daily_counts_are_bounded_by_exact_counts(spark, small, tmp_path):
    from ledgerlens.operators.lateness import late_arrivals_daily

    staged = str(tmp_path / "staged")
    _stage(spark, small, staged)
    counts = sp.daily_counts_watermarked(spark, staged, str(tmp_path / "o"), str(tmp_path / "c"), "2 days", 1)
    exact = {r.transaction_date: r.total_rows for r in late_arrivals_daily(jobs.payments(spark, small)).collect()}
    emitted = {r.event_date: r.payments for r in counts.collect()}
    assert emitted and len(emitted) == counts.count()
    last = max(exact)
    for day, n in emitted.items():
        assert 0 < n <= exact[day]
        assert day < last
    assert sum(emitted.values()) >= 0.9 * sum(v for d, v in exact.items() if d in emitted)


def test_alert_log_replays_to_the_final_anomalies(spark, small, tmp_path):
    staged = str(tmp_path / "staged")
    _stage(spark, small, staged)
    out = str(tmp_path / "alerts")
    final = sp.anomaly_alerts_stream(spark, staged, out, str(tmp_path / "c"), 1)
    log = sp.read_alert_log(spark, out)
    assert log.select("batch").distinct().count() > 1
    replayed = sp.replay_alert_log(log)
    expected = final.select(*sp.ALERT_KEY, "metric_value", "zscore")
    assert _rows(replayed) == _rows(expected)
    assert _rows(expected) == _rows(jobs.anomalies_all_levels(spark, small).select(*sp.ALERT_KEY, "metric_value", "zscore"))


def test_streams_equal_batch_on_odd_rows(spark, odd, tmp_path):
    staged = str(tmp_path / "staged")
    _stage(spark, odd, staged, parts=3)
    firsts = sp.deduplicate_stream(spark, staged, str(tmp_path / "d"), str(tmp_path / "dc"), 1)
    assert _rows(firsts) == _rows(jobs.deduplicate_payments(spark, odd))
    cells = sp.daily_metrics_stream(spark, staged, str(tmp_path / "m"), str(tmp_path / "mc"), 1)
    assert _rows(cells) == _rows(jobs.daily_metrics(spark, odd))
