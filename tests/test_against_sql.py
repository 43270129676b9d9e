"""Each job against the SQL that states its result, run by DuckDB over the same tables."""

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans import jobs_sql as q
from tests.compare import assert_same_rows, duck

CASES = {
    "daily_metrics": q.DAILY_METRICS_SQL,
    "merchant_daily_metrics": q.MERCHANT_DAILY_METRICS_SQL,
    "count_payments": q.COUNT_PAYMENTS_SQL,
    "level_rollup": q.LEVEL_ROLLUP_SQL,
    "anomaly_scores": q.ANOMALY_SCORES_SQL,
    "anomalies_all_levels": q.ANOMALIES_ALL_LEVELS_SQL,
    "anomalies_custom_settings": q.ANOMALIES_CUSTOM_SETTINGS_SQL,
    "anomalies_one_level": q.ANOMALIES_ONE_LEVEL_SQL,
    "pooled_rate_anomalies": q.POOLED_RATE_ANOMALIES_SQL,
    "combine_anomaly_runs": q.COMBINE_ANOMALY_RUNS_SQL,
    "drilldown": q.DRILLDOWN_SQL,
    "pooled_drilldown": q.POOLED_DRILLDOWN_SQL,
    "hourly_drilldown": q.HOURLY_DRILLDOWN_SQL,
    "anomaly_drivers": q.ANOMALY_DRIVERS_SQL,
    "anomaly_episodes": q.ANOMALY_EPISODES_SQL,
    "anomaly_root_causes": q.ANOMALY_ROOT_CAUSES_SQL,
    "calendar_summary": q.CALENDAR_SUMMARY_SQL,
    "compare_detection_settings": q.COMPARE_DETECTION_SETTINGS_SQL,
    "repeated_charges": q.REPEATED_CHARGES_SQL,
    "decline_reason_shifts": q.DECLINE_REASON_SHIFTS_SQL,
    "investigation_report": q.INVESTIGATION_REPORT_SQL,
    "prepare_payments": q.PREPARE_PAYMENTS_SQL,
    "breakdown_coverage": q.BREAKDOWN_COVERAGE_SQL,
    "anomaly_breakdown": q.ANOMALY_BREAKDOWN_SQL,
    "watchlist_anomalies": q.WATCHLIST_ANOMALIES_SQL,
    "watchlist_status": q.WATCHLIST_STATUS_SQL,
    "anomaly_keys": q.ANOMALY_KEYS_SQL,
    "anomaly_lookup": q.ANOMALY_LOOKUP_SQL,
    "cell_anomalies": q.CELL_ANOMALIES_SQL,
    "region_method_anomalies": q.REGION_METHOD_ANOMALIES_SQL,
    "merchant_anomalies": q.MERCHANT_ANOMALIES_SQL,
    "merchant_drilldown": q.MERCHANT_DRILLDOWN_SQL,
    "hourly_anomalies": q.HOURLY_ANOMALIES_SQL,
    "calendar_day_anomalies": q.CALENDAR_DAY_ANOMALIES_SQL,
    "event_hourly_anomalies": q.EVENT_HOURLY_ANOMALIES_SQL,
    "flagged_points": q.FLAGGED_POINTS_SQL,
    "validate_payments": q.VALIDATE_PAYMENTS_SQL,
    "quarantine_summary": q.QUARANTINE_SUMMARY_SQL,
    "deduplicate_payments": q.DEDUPLICATE_PAYMENTS_SQL,
    "late_arrivals_daily": q.LATE_ARRIVALS_DAILY_SQL,
    "late_row_flag_changes": q.LATE_ROW_FLAG_CHANGES_SQL,
    "incident_slice_counts": q.INCIDENT_SLICE_COUNTS_SQL,
    "partition_payments_by_month": q.PARTITION_PAYMENTS_BY_MONTH_SQL,
    "daily_anomaly_run": q.DRILLDOWN_SQL,
    "backfill_daily_metrics": q.DAILY_METRICS_SQL,
    "daily_metrics_merge": q.DAILY_METRICS_SQL,
    "anomalies_merge": q.ANOMALIES_ALL_LEVELS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, duck(CASES[name], data_dir))
