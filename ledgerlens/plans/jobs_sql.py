"""What the jobs in jobs.py return, stated as SQL for DuckDB.

Each constant computes the same table as the job of the same name, over the
tables registered as views under their names (payments, watchlist,
incident_plans, events). The tests run both engines on the same files and
compare. Rounding uses integer arithmetic in both engines, so cell values are
identical rather than merely close.
"""

from __future__ import annotations

DIMS = "region, merchant_category, merchant_size, payment_method, card_network"


def _cells(by: str = DIMS, time_expr: str = "CAST(timezone('UTC', \"timestamp\") AS DATE)", time_name: str = "transaction_date") -> str:
    return f"""
raw_cells AS (
  SELECT {time_expr} AS {time_name}, {by},
    COUNT(DISTINCT transaction_id) AS transaction_count,
    CAST(SUM(processing_latency_ms) AS BIGINT) AS latency_sum,
    COUNT(processing_latency_ms) AS latency_count,
    COUNT(*) FILTER (WHERE status = 'success') AS successful_transactions,
    SUM(amount) AS total_amount,
    AVG(amount) AS average_amount,
    COUNT(*) FILTER (WHERE status = 'declined') AS declined_transactions
  FROM payments
  GROUP BY ALL
),
cells AS (
  SELECT *,
    CASE WHEN latency_count > 0 THEN sign(latency_sum) * ((abs(latency_sum) * 200 + latency_count) // (2 * latency_count)) / 100.0 END AS average_latency_ms,
    CASE WHEN transaction_count > 0 THEN ((successful_transactions * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 END AS success_rate,
    CASE WHEN transaction_count > 0 THEN ((declined_transactions * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 END AS decline_rate
  FROM raw_cells
)"""


CELLS_CTE = _cells()

DAILY_METRICS_SQL = f"""
WITH {CELLS_CTE}
SELECT transaction_date, {DIMS},
  CAST(transaction_count AS BIGINT) AS transaction_count,
  average_latency_ms,
  CAST(successful_transactions AS BIGINT) AS successful_transactions,
  total_amount, average_amount,
  CAST(declined_transactions AS BIGINT) AS declined_transactions,
  CAST(date_trunc('year', transaction_date) AS TIMESTAMP) AS transaction_year,
  CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS transaction_month,
  success_rate, decline_rate
FROM cells
"""

MERCHANT_DAILY_METRICS_SQL = f"""
WITH {_cells("merchant_id")}
SELECT transaction_date, merchant_id,
  CAST(transaction_count AS BIGINT) AS transaction_count, average_latency_ms,
  CAST(successful_transactions AS BIGINT) AS successful_transactions,
  CAST(declined_transactions AS BIGINT) AS declined_transactions,
  total_amount, average_amount, success_rate, decline_rate
FROM cells
"""

COUNT_PAYMENTS_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM payments"

# Preset daily levels: (level name, column or None for the total).
_LEVELS = [
    ("daily_total", None),
    ("daily_region", "region"),
    ("daily_payment_method", "payment_method"),
    ("daily_merchant_category", "merchant_category"),
    ("daily_merchant_size", "merchant_size"),
    ("daily_card_network", "card_network"),
]

_CELL_METRIC_EXPRS = (
    "AVG(decline_rate) AS avg_decline_rate, AVG(average_latency_ms) AS avg_latency, "
    "CAST(SUM(transaction_count) AS BIGINT) AS total_transactions, SUM(total_amount) AS total_volume"
)
_POOLED_METRIC_EXPRS = (
    "CAST(SUM(declined_transactions) AS DOUBLE) / NULLIF(SUM(transaction_count), 0) AS pooled_decline_rate, "
    "CAST(SUM(latency_sum) AS DOUBLE) / NULLIF(SUM(latency_count), 0) AS pooled_latency"
)
CELL_METRIC_NAMES = ("avg_decline_rate", "avg_latency", "total_transactions", "total_volume")
POOLED_METRIC_NAMES = ("pooled_decline_rate", "pooled_latency")


def _series(levels=_LEVELS, metric_exprs: str = _CELL_METRIC_EXPRS, source: str = "cells") -> str:
    parts = []
    for name, column in levels:
        if column is None:
            parts.append(
                f"SELECT transaction_date, '{name}' AS level, 'none' AS dimension, 'all' AS dimension_value, "
                f"CAST(NULL AS VARCHAR) AS member, {metric_exprs} FROM {source} "
                f"WHERE transaction_date IS NOT NULL GROUP BY transaction_date"
            )
        else:
            parts.append(
                f"SELECT transaction_date, '{name}' AS level, '{column}' AS dimension, "
                f"coalesce({column}, '') AS dimension_value, {column} AS member, {metric_exprs} "
                f"FROM {source} WHERE transaction_date IS NOT NULL GROUP BY transaction_date, {column}"
            )
    return "series AS (\n  " + "\n  UNION ALL\n  ".join(parts) + "\n)"


def _long(metric_names, id_cols: str = "transaction_date, level, dimension, dimension_value, member") -> str:
    parts = [
        f"SELECT {id_cols}, '{m}' AS metric, CAST({m} AS DOUBLE) AS metric_value FROM series" for m in metric_names
    ]
    return "long AS (\n  " + "\n  UNION ALL\n  ".join(parts) + "\n)"


def _scored(window: int, partition: str = "level, member, metric", order: str = "transaction_date") -> str:
    return f"""scored AS (
  SELECT *, (metric_value - expected_value) / NULLIF(deviation, 0) AS zscore
  FROM (
    SELECT *,
      AVG(metric_value) OVER w AS expected_value,
      STDDEV_SAMP(metric_value) OVER w AS deviation
    FROM long
    WINDOW w AS (PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)
  )
)"""


def anomalies_sql(window: int = 30, threshold: float = 3.0, metric_exprs: str = _CELL_METRIC_EXPRS,
                  metric_names=CELL_METRIC_NAMES, levels=_LEVELS) -> str:
    """The CTE list ending in `anomalies`, plus cells, series and scores."""
    return f"""{CELLS_CTE},
{_series(levels, metric_exprs)},
{_long(metric_names)},
{_scored(window)},
anomalies AS (
  SELECT transaction_date, level, dimension, dimension_value, metric, metric_value, expected_value, zscore
  FROM scored WHERE abs(zscore) > {threshold}
)"""


ANOMALIES_CTES = anomalies_sql()

ANOMALIES_ALL_LEVELS_SQL = f"WITH {ANOMALIES_CTES}\nSELECT * FROM anomalies"

ANOMALIES_CUSTOM_SETTINGS_SQL = f"WITH {anomalies_sql(7, 2.5)}\nSELECT * FROM anomalies"

ANOMALIES_ONE_LEVEL_SQL = f"WITH {anomalies_sql(levels=[('daily_region', 'region')])}\nSELECT * FROM anomalies"

POOLED_RATE_ANOMALIES_SQL = (
    f"WITH {anomalies_sql(metric_exprs=_POOLED_METRIC_EXPRS, metric_names=POOLED_METRIC_NAMES)}\n"
    "SELECT * FROM anomalies"
)

COMBINE_ANOMALY_RUNS_SQL = f"""
WITH {ANOMALIES_CTES},
short AS (
  SELECT transaction_date, level, dimension, dimension_value, metric, metric_value, expected_value, zscore
  FROM (
    SELECT *, (metric_value - e) / NULLIF(d, 0) AS zscore FROM (
      SELECT transaction_date, level, dimension, dimension_value, metric, metric_value,
        AVG(metric_value) OVER w AS e, STDDEV_SAMP(metric_value) OVER w AS d, AVG(metric_value) OVER w AS expected_value
      FROM long
      WINDOW w AS (PARTITION BY level, member, metric ORDER BY transaction_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )
  ) WHERE abs(zscore) > 2.5
)
SELECT 'default' AS run, * FROM anomalies
UNION ALL
SELECT 'short_window' AS run, * FROM short
"""

LEVEL_ROLLUP_SQL = f"""
WITH {CELLS_CTE},
{_series()}
SELECT transaction_date, level, dimension, member, avg_decline_rate, avg_latency, total_transactions, total_volume
FROM series
"""

ANOMALY_SCORES_SQL = f"""
WITH {CELLS_CTE},
{_series()},
{_long(CELL_METRIC_NAMES)},
{_scored(30)}
SELECT transaction_date, level, member, metric, metric_value, expected_value, deviation, zscore,
  coalesce(abs(zscore) > 3, false) AS flagged
FROM scored
"""

DRILLDOWN_CTE = """drill AS (
  SELECT t.transaction_date, t.metric, t.zscore AS daily_zscore, s.level,
    CASE WHEN s.dimension_value = '' THEN 'non-card' ELSE s.dimension_value END AS dimension_value,
    s.zscore AS dimension_zscore
  FROM anomalies t JOIN anomalies s
    ON t.transaction_date = s.transaction_date AND t.metric = s.metric
  WHERE t.level = 'daily_total' AND s.level <> 'daily_total'
)"""

DRILLDOWN_SQL = f"WITH {ANOMALIES_CTES},\n{DRILLDOWN_CTE}\nSELECT * FROM drill"

POOLED_DRILLDOWN_SQL = (
    f"WITH {anomalies_sql(metric_exprs=_POOLED_METRIC_EXPRS, metric_names=POOLED_METRIC_NAMES)},\n"
    f"{DRILLDOWN_CTE}\nSELECT * FROM drill"
)

_HOUR_CELLS = _cells(DIMS, "CAST(date_trunc('hour', timezone('UTC', \"timestamp\")) AS TIMESTAMP)")
HOURLY_DRILLDOWN_SQL = (
    f"WITH {ANOMALIES_CTES.replace(CELLS_CTE, _HOUR_CELLS)},\n{DRILLDOWN_CTE}\n"
    "SELECT transaction_date AS bucket_start, metric, daily_zscore AS hourly_zscore, level, dimension_value, dimension_zscore FROM drill"
).replace("'daily_", "'hourly_")

BREAKDOWN_COVERAGE_SQL = f"""
WITH {ANOMALIES_CTES},
{DRILLDOWN_CTE},
counts AS (SELECT transaction_date, metric, COUNT(*) AS n FROM drill GROUP BY ALL)
SELECT a.transaction_date, a.metric, a.zscore, coalesce(c.n, 0) > 0 AS has_breakdown,
  CAST(coalesce(c.n, 0) AS BIGINT) AS breakdown_rows
FROM anomalies a LEFT JOIN counts c USING (transaction_date, metric)
WHERE a.level = 'daily_total'
"""

ANOMALY_BREAKDOWN_SQL = f"""
WITH {ANOMALIES_CTES},
{DRILLDOWN_CTE}
SELECT transaction_date, metric,
  CAST(row_number() OVER (PARTITION BY transaction_date, metric
       ORDER BY dimension_zscore DESC, level, dimension_value) AS INTEGER) AS rank,
  level, dimension_value, dimension_zscore
FROM drill
"""

WATCHLIST_ANOMALIES_SQL = f"""
WITH {ANOMALIES_CTES}
SELECT a.* FROM anomalies a
WHERE a.level = 'daily_total'
  AND EXISTS (SELECT 1 FROM watchlist w WHERE w.watch_date = a.transaction_date AND w.metric = a.metric)
"""

WATCHLIST_STATUS_SQL = f"""
WITH {ANOMALIES_CTES},
{DRILLDOWN_CTE},
pairs AS (SELECT DISTINCT watch_date, metric FROM watchlist),
counts AS (SELECT transaction_date, metric, COUNT(*) AS n FROM drill GROUP BY ALL),
totals AS (SELECT transaction_date, metric, zscore FROM anomalies WHERE level = 'daily_total')
SELECT p.watch_date, p.metric, t.zscore IS NOT NULL OR t.metric IS NOT NULL AS found, t.zscore,
  CAST(coalesce(c.n, 0) AS BIGINT) AS breakdown_rows
FROM pairs p
LEFT JOIN totals t ON t.transaction_date = p.watch_date AND t.metric = p.metric
LEFT JOIN counts c ON c.transaction_date = p.watch_date AND c.metric = p.metric
"""

ANOMALY_KEYS_SQL = f"""
WITH {ANOMALIES_CTES}
SELECT DISTINCT strftime(transaction_date, '%Y-%m-%d') || ' | ' || metric AS anomaly_key, transaction_date, metric
FROM anomalies WHERE level = 'daily_total'
"""

ANOMALY_LOOKUP_SQL = f"""
WITH {ANOMALIES_CTES}
SELECT * FROM anomalies
WHERE level = 'daily_total' AND transaction_date = DATE '2025-06-01' AND metric = 'avg_latency'
"""

CELL_ANOMALIES_SQL = f"""
WITH {CELLS_CTE},
long AS (
  SELECT transaction_date, {DIMS}, 'avg_decline_rate' AS metric, CAST(decline_rate AS DOUBLE) AS metric_value FROM cells WHERE transaction_date IS NOT NULL
  UNION ALL SELECT transaction_date, {DIMS}, 'avg_latency', CAST(average_latency_ms AS DOUBLE) FROM cells WHERE transaction_date IS NOT NULL
  UNION ALL SELECT transaction_date, {DIMS}, 'total_transactions', CAST(transaction_count AS DOUBLE) FROM cells WHERE transaction_date IS NOT NULL
  UNION ALL SELECT transaction_date, {DIMS}, 'total_volume', CAST(total_amount AS DOUBLE) FROM cells WHERE transaction_date IS NOT NULL
),
{_scored(30, partition=DIMS + ", metric")}
SELECT transaction_date, {DIMS}, metric, metric_value, expected_value, zscore FROM scored WHERE abs(zscore) > 3
"""

REGION_METHOD_ANOMALIES_SQL = f"""
WITH {CELLS_CTE},
series AS (
  SELECT transaction_date, region, payment_method, {_CELL_METRIC_EXPRS}
  FROM cells WHERE transaction_date IS NOT NULL GROUP BY ALL
),
{_long(CELL_METRIC_NAMES, "transaction_date, region, payment_method")},
{_scored(30, partition="region, payment_method, metric")}
SELECT transaction_date, region, payment_method, metric, metric_value, expected_value, zscore
FROM scored WHERE abs(zscore) > 3
"""

MERCHANT_ANOMALIES_CTES = f"""{_cells(DIMS + ", merchant_id")},
series AS (
  SELECT transaction_date, 'daily_merchant' AS level, 'merchant_id' AS dimension,
    coalesce(merchant_id, '') AS dimension_value, merchant_id AS member, {_CELL_METRIC_EXPRS}
  FROM cells WHERE transaction_date IS NOT NULL GROUP BY transaction_date, merchant_id
),
{_long(CELL_METRIC_NAMES)},
{_scored(30)},
merchant_flags AS (
  SELECT transaction_date, level, dimension, dimension_value, metric, metric_value, expected_value, zscore
  FROM scored WHERE abs(zscore) > 3
)"""

MERCHANT_ANOMALIES_SQL = f"WITH {MERCHANT_ANOMALIES_CTES}\nSELECT * FROM merchant_flags"

MERCHANT_DRILLDOWN_SQL = f"""
WITH m AS (
  WITH {MERCHANT_ANOMALIES_CTES} SELECT * FROM merchant_flags
), a AS (
  WITH {ANOMALIES_CTES} SELECT * FROM anomalies
)
SELECT a.transaction_date, a.metric, a.zscore AS daily_zscore, m.dimension_value AS merchant_id, m.zscore AS merchant_zscore
FROM a JOIN m ON a.transaction_date = m.transaction_date AND a.metric = m.metric
WHERE a.level = 'daily_total'
"""

HOURLY_ANOMALIES_SQL = f"""
WITH {_cells(DIMS, "CAST(date_trunc('hour', timezone('UTC', \"timestamp\")) AS TIMESTAMP)", "bucket_start")},
series AS (
  SELECT bucket_start, {_CELL_METRIC_EXPRS} FROM cells WHERE bucket_start IS NOT NULL GROUP BY bucket_start
),
{_long(CELL_METRIC_NAMES, "bucket_start")},
{_scored(30, partition="metric", order="bucket_start")}
SELECT bucket_start, metric, metric_value, expected_value, zscore FROM scored WHERE abs(zscore) > 3
"""

CALENDAR_DAY_ANOMALIES_SQL = f"""
WITH {CELLS_CTE},
{_series()},
last_day AS (SELECT max(transaction_date) AS d FROM cells),
spans AS (
  SELECT level, dimension, dimension_value, member, min(transaction_date) AS first_day FROM series GROUP BY ALL
),
days AS (
  SELECT s.level, s.dimension, s.dimension_value, s.member, CAST(g.d AS DATE) AS transaction_date
  FROM spans s, last_day l, LATERAL generate_series(s.first_day, l.d, INTERVAL 1 DAY) AS g(d)
),
filled AS (
  SELECT d.transaction_date, d.level, d.dimension, d.dimension_value, d.member,
    s.avg_decline_rate, s.avg_latency,
    CASE WHEN s.level IS NULL THEN 0 ELSE s.total_transactions END AS total_transactions,
    CASE WHEN s.level IS NULL THEN 0 ELSE s.total_volume END AS total_volume
  FROM days d LEFT JOIN series s
    ON s.level = d.level AND s.member IS NOT DISTINCT FROM d.member AND s.transaction_date = d.transaction_date
),
long AS (
  SELECT transaction_date, level, dimension, dimension_value, member, 'avg_decline_rate' AS metric, CAST(avg_decline_rate AS DOUBLE) AS metric_value FROM filled
  UNION ALL SELECT transaction_date, level, dimension, dimension_value, member, 'avg_latency', CAST(avg_latency AS DOUBLE) FROM filled
  UNION ALL SELECT transaction_date, level, dimension, dimension_value, member, 'total_transactions', CAST(total_transactions AS DOUBLE) FROM filled
  UNION ALL SELECT transaction_date, level, dimension, dimension_value, member, 'total_volume', CAST(total_volume AS DOUBLE) FROM filled
),
scored AS (
  SELECT *, (metric_value - expected_value) / NULLIF(deviation, 0) AS zscore
  FROM (
    SELECT *, AVG(metric_value) OVER w AS expected_value, STDDEV_SAMP(metric_value) OVER w AS deviation
    FROM long
    WINDOW w AS (PARTITION BY level, member, metric ORDER BY transaction_date
                 RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
  )
)
SELECT transaction_date, level, dimension, dimension_value, metric, metric_value, expected_value, zscore
FROM scored WHERE abs(zscore) > 3
"""

EVENT_HOURLY_ANOMALIES_SQL = """
WITH ev AS (
  SELECT date_trunc('hour', ts) AS bucket_start, event_type, event_id, value FROM events WHERE ts IS NOT NULL
),
series AS (
  SELECT bucket_start, 'hourly_total' AS level, 'none' AS dimension, 'all' AS dimension_value,
    CAST(NULL AS VARCHAR) AS member, COUNT(DISTINCT event_id) AS event_count, SUM(value) AS total_value
  FROM ev GROUP BY bucket_start
  UNION ALL
  SELECT bucket_start, 'hourly_event_type', 'event_type', coalesce(event_type, ''), event_type,
    COUNT(DISTINCT event_id), SUM(value)
  FROM ev GROUP BY bucket_start, event_type
),
long AS (
  SELECT bucket_start, level, dimension, dimension_value, member, 'event_count' AS metric, CAST(event_count AS DOUBLE) AS metric_value FROM series
  UNION ALL
  SELECT bucket_start, level, dimension, dimension_value, member, 'total_value', CAST(total_value AS DOUBLE) FROM series
),
scored AS (
  SELECT *, (metric_value - expected_value) / NULLIF(deviation, 0) AS zscore FROM (
    SELECT *, AVG(metric_value) OVER w AS expected_value, STDDEV_SAMP(metric_value) OVER w AS deviation
    FROM long
    WINDOW w AS (PARTITION BY level, member, metric ORDER BY bucket_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
  )
)
SELECT bucket_start, level, dimension, dimension_value, metric, metric_value, expected_value, zscore
FROM scored WHERE abs(zscore) > 3
"""

_REASON = """CASE
    WHEN transaction_id IS NULL THEN 'transaction_id'
    WHEN "timestamp" IS NULL THEN 'timestamp'
    WHEN merchant_category IS NULL OR merchant_category NOT IN ('retail', 'food_bev', 'services', 'electronics', 'saas') THEN 'merchant_category'
    WHEN payment_method IS NULL OR payment_method NOT IN ('card', 'ach', 'wire') THEN 'payment_method'
    WHEN card_network IS NOT NULL AND card_network NOT IN ('visa', 'mastercard', 'amex', 'discover') THEN 'card_network'
    WHEN region IS NULL OR region NOT IN ('midwest', 'west', 'south', 'northeast') THEN 'region'
    WHEN merchant_size IS NULL OR merchant_size NOT IN ('enterprise', 'mid-market', 'smb') THEN 'merchant_size'
    WHEN status IS NULL OR status NOT IN ('success', 'declined', 'failed') THEN 'status'
    WHEN decline_reason IS NOT NULL AND decline_reason NOT IN ('insufficient_funds', 'fraud_suspected', 'card_expired', 'network_error') THEN 'decline_reason'
  END"""

VALIDATE_PAYMENTS_SQL = f"SELECT * FROM payments WHERE ({_REASON}) IS NULL"

QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT {_REASON} AS reason FROM payments)
WHERE reason IS NOT NULL GROUP BY reason
"""

DEDUPLICATE_PAYMENTS_SQL = """
SELECT transaction_id, "timestamp", merchant_category, amount, payment_method, card_network, region,
  merchant_size, processing_latency_ms, status, decline_reason, merchant_id, min(received_at) AS received_at
FROM payments
GROUP BY ALL
"""

LATE_ARRIVALS_DAILY_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date, "timestamp", received_at FROM payments
  WHERE "timestamp" IS NOT NULL
)
SELECT transaction_date, CAST(COUNT(*) AS BIGINT) AS total_rows,
  CAST(COUNT(*) FILTER (WHERE received_at > timezone('UTC', CAST(transaction_date + 1 AS TIMESTAMP))) AS BIGINT) AS late_rows,
  CAST(floor(max(epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY transaction_date
"""

PARTITION_PAYMENTS_BY_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS event_month FROM payments
"""

INCIDENT_SLICE_COUNTS_SQL = """
WITH days AS (
  SELECT p.incident_id, p.slice, CAST(make_date(y.year, month(p.first_day), 1) + CAST(day(p.first_day) - 1 + g.k AS INTEGER) AS DATE) AS event_date
  FROM incident_plans p, LATERAL (SELECT unnest(p.years) AS year) y, LATERAL range(p.days) g(k)
),
counts AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, region, merchant_category, merchant_size,
    payment_method, card_network, COUNT(*) AS n
  FROM payments GROUP BY ALL
)
SELECT d.incident_id, d.event_date, CAST(coalesce(SUM(c.n), 0) AS BIGINT) AS slice_rows
FROM days d LEFT JOIN counts c
  ON c.event_date = d.event_date
  AND (d.slice.region IS NULL OR c.region = d.slice.region)
  AND (d.slice.merchant_category IS NULL OR c.merchant_category = d.slice.merchant_category)
  AND (d.slice.merchant_size IS NULL OR c.merchant_size = d.slice.merchant_size)
  AND (d.slice.payment_method IS NULL OR c.payment_method = d.slice.payment_method)
  AND (d.slice.card_network IS NULL OR c.card_network = d.slice.card_network)
GROUP BY d.incident_id, d.event_date
"""


def _score_rows_sql(payments_source: str | None) -> str:
    """Nested query scoring every point; over `payments_source` when given."""
    shadow = f"payments AS (SELECT * FROM {payments_source}),\n" if payments_source else ""
    return f"""(WITH {shadow}{CELLS_CTE},
{_series()},
{_long(CELL_METRIC_NAMES)},
{_scored(30)}
SELECT transaction_date, level, dimension_value, metric, zscore, coalesce(abs(zscore) > 3, false) AS flag FROM scored)"""


LATE_ROW_FLAG_CHANGES_SQL = f"""
WITH early AS (SELECT * FROM payments WHERE received_at < TIMESTAMPTZ '2025-12-31 00:00:00+00'),
b AS {_score_rows_sql("early")},
a AS {_score_rows_sql(None)}
SELECT coalesce(a.transaction_date, b.transaction_date) AS transaction_date,
  coalesce(a.level, b.level) AS level,
  coalesce(a.dimension_value, b.dimension_value) AS dimension_value,
  coalesce(a.metric, b.metric) AS metric,
  CASE WHEN coalesce(a.flag, false) THEN 'added' ELSE 'removed' END AS change,
  b.zscore AS zscore_before, a.zscore AS zscore_after
FROM b FULL OUTER JOIN a
  ON a.transaction_date = b.transaction_date AND a.level = b.level
  AND a.dimension_value = b.dimension_value AND a.metric = b.metric
WHERE coalesce(a.flag, false) <> coalesce(b.flag, false)
"""

FORMAT_ANOMALY_VALUES_SQL = f"""
WITH {ANOMALIES_CTES}
SELECT transaction_date, level, dimension_value, metric, metric_value, zscore,
  CASE WHEN metric LIKE '%rate%' THEN printf('%.2f', metric_value * 100) || '%'
       WHEN metric LIKE '%transactions%' THEN format('{{:,}}', CAST(round(metric_value) AS BIGINT))
       ELSE printf('%.2f', metric_value) END AS value_text,
  printf('%.2f', zscore) AS zscore_text
FROM anomalies
"""

ANOMALY_REPORT_SQL = f"""
WITH {ANOMALIES_CTES},
{DRILLDOWN_CTE},
counts AS (SELECT transaction_date, metric, COUNT(*) AS n FROM drill GROUP BY ALL),
pairs AS (SELECT DISTINCT watch_date, metric FROM watchlist)
SELECT strftime(a.transaction_date, '%Y-%m-%d') || ' | ' || a.metric AS anomaly_key,
  a.transaction_date, a.metric, a.metric_value, a.zscore,
  CASE WHEN a.metric LIKE '%rate%' THEN printf('%.2f', a.metric_value * 100) || '%'
       WHEN a.metric LIKE '%transactions%' THEN format('{{:,}}', CAST(round(a.metric_value) AS BIGINT))
       ELSE printf('%.2f', a.metric_value) END AS value_text,
  printf('%.2f', a.zscore) AS zscore_text,
  CAST(coalesce(c.n, 0) AS BIGINT) AS breakdown_rows
FROM anomalies a
JOIN pairs p ON p.watch_date = a.transaction_date AND p.metric = a.metric
LEFT JOIN counts c ON c.transaction_date = a.transaction_date AND c.metric = a.metric
WHERE a.level = 'daily_total'
"""

PLANTED_INCIDENT_RECALL_SQL = f"""
WITH {ANOMALIES_CTES},
days AS (
  SELECT p.incident_id, p.kind, p.slice,
    CAST(make_date(y.year, month(p.first_day), 1) + CAST(day(p.first_day) - 1 + g.k AS INTEGER) AS DATE) AS event_date,
    CASE p.kind WHEN 'outage' THEN 'avg_decline_rate' WHEN 'latency' THEN 'avg_latency'
      WHEN 'volume_spike' THEN 'total_transactions' WHEN 'seasonal_surge' THEN 'total_transactions' END AS metric
  FROM incident_plans p, LATERAL (SELECT unnest(p.years) AS year) y, LATERAL range(p.days) g(k)
),
fields AS (
  SELECT incident_id, event_date, metric, 'region' AS dimension, slice.region AS value FROM days
  UNION ALL SELECT incident_id, event_date, metric, 'merchant_category', slice.merchant_category FROM days
  UNION ALL SELECT incident_id, event_date, metric, 'merchant_size', slice.merchant_size FROM days
  UNION ALL SELECT incident_id, event_date, metric, 'payment_method', slice.payment_method FROM days
  UNION ALL SELECT incident_id, event_date, metric, 'card_network', slice.card_network FROM days
)
SELECT d.incident_id, d.event_date, d.metric,
  EXISTS (SELECT 1 FROM anomalies a WHERE a.level = 'daily_total' AND a.transaction_date = d.event_date AND a.metric = d.metric) AS total_flagged,
  EXISTS (SELECT 1 FROM fields f JOIN anomalies a
            ON a.transaction_date = f.event_date AND a.metric = f.metric AND a.dimension = f.dimension AND a.dimension_value = f.value
          WHERE f.incident_id = d.incident_id AND f.event_date = d.event_date AND f.value IS NOT NULL
            AND a.level <> 'daily_total') AS segment_flagged
FROM days d
"""

BREAKDOWN_COUNTS_SQL = f"""
WITH {ANOMALIES_CTES},
{DRILLDOWN_CTE}
SELECT transaction_date, metric, max(daily_zscore) AS daily_zscore, CAST(COUNT(*) AS BIGINT) AS breakdown_rows
FROM drill GROUP BY transaction_date, metric
"""

FLAGGED_POINTS_SQL = f"""
WITH {ANOMALIES_CTES}
SELECT level, metric, CAST(COUNT(*) AS BIGINT) AS points FROM anomalies GROUP BY level, metric
"""

INJECT_LATENCY_SQL = """
SELECT transaction_id, "timestamp", merchant_category, amount, payment_method, card_network, region, merchant_size,
  CASE WHEN "timestamp" >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-06-15 00:00:00+00'
        AND payment_method = 'ach'
       THEN CAST(round(processing_latency_ms * 2.0) AS INTEGER) ELSE processing_latency_ms END AS processing_latency_ms,
  status, decline_reason, merchant_id, received_at
FROM payments
"""

_LINES_CTE = f"""{ANOMALIES_CTES},
{DRILLDOWN_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_date, metric
                               ORDER BY dimension_zscore DESC, level, dimension_value) AS rank
  FROM drill
),
lines AS (
  SELECT transaction_date, metric, max(daily_zscore) AS daily_zscore, COUNT(*) AS entries,
    string_agg(level || ' | ' || dimension_value || ' | ' || printf('%.2f', dimension_zscore), chr(10) ORDER BY rank) AS breakdown
  FROM ranked GROUP BY transaction_date, metric
)"""

BREAKDOWN_TEXT_SQL = f"""
WITH {_LINES_CTE}
SELECT transaction_date, metric, daily_zscore, CAST(entries AS INTEGER) AS entries, breakdown FROM lines
"""


def explanation_prompts_sql(template: str, threshold_text: str = "3") -> str:
    """explanation_prompts with a given template (placeholders: metric, date,
    zscore, threshold, breakdown lines)."""
    literal = template.replace("'", "''")
    return f"""
WITH {_LINES_CTE}
SELECT transaction_date, metric, daily_zscore, CAST(entries AS BIGINT) AS breakdown_rows,
  printf('{literal}', metric, strftime(transaction_date, '%Y-%m-%d'), printf('%.2f', daily_zscore), '{threshold_text}', breakdown) AS prompt
FROM lines
"""

ANOMALY_EPISODES_SQL = f"""
WITH {ANOMALIES_CTES},
flags AS (
  SELECT *, CASE WHEN zscore > 0 THEN 'up' ELSE 'down' END AS direction FROM scored WHERE abs(zscore) > 3
),
runs AS (
  SELECT *, transaction_date - CAST(row_number() OVER (PARTITION BY level, member, metric, direction ORDER BY transaction_date) AS INTEGER) AS run
  FROM flags
)
SELECT level, member, metric, direction, min(transaction_date) AS first_day, max(transaction_date) AS last_day,
  COUNT(*) AS flagged_days,
  first(transaction_date ORDER BY abs(zscore) DESC, transaction_date) AS peak_day,
  first(zscore ORDER BY abs(zscore) DESC, transaction_date) AS peak_zscore,
  SUM(metric_value - expected_value) AS excess
FROM runs GROUP BY level, member, metric, direction, run
"""


def _without_segments() -> str:
    """The daily total series once for each segment, from the cells outside it."""
    parts = [
        f"SELECT s.level, s.member, c.transaction_date, {_CELL_METRIC_EXPRS} FROM segments s JOIN cells c "
        f"ON s.level = '{name}' AND c.{column} IS DISTINCT FROM s.member WHERE c.transaction_date IS NOT NULL GROUP BY ALL"
        for name, column in _LEVELS
        if column
    ]
    return "\n  UNION ALL\n  ".join(parts)


ANOMALY_DRIVERS_SQL = f"""
WITH a AS (WITH {ANOMALIES_CTES} SELECT * FROM anomalies WHERE level = 'daily_total'),
members AS (WITH {CELLS_CTE},
{_series()} SELECT transaction_date, level, member FROM series WHERE level <> 'daily_total'),
{CELLS_CTE},
days AS (SELECT transaction_date, row_number() OVER (ORDER BY transaction_date) AS n FROM (SELECT DISTINCT transaction_date FROM members)),
segments AS (SELECT DISTINCT level, member FROM members),
series AS (
  {_without_segments()}
),
{_long(CELL_METRIC_NAMES, "transaction_date, level, member")},
{_scored(30)},
listed AS (
  SELECT DISTINCT a.transaction_date, a.metric, a.zscore, m.level, m.member
  FROM a JOIN days d ON d.transaction_date = a.transaction_date
  JOIN days e ON e.n BETWEEN d.n - 30 AND d.n
  JOIN members m ON m.transaction_date = e.transaction_date
)
SELECT l.transaction_date, l.metric, l.level, l.member, l.zscore, s.metric_value AS value_without, s.zscore AS zscore_without,
  s.zscore IS NULL OR abs(s.zscore) <= 3 AS vanishes
FROM listed l LEFT JOIN scored s
  ON s.transaction_date = l.transaction_date AND s.metric = l.metric AND s.level = l.level AND s.member IS NOT DISTINCT FROM l.member
"""

DECLINE_REASON_SHIFTS_SQL = f"""
WITH a AS (
  WITH {ANOMALIES_CTES} SELECT transaction_date, zscore FROM anomalies WHERE level = 'daily_total' AND metric = 'avg_decline_rate'
),
dated AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, status, split_part(decline_reason, ':', 1) AS reason
  FROM payments WHERE "timestamp" IS NOT NULL
),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM dated)),
declined AS (SELECT n, reason, COUNT(*) AS declined_rows FROM dated JOIN days USING (day) WHERE status = 'declined' GROUP BY ALL)
SELECT a.transaction_date, r.reason, a.zscore AS daily_zscore,
  CAST(coalesce(SUM(r.declined_rows) FILTER (WHERE r.n = d.n), 0) AS BIGINT) AS declined_rows,
  coalesce(SUM(r.declined_rows) FILTER (WHERE r.n < d.n), 0) / least(30, d.n - 1) AS usual_rows
FROM a JOIN days d ON d.day = a.transaction_date JOIN declined r ON r.n BETWEEN d.n - 30 AND d.n
GROUP BY a.transaction_date, r.reason, a.zscore, d.n
"""


def _repaired(column: str, allowed: str) -> str:
    compared = f"split_part({column}, ':', 1)" if column == "decline_reason" else column
    plain = f"translate(regexp_replace({compared}, '^[\\s\\v\\p{{Z}}]+|[\\s\\v\\p{{Z}}]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"CASE WHEN {plain} IN ({allowed}) THEN {plain} ELSE {column} END AS {column}"


_LABELS = {
    "merchant_category": "'retail', 'food_bev', 'services', 'electronics', 'saas'",
    "payment_method": "'card', 'ach', 'wire'",
    "card_network": "'visa', 'mastercard', 'amex', 'discover'",
    "region": "'midwest', 'west', 'south', 'northeast'",
    "merchant_size": "'enterprise', 'mid-market', 'smb'",
    "status": "'success', 'declined', 'failed'",
    "decline_reason": "'insufficient_funds', 'fraud_suspected', 'card_expired', 'network_error'",
}

PREPARE_PAYMENTS_SQL = f"""
WITH repaired AS (
  SELECT * REPLACE ({", ".join(_repaired(c, allowed) for c, allowed in _LABELS.items())}) FROM payments
)
SELECT * EXCLUDE (received_at), min(received_at) AS received_at
FROM repaired WHERE ({_REASON}) IS NULL
GROUP BY ALL
"""

INVESTIGATION_REPORT_SQL = f"""
WITH {ANOMALIES_CTES},
{DRILLDOWN_CTE}
SELECT strftime(a.transaction_date, '%Y-%m-%d') || ' | ' || a.metric AS anomaly_key,
  a.transaction_date, a.metric, a.metric_value, a.zscore,
  CASE WHEN a.metric LIKE '%rate%' THEN printf('%.2f', a.metric_value * 100) || '%'
       WHEN a.metric LIKE '%transactions%' THEN format('{{:,}}', CAST(round(a.metric_value) AS BIGINT))
       ELSE printf('%.2f', a.metric_value) END AS value_text,
  printf('%.2f', a.zscore) AS zscore_text,
  EXISTS (SELECT 1 FROM watchlist w WHERE w.watch_date = a.transaction_date AND w.metric = a.metric) AS watched,
  d.level, d.dimension_value, d.dimension_zscore
FROM anomalies a LEFT JOIN drill d ON d.transaction_date = a.transaction_date AND d.metric = a.metric
WHERE a.level = 'daily_total'
"""

REPEATED_CHARGES_SQL = """
WITH known AS (
  SELECT merchant_id, amount, "timestamp" AS t, transaction_id, status FROM payments
  WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND "timestamp" IS NOT NULL AND transaction_id IS NOT NULL
),
moments AS (
  SELECT merchant_id, amount, t, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 60000000, true) AS starts
  FROM (SELECT DISTINCT merchant_id, amount, t FROM known) WINDOW w AS (PARTITION BY merchant_id, amount ORDER BY t)
),
bursts AS (
  SELECT merchant_id, amount, t, max(CASE WHEN starts THEN t END) OVER (PARTITION BY merchant_id, amount ORDER BY t) AS first_time FROM moments
)
SELECT merchant_id, amount, first_time, max(t) AS last_time, count(DISTINCT transaction_id) AS payments,
  count(DISTINCT transaction_id) FILTER (WHERE status = 'success') AS successful_payments,
  amount * (count(DISTINCT transaction_id) - 1) AS extra_amount
FROM known JOIN bursts USING (merchant_id, amount, t) GROUP BY merchant_id, amount, first_time HAVING count(DISTINCT transaction_id) > 1
"""


def _period_summaries() -> str:
    return "\n  UNION ALL\n  ".join(
        f"""SELECT '{period}' AS period, CAST(date_trunc('{period}', transaction_date) AS TIMESTAMP) AS period_start,
    '{column or "none"}' AS dimension, {column or "CAST(NULL AS VARCHAR)"} AS member,
    CAST(sum(transaction_count) AS BIGINT) AS transactions, CAST(sum(successful_transactions) AS BIGINT) AS successful_transactions,
    CAST(sum(declined_transactions) AS BIGINT) AS declined_transactions, sum(total_amount) AS total_amount,
    sum(declined_transactions) / nullif(sum(transaction_count), 0) AS decline_rate,
    sum(latency_sum) / nullif(sum(latency_count), 0) AS average_latency_ms
  FROM cells WHERE transaction_date IS NOT NULL GROUP BY ALL"""
        for period in ("month", "year")
        for _, column in _LEVELS
    )


CALENDAR_SUMMARY_SQL = f"""
WITH {CELLS_CTE},
periods AS (
  {_period_summaries()}
)
SELECT p.*, b.transactions AS transactions_year_before, b.total_amount AS total_amount_year_before
FROM periods p LEFT JOIN periods b ON b.period = p.period AND b.dimension = p.dimension AND b.member IS NOT DISTINCT FROM p.member
  AND b.period_start = p.period_start - INTERVAL 1 YEAR
"""


def _flags_of_settings() -> str:
    return "\n  UNION ALL\n  ".join(
        f"""SELECT {n} AS baseline_points, t.threshold, f.transaction_date, f.metric, f.dimension, f.dimension_value
  FROM (WITH {_scored(n)} SELECT * FROM scored) f JOIN thresholds t ON abs(f.zscore) > t.threshold + 1e-9"""
        for n in (7, 14, 30, 60)
    )


COMPARE_DETECTION_SETTINGS_SQL = f"""
WITH {CELLS_CTE},
{_series()},
{_long(CELL_METRIC_NAMES)},
thresholds AS (SELECT CAST(unnest([2.5, 3, 3.5, 4]) AS DOUBLE) AS threshold),
flags AS (
  {_flags_of_settings()}
),
days AS (
  SELECT p.incident_id, p.slice,
    CAST(make_date(y.year, month(p.first_day), 1) + CAST(day(p.first_day) - 1 + g.k AS INTEGER) AS DATE) AS event_date,
    CASE p.kind WHEN 'outage' THEN 'avg_decline_rate' WHEN 'latency' THEN 'avg_latency' ELSE 'total_transactions' END AS metric
  FROM incident_plans p, LATERAL (SELECT unnest(p.years) AS year) y, LATERAL range(p.days) g(k)
)
SELECT CAST(s.n AS INTEGER) AS baseline_points, t.threshold, p.incident_id,
  (SELECT count(DISTINCT event_date) FROM days d WHERE d.incident_id = p.incident_id) AS incident_days,
  (SELECT count(DISTINCT d.event_date) FROM days d JOIN flags f ON f.transaction_date = d.event_date AND f.metric = d.metric
    WHERE d.incident_id = p.incident_id AND f.baseline_points = s.n AND f.threshold = t.threshold AND (f.dimension = 'none'
      OR (f.dimension = 'region' AND f.dimension_value = d.slice.region)
      OR (f.dimension = 'merchant_category' AND f.dimension_value = d.slice.merchant_category)
      OR (f.dimension = 'merchant_size' AND f.dimension_value = d.slice.merchant_size)
      OR (f.dimension = 'payment_method' AND f.dimension_value = d.slice.payment_method)
      OR (f.dimension = 'card_network' AND f.dimension_value = d.slice.card_network))) AS caught_days,
  (SELECT count(*) FROM flags f WHERE f.baseline_points = s.n AND f.threshold = t.threshold
    AND f.transaction_date NOT IN (SELECT event_date FROM days)) AS outside_flags
FROM incident_plans p, (SELECT unnest([7, 14, 30, 60]) AS n) s, thresholds t
"""

_SLICE = ("region", "merchant_category", "merchant_size", "payment_method", "card_network")
_FIXED_NAMES = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _SLICE)
_FIXES_MORE = " AND ".join(f"(NOT contains(s.dimensions, '{c}') OR (contains(n.dimensions, '{c}') AND n.{c} IS NOT DISTINCT FROM s.{c}))" for c in _SLICE)

ANOMALY_ROOT_CAUSES_SQL = f"""
WITH {ANOMALIES_CTES},
calendar AS (
  SELECT transaction_date, row_number() OVER (ORDER BY transaction_date) AS n
  FROM (SELECT DISTINCT transaction_date FROM cells WHERE transaction_date IS NOT NULL)
),
days AS (
  SELECT a.transaction_date, a.metric, b.transaction_date AS day, CASE WHEN b.n = c.n THEN 1.0 ELSE -1.0 / least(c.n - 1, 30) END AS weight
  FROM anomalies a JOIN calendar c USING (transaction_date) JOIN calendar b ON b.n BETWEEN c.n - 30 AND c.n
  WHERE a.level = 'daily_total'
),
slices AS (
  SELECT d.transaction_date, d.metric, concat_ws(', ', {_FIXED_NAMES}) AS dimensions, {", ".join(_SLICE)},
    sum(d.weight * coalesce(CAST(CASE d.metric WHEN 'avg_decline_rate' THEN declined_transactions WHEN 'avg_latency' THEN latency_sum
      WHEN 'total_transactions' THEN transaction_count ELSE total_amount END AS DOUBLE), 0)) AS excess
  FROM days d JOIN cells c ON c.transaction_date = d.day
  GROUP BY d.transaction_date, d.metric, CUBE ({", ".join(_SLICE)})
),
large AS (
  SELECT s.*, s.excess / nullif(w.excess, 0) AS share
  FROM slices s JOIN slices w ON w.transaction_date = s.transaction_date AND w.metric = s.metric AND w.dimensions = ''
  WHERE s.excess / nullif(w.excess, 0) >= 0.8 - 1e-9
)
SELECT transaction_date, metric, CASE dimensions WHEN '' THEN 'none' ELSE dimensions END AS dimensions, {", ".join(_SLICE)}, excess, share
FROM large s
WHERE NOT EXISTS (
  SELECT 1 FROM large n WHERE n.transaction_date = s.transaction_date AND n.metric = s.metric AND n.dimensions <> s.dimensions AND {_FIXES_MORE}
)
"""
