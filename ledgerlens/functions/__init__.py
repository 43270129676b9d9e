"""Column expressions: UTC time buckets, exact rounding, seeded draws, labels."""

from ledgerlens.functions.columns import (
    beyond_fixed_point,
    exact_avg,
    exact_sum,
    fixed_point,
    rounded_units,
    format_metric_value,
    int_div,
    key_date,
    key_metric,
    member_label,
    month_start,
    random_id,
    report_key,
    round_ratio_half_up,
    two_decimals,
    total_of_parts,
    uniform,
    utc_date,
    utc_hour_start,
    utc_instant,
    utc_midnight,
)

__all__ = [
    "beyond_fixed_point",
    "exact_avg",
    "exact_sum",
    "fixed_point",
    "rounded_units",
    "format_metric_value",
    "int_div",
    "key_date",
    "key_metric",
    "member_label",
    "month_start",
    "random_id",
    "report_key",
    "round_ratio_half_up",
    "two_decimals",
    "total_of_parts",
    "uniform",
    "utc_date",
    "utc_hour_start",
    "utc_instant",
    "utc_midnight",
]
