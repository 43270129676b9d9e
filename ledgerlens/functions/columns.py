"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time bucketing is done with epoch arithmetic, which makes day
and hour boundaries UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Characters of generated payment ids: letters and digits.
ID_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integral division of longs, truncating toward zero."""
    return F.call_function("div", col_(a), col_(b))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC; null for a null instant."""
    secs = F.unix_seconds(col_(ts))
    days = F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding an instant, as a timestamp."""
    secs = F.unix_seconds(col_(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(SECONDS_PER_HOUR)) * SECONDS_PER_HOUR)


def utc_midnight(date: str | Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(col_(date)).cast("long") * SECONDS_PER_DAY)


def month_start(date: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_(date), "month")


def utc_instant(value: dt.date | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime for a literal date or naive UTC time."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def rounded_units(num: str | Column, den: str | Column, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` decimals, as an
    integer count of 10**-scale units (a long). Null when den is 0 or null.

    Integer arithmetic on longs, so the rounding is exact: a double quotient
    would sometimes land just below a half and round the wrong way.
    """
    n = col_(num).cast("long")
    d = F.nullif(col_(den).cast("long"), F.lit(0))
    p = 10**scale
    q = int_div(F.abs(n) * (2 * p) + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def round_ratio_half_up(num: str | Column, den: str | Column, scale: int) -> Column:
    """num / den rounded to `scale` decimals, halves away from zero, as a double."""
    return (rounded_units(num, den, scale) / F.lit(float(10**scale))).cast("double")


# Room for values below 1e22 with 6 decimals; Spark adds such values up in 38 digits,
# enough for the largest of them 10**10 times.
FIXED_POINT = "decimal(28,6)"


def fixed_point(value: str | Column) -> Column:
    """A value to 6 decimals as a wide decimal, whose sum is exact; null for null and
    for what no decimal holds (not a number, infinite, or 1e22 and more)."""
    return col_(value).try_cast(FIXED_POINT)


def beyond_fixed_point(value: str | Column) -> Column:
    """What a value has besides its fixed_point: 0.0 for one with up to 6 decimals, the
    whole value where it has none; null for null."""
    x = col_(value)
    return x - F.coalesce(fixed_point(x).cast("double"), F.lit(0.0))


def total_of_parts(fixed: Column, beyond: Column) -> Column:
    """The sum of values as a double, from the sums of their two parts."""
    return F.coalesce(fixed.cast("double"), F.lit(0.0)) + beyond


def exact_sum(value: str | Column) -> Column:
    """Aggregate: sum of a column, whatever the order of its rows.

    Values up to 1e22 are added as decimals, so large and small ones, and ones that
    cancel out, lose nothing to each other. An infinite value makes the sum infinite;
    infinities of both signs, or a value that isn't a number, make it NaN. Null when there are
    no non-null values.
    """
    return total_of_parts(F.sum(fixed_point(value)), F.sum(beyond_fixed_point(value)))


def exact_avg(value: str | Column) -> Column:
    """Aggregate: mean of the non-null values, from exact_sum."""
    return exact_sum(value) / F.nullif(F.count(col_(value)), F.lit(0))


def uniform(*parts: str | Column) -> Column:
    """A deterministic draw in [0, 1) from a 64-bit hash of the given values.

    Unlike rand(seed), the value depends only on the row's content and the
    seed parts, never on partitioning or task order, so reruns and retries give
    the same draws.
    """
    h = F.xxhash64(*[col_(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def random_id(length: int, *parts: str | Column) -> Column:
    """A string of `length` letters and digits drawn from a hash of `parts`."""
    h = F.xxhash64(*[col_(p) for p in parts])
    base = len(ID_ALPHABET)
    positive = F.shiftrightunsigned(h, 1)
    chars = []
    for i in range(length):
        digit = F.pmod(int_div(positive, F.lit(base**i)), F.lit(base))
        chars.append(F.substring(F.lit(ID_ALPHABET), (digit + 1).cast("int"), 1))
    return F.concat(*chars)


def member_label(columns: tuple[str, ...]) -> Column:
    """Display label of a level member.

    No columns: "all". Otherwise the member's non-null values joined by ", ";
    an all-null member becomes the empty string.
    """
    if not columns:
        return F.lit("all")
    return F.concat_ws(", ", *[F.col(c) for c in columns])


def format_metric_value(metric: str | Column, value: str | Column) -> Column:
    """Display text of a metric value, chosen by the metric's name.

    Names containing "rate" are percentages with 2 decimals; names containing
    "transactions" are whole numbers with thousands separators; anything else
    has 2 decimals and no grouping.
    """
    m, v = col_(metric), col_(value)
    return (
        F.when(m.contains("rate"), F.concat(two_decimals(v * 100), F.lit("%")))
        .when(m.contains("transactions"), F.format_number(F.round(v, 0), 0))
        .otherwise(two_decimals(v))
    )


def two_decimals(value: str | Column) -> Column:
    """A number with exactly 2 decimals and no grouping.

    format_number rounds the exact binary value (half to even), as Python's
    format does, so 0.125 shows as 0.12 and 2.675 as 2.67; its thousands
    separators are removed.
    """
    return F.regexp_replace(F.format_number(col_(value), 2), ",", "")


def report_key(date: str | Column, metric: str | Column) -> Column:
    """The report key of an anomaly: yyyy-MM-dd, ' | ', metric."""
    return F.concat(F.date_format(col_(date), "yyyy-MM-dd"), F.lit(" | "), col_(metric))


def key_date(key: str | Column) -> Column:
    """Date part of a report key, split at the first ' | '; null if unparsable."""
    k = col_(key)
    pos = F.instr(k, " | ")
    head = F.when(pos > 0, k.substr(F.lit(1), pos - 1))
    return F.try_to_date(head, "yyyy-MM-dd")


def key_metric(key: str | Column) -> Column:
    """Metric part of a report key, everything after the first ' | '."""
    k = col_(key)
    pos = F.instr(k, " | ")
    return F.when(pos > 0, k.substr(pos + 3, F.length(k)))
