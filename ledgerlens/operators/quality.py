"""Data quality for raw payments: validation, quarantine and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.spec import DELIVERY_KEY, LABEL_DOMAINS, PAYMENT_COLUMNS, REQUIRED_NON_NULL


def failure_reason(columns: tuple[str, ...] = PAYMENT_COLUMNS) -> Column:
    """Name of the first column, in table order, that breaks the rules; null
    for a valid row.

    transaction_id and timestamp must be present; label columns must hold one
    of their allowed labels exactly (other case, spaces or no-break spaces
    fail). Other columns are not checked.
    """
    checks = []
    for c in columns:
        if c in REQUIRED_NON_NULL:
            checks.append((c, F.col(c).isNull()))
        elif c in LABEL_DOMAINS:
            allowed = [v for v in LABEL_DOMAINS[c] if v is not None]
            ok = F.col(c).isin(allowed)
            if None in LABEL_DOMAINS[c]:
                ok = F.col(c).isNull() | ok
            checks.append((c, ~F.coalesce(ok, F.lit(False))))
    expr = None
    for c, failed in checks:
        expr = F.when(failed, F.lit(c)) if expr is None else expr.when(failed, F.lit(c))
    return expr


def with_reason(payments: DataFrame) -> DataFrame:
    return payments.withColumn("reason", failure_reason(tuple(payments.columns)))


def valid_payments(payments: DataFrame) -> DataFrame:
    """Rows that pass validation, unchanged, repeats kept."""
    return with_reason(payments).where(F.col("reason").isNull()).drop("reason")


def quarantined_payments(payments: DataFrame) -> DataFrame:
    """Rows that fail validation with the name of the first failing column."""
    return with_reason(payments).where(F.col("reason").isNotNull())


def quarantine_summary(payments: DataFrame) -> DataFrame:
    """Rows per failure reason; reasons with no rows are absent."""
    return quarantined_payments(payments).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# White space around a label, no-break spaces and other Unicode separators included.
_AROUND = " \t\n\v\f\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repaired_label(column: str) -> Column:
    """The allowed label that a value spells in other case or with white space around it;
    any other value as it is.

    Of a decline reason only the part before the first colon counts, since some
    processors append a message. Most values are labels already and are taken as they are
    before any text is worked on.
    """
    value = F.col(column)
    labels = [v for v in LABEL_DOMAINS[column] if v is not None]
    compared = F.substring_index(value, ":", 1) if column == "decline_reason" else value
    plain = F.translate(F.btrim(compared, F.lit(_AROUND)), _UPPER, _LOWER)
    return F.when(value.isin(labels), value).when(plain.isin(labels), plain).otherwise(value)


def with_repaired_labels(payments: DataFrame) -> DataFrame:
    return payments.withColumns({c: repaired_label(c) for c in payments.columns if c in LABEL_DOMAINS})


def unrepairable_payments(payments: DataFrame) -> DataFrame:
    """Rows, as delivered, that fail validation even with repaired labels, with the name of
    the first column that does."""
    delivered = F.struct(*payments.columns).alias("delivered")
    repaired = with_repaired_labels(payments.select("*", delivered))
    reason = failure_reason(tuple(payments.columns))
    return repaired.select("delivered.*", reason.alias("reason")).where(F.col("reason").isNotNull())


def deduplicate_deliveries(payments: DataFrame, key: tuple[str, ...] = DELIVERY_KEY) -> DataFrame:
    """One row per payment delivered several times, the first delivery kept.

    Rows equal in every column but received_at (nulls equal) are one payment;
    the earliest received_at is kept. The aggregation combines map-side
    before its shuffle, so even a payment repeated very many times travels as
    one partial row per task.
    """
    deduped = payments.groupBy(*key).agg(F.min("received_at").alias("received_at"))
    return deduped.select(*payments.columns)
