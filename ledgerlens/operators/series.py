"""Series of which some dates have no row: one row for every date of a calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATE, ORDINAL, LAST = "transaction_date", "_ordinal", "_last"


def with_ordinals(dates: DataFrame) -> DataFrame:
    """A table of one row per date with the date's number in order, from 1, and the last
    number. It is as long as the calendar, so one task numbers it."""
    return dates.withColumns(
        {
            ORDINAL: F.row_number().over(Window.orderBy(DATE)),
            LAST: F.count(F.lit(1)).over(Window.partitionBy()).cast("int"),
        }
    )


def on_every_date(series: DataFrame, keys: Sequence[str], calendar: DataFrame) -> tuple[DataFrame, str]:
    """Every series of `series` (a combination of `keys`, nulls included) with a row for each
    date of `calendar`, a table made by with_ordinals whose other columns come along.

    Returns the rows and the name of a column that tells those that `series` has from added
    ones. In added rows, `series`' own columns hold another date's values.
    """
    w = Window.partitionBy(*keys).orderBy("_own")
    own = series.join(calendar.select(DATE, F.col(ORDINAL).alias("_own"), LAST), DATE).drop(DATE)
    first = F.when(F.lag("_own").over(w).isNull(), F.lit(1)).otherwise(F.col("_own"))
    last = F.coalesce(F.lead("_own").over(w) - 1, F.col(LAST))
    spread = own.withColumns({"_from": first, "_to": last}).withColumn(ORDINAL, F.explode(F.sequence("_from", "_to")))
    present = (F.col("_own") == F.col(ORDINAL)).alias("_present")
    rows = spread.select(*[c for c in series.columns if c != DATE], ORDINAL, present)
    return rows.join(calendar.drop(LAST), ORDINAL), "_present"
