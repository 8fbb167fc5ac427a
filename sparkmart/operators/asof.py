"""As-of lookup of a daily rate table (the rate in force on a date).

Rates exist on weekdays only, and a value dated on a weekend or holiday uses
the latest earlier rate. Instead of a non-equi join against the large side,
the rate table -- a fixed-size lookup -- is expanded into a calendar with
one row per key and day, carrying the latest rate forward. The large side
then joins it on (key, day), an ordinary equi-join that Spark can broadcast
or shuffle as sizes dictate. The calendar grows with the span of days and
the number of keys, never with the number of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_calendar(
    rates: DataFrame,
    key: str,
    date: str,
    value: str,
    until: Column | None = None,
) -> DataFrame:
    """Rows (key, day, rate_date, value): for each key and each day from its
    first rate date to `until` (default: its last rate date), the latest
    rate dated on or before that day."""
    bounds = rates.groupBy(key).agg(F.min(date).alias("__lo"), F.max(date).alias("__hi"))
    end = F.col("__hi") if until is None else F.greatest(F.col("__hi"), until)
    days = bounds.select(key, F.explode(F.sequence(F.col("__lo"), end)).alias("day"))
    dated = rates.select(F.col(key), F.col(date).alias("day"), F.col(date).alias("__rd"), F.col(value).alias("__v"))
    cal = days.join(dated, [key, "day"], "left")
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return cal.select(
        key,
        "day",
        F.last("__rd", ignorenulls=True).over(w).alias("rate_date"),
        F.last("__v", ignorenulls=True).over(w).alias(value),
    )
