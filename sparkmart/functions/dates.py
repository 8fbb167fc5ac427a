"""Time literals for `timestamp_ntz` columns.

The landed tables store wall-clock times without a zone. A Python datetime
passed to `F.lit` becomes a zoned timestamp interpreted in the Python
process's zone and compared in the session's zone, so a mark or a range
bound would shift with either setting. Literals built here are parsed
straight into `timestamp_ntz`, independent of both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A `timestamp_ntz` literal for a naive datetime (or midnight of a date)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a `timestamp_ntz` wall-clock
    time, computed from its date and time fields so that no zone (and no
    daylight-saving shift) enters the arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def month_starts(first: dt.date, newest: dt.datetime | None) -> list[dt.date]:
    """The first days of months from `first` on, up to the first one that lies
    after `newest` (only `first` without it)."""
    dates = [first]
    while newest is not None and dt.datetime.combine(dates[-1], dt.time()) <= newest:
        dates.append((dates[-1] + dt.timedelta(days=31)).replace(day=1))
    return dates
