"""Exact money arithmetic.

Prices arrive as doubles. Summing doubles depends on the order of the rows,
so amounts are computed and summed as decimals and turned into doubles only
at the end. Casting a double to decimal uses its shortest decimal form, so
117.1 becomes exactly 117.1. Rounding is half up (away from zero), which is
what Spark's `round` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money after rounding: 2 places, room for 10**26 units.
MONEY = "decimal(28,2)"
_QTY = "decimal(18,0)"
_PRICE = "decimal(24,8)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """quantity x price, exact, rounded half up to 2 places; NULL if either is NULL."""
    product = _c(quantity).cast(_QTY) * _c(price).cast(_PRICE)
    return F.round(product, 2).cast(MONEY)


def sum_money(col: str | Column) -> Column:
    """Decimal sum (NULLs skipped; NULL when all are NULL)."""
    return F.sum(_c(col).cast(MONEY))


def money_to_double(col: str | Column) -> Column:
    return _c(col).cast("double")


def ratio_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero, once; NULL when den is 0 or NULL.

    A decimal quotient is already rounded, so a value just under a half would
    go up. Whole-number division of (2 num + den) by (2 den) decides exactly."""
    n, d = num.cast("decimal(30,8)"), den.cast("decimal(24,10)")
    scaled = F.call_function("div", F.abs(n) * (2 * 10**places) + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0)))
    value = (scaled.cast("decimal(20,0)") / 10**places).cast(f"decimal(28,{places})")
    return F.when((n < 0) != (d < 0), -value).otherwise(value)


def mean_half_up(col: str | Column, places: int = 2, in_scale: int = 2) -> Column:
    """Aggregate: exact mean of non-null values, rounded half up, as double.

    NULL when there is no non-null value.
    """
    c = _c(col)
    return ratio_half_up(F.sum(c.cast(f"decimal(28,{in_scale})")), F.count(c), places).cast("double")
