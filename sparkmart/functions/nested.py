"""Accessors for nested records (structs, arrays, maps) with defaults.

Absent, NULL and empty values all take the default, so a record with an
empty `timezones` list or no `currencies` map flattens cleanly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def field_or(col: str | Column, path: str, default) -> Column:
    """`col.a.b` or `default` when any level is NULL or absent."""
    c = _c(col)
    for part in path.split("."):
        c = c.getField(part)
    return F.coalesce(c, F.lit(default))


def first_or(col: str | Column, default) -> Column:
    """First array element, or `default` for a NULL or empty array.

    `get` returns NULL out of range, whereas `col[0]` raises under ANSI mode.
    """
    return F.coalesce(F.get(_c(col), 0), F.lit(default))


def first_key_or(col: str | Column, default) -> Column:
    """First key of a map in document order, or `default`."""
    return F.coalesce(F.get(F.map_keys(_c(col)), 0), F.lit(default))


def bucket_label(col: str | Column, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """Label by the first threshold the value reaches (largest first).

    `thresholds` is [(100_000_000, "Large"), (10_000_000, "Medium")] style;
    a NULL value gets the default.
    """
    c = _c(col)
    expr = None
    for bound, label in sorted(thresholds, key=lambda t: t[0], reverse=True):
        expr = F.when(c >= F.lit(bound), F.lit(label)) if expr is None else expr.when(c >= F.lit(bound), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
