"""Relational building blocks: extremes with ties, top-k with positions,
comparisons with a global or per-group mean, and orphan detection.

Comparisons with a mean are exact: `value * n > sum` on decimals or
integers, never against a rounded average. Global statistics are one-row
scalar subqueries (`DataFrame.scalar()`), which Spark evaluates once and
inlines as a value; per-group statistics are partially aggregated before
the shuffle and joined back on the group key, so a hot group is reduced
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-row aggregate of `df` as a scalar-subquery column."""
    return df.select(expr).scalar()


def ties_at_extreme(
    df: DataFrame, value: str, keys: Sequence[str] = (), largest: bool = True
) -> DataFrame:
    """Rows whose `value` equals the maximum (or minimum) of their group.

    With no `keys` the extreme is global. NULL values never qualify. Ties
    all appear.
    """
    pick = F.max if largest else F.min
    base = df.where(F.col(value).isNotNull())
    if not keys:
        return base.where(F.col(value) == scalar(base, pick(value)))
    renamed = {k: f"__k_{i}" for i, k in enumerate(keys)}
    best = base.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(pick(value).alias("__best"))
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = base.join(best, cond, "inner")
    return joined.where(F.col(value) == F.col("__best")).select(*base.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """First k rows under `order` with their 1-based position.

    `orderBy().limit()` is a distributed TakeOrderedAndProject: every task
    keeps its own k best rows, and only k x tasks rows meet at the end. The
    position window runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(position, F.row_number().over(w).cast("int"))


def above_group_mean(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose `value` is strictly greater than their group's mean.

    Adds `__sum` and `__n`, the group's sum and count of non-null values.
    """
    base = df.where(F.col(value).isNotNull())
    stats = base.groupBy(*keys).agg(F.sum(value).alias("__sum"), F.count(value).alias("__n"))
    joined = base.join(stats, list(keys), "inner")
    return joined.where(F.col(value) * F.col("__n") > F.col("__sum"))


def above_global_mean(df: DataFrame, value: str) -> tuple[DataFrame, Column, Column]:
    """Rows whose `value` beats the mean over all non-null values.

    Returns (rows, sum, count) where sum and count are scalar columns.
    """
    base = df.where(F.col(value).isNotNull())
    stats = base.agg(F.sum(value).alias("s"), F.count(value).alias("n"))
    s = stats.select("s").scalar()
    n = stats.select("n").scalar()
    return base.where(F.col(value) * n > s), s, n


def anti(left: DataFrame, right: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Left rows with no match (NOT EXISTS); NULL keys never match."""
    return left.join(right, on, "left_anti")


def semi(left: DataFrame, right: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Left rows with at least one match (EXISTS), each at most once."""
    return left.join(right, on, "left_semi")
