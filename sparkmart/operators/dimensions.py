"""Dimensional modelling: type-1 and type-2 dimensions and surrogate keys.

A type-2 dimension keeps one row per version of a business key with
`start_date`, `end_date` (NULL while open) and `is_current`, valid over the
half-open interval [start_date, end_date). `opened_at` keeps the exact
change time that opened a version, so re-applying the same changes adds
nothing. Surrogate keys are dense integers continuing from the largest key
issued, numbered by a distributed scan rather than a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.operators.changes import upsert
from sparkmart.operators.dedup import latest, materialize
from sparkmart.operators.scan import sequence_scan
from sparkmart.sources.state import empty_table


def assign_keys(
    rows: DataFrame, order: Sequence[str], start_after: Column | int = 0, name: str = "surrogate_key"
) -> DataFrame:
    """Number `rows` 1, 2, ... in `order` (which must be unique) and add
    `start_after`: dense, gap-free keys continuing an existing sequence.
    Deterministic, so assigning again to the same input gives the same keys."""
    numbered = sequence_scan(rows, segment=[], order=list(order))
    offset = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return numbered.withColumn(name, (F.col("seq") + offset).cast("bigint")).drop("seq")


def resolve_ties(changes: DataFrame, keys: Sequence[str], ts: str, tie_order: Sequence[str]) -> DataFrame:
    """Rows sharing (keys, ts) collapse to the one greatest on `tie_order`
    (NULL lowest)."""
    return latest(changes, [*keys, ts], [F.col(c).desc_nulls_last() for c in tie_order])


def scd1_apply(dim: DataFrame, changes: DataFrame, keys: Sequence[str], ts: str, tie_order: Sequence[str]) -> DataFrame:
    """Type 1: one row per key holding the latest attributes, no history.

    A NULL in the newest row overwrites an older value. Re-applying the same
    changes gives the same table.
    """
    both = dim.unionByName(changes.select(*dim.columns)) if dim is not None else changes
    order = [F.col(ts).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_order]]
    return latest(both, list(keys), order)


def scd2_apply(
    dim: DataFrame | None, changes: DataFrame, keys: Sequence[str], tracked: Sequence[str], ts: str,
    key_col: str = "surrogate_key", complete: DataFrame | None = None,
) -> DataFrame:
    """Type 2: the dimension (new if `dim` is None) after `changes`; see
    `scd2_changes`."""
    if dim is None:
        return scd2_changes(scd2_empty(changes, keys, tracked, key_col), changes, keys, tracked, ts, key_col)
    changed = materialize(scd2_changes(dim, changes, keys, tracked, ts, key_col, complete))
    if complete is not None:
        dim = dim.join(complete.select(*keys).distinct(), list(keys), "left_anti").select(*changed.columns)
    return upsert(dim, changed, [key_col])


def scd2_empty(changes: DataFrame, keys: Sequence[str], tracked: Sequence[str], key_col: str = "surrogate_key") -> DataFrame:
    """A type-2 dimension without versions, for changes like these."""
    attrs = [f"`{f.name}` {f.dataType.simpleString()}" for f in changes.select(*keys, *tracked).schema]
    ends = ["start_date date", "end_date date", "is_current bigint", "opened_at timestamp_ntz"]
    return empty_table(changes.sparkSession, StructType.fromDDL(", ".join([f"{key_col} bigint", *attrs, *ends])))


def late_keys(changes: DataFrame, seen: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """The keys with a change that isn't newer than all rows seen before."""
    first = changes.groupBy(*keys).agg(F.min(ts).alias("__first"))
    newest = seen.join(first.select(*keys), list(keys), "left_semi").groupBy(*keys).agg(F.max(ts).alias("__newest"))
    return first.join(newest, list(keys)).where("__first <= __newest").select(*keys)


def scd2_changes(
    dim: DataFrame, changes: DataFrame, keys: Sequence[str], tracked: Sequence[str], ts: str,
    key_col: str = "surrogate_key", complete: DataFrame | None = None, last_key: int | None = None,
) -> DataFrame:
    """The versions that `changes` add to a type-2 dimension or alter in it.

    `changes` holds (keys, tracked, ts) rows, already deduplicated per
    (keys, ts). Per business key, the current version (if any) and the
    newer changes are taken in time order; a row opens a version when its
    tracked attributes differ, null-safely, from the previous row. The
    previous current version closes on the new version's start date. New
    versions get surrogate keys after the largest existing one, in order of
    opening time, then business key. Keys absent from `changes` stay open; `dim`
    may leave them out if `last_key` gives the largest surrogate key issued.

    A dimension alone can't say where a late change belongs, since rows that
    changed nothing left no trace in it. For business keys with late changes,
    `complete` therefore holds all their rows, old and new, and their history
    is built anew. A version keeps its surrogate key, also if a late change
    moves its start. Only a late row with the same change time as the row that
    opened a version can replace that version, and its key is then gone."""
    attrs = [*keys, *tracked]
    current = dim.where(F.col("is_current") == 1)
    base = current.select(*attrs, F.col("opened_at").alias(ts), F.lit(1).alias("__old"))
    last_open = current.select(*keys, F.col("opened_at").alias("__since"))
    newer = changes.select(*attrs, ts).join(last_open, list(keys), "left")
    newer = newer.where(F.col("__since").isNull() | (F.col(ts) > F.col("__since"))).drop("__since")
    if complete is not None:
        redone = complete.select(*keys).distinct()
        base, newer = (rows.join(redone, list(keys), "left_anti") for rows in (base, newer))
        newer = newer.unionByName(complete.select(*attrs, ts))
    seq = base.unionByName(newer.withColumn("__old", F.lit(0))).withColumn(
        "__attrs", F.struct(*[F.col(c) for c in tracked])
    )

    # Previous row's attributes per key, in time order. A distributed scan
    # rather than a per-key window: one business key with a very long
    # history is split over many tasks instead of landing in one.
    compared = sequence_scan(seq, segment=list(keys), order=[ts], lag_of="__attrs")
    opens = (F.col("__old") == 0) & (F.col("lag1").isNull() | ~F.col("__attrs").eqNullSafe(F.col("lag1")))
    opened = compared.where(opens | (F.col("__old") == 1)).select(*attrs, ts, "__old")

    # Next opening time per key (the version's end): the previous row in
    # reverse time order, again by a distributed scan.
    versions = sequence_scan(opened, segment=list(keys), order=[F.col(ts).desc()], lag_of=ts)
    versions = versions.withColumnRenamed("lag1", "__next")
    new_rows = versions.where(F.col("__old") == 0).select(*attrs, ts, "__next")
    closing = versions.where((F.col("__old") == 1) & F.col("__next").isNotNull()).select(*keys, "__next")

    held = None
    if complete is not None:
        old = dim.join(redone, list(keys), "left_semi").select(
            *[F.col(k).alias(f"__{k}") for k in keys], F.col(key_col).alias("__held"), F.col("opened_at").alias("__opened")
        )
        inside = (F.col("__opened") >= F.col(ts)) & (F.col("__next").isNull() | (F.col("__opened") < F.col("__next")))
        for k in keys:
            inside &= F.col(k) == F.col(f"__{k}")
        matched = new_rows.join(old, inside, "left").groupBy(*attrs, ts, "__next")
        new_rows = materialize(matched.agg(F.min_by("__held", "__opened").alias("__held")))
        held = new_rows.where(F.col("__held").isNotNull()).withColumnRenamed("__held", key_col)
        new_rows = new_rows.where(F.col("__held").isNull()).drop("__held")

    if last_key is None:
        last_key = dim.select(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()
    keyed = assign_keys(new_rows, [ts, *keys], last_key, key_col)
    fresh = (keyed if held is None else keyed.unionByName(held)).select(
        key_col,
        *attrs,
        F.to_date(ts).alias("start_date"),
        F.to_date("__next").alias("end_date"),
        F.when(F.col("__next").isNull(), 1).otherwise(0).cast("bigint").alias("is_current"),
        F.col(ts).alias("opened_at"),
    )
    closed = current.join(closing, list(keys)).select(
        key_col, *attrs, "start_date", F.to_date("__next").alias("end_date"),
        F.lit(0).cast("bigint").alias("is_current"), "opened_at",
    )
    return closed.unionByName(fresh)


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current") == 1)
