"""Table changes as pure functions from the old table to the new one.

Parquet tables reject UPDATE, DELETE and MERGE, so each change returns the
new table as a DataFrame and the caller writes it as a new version:

* `upsert`       - replace whole rows by key, insert new keys
* `merge_newer`  - the same, but a change wins only when it is newer
* `update_where` - set columns on matching rows
* `soft_delete`  - flag rows deleted and bump their change time
* `add_column`   - add a column that existing rows read as a default
* `conform`      - line a drifted batch up with a table by column name
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.functions.dates import ntz
from sparkmart.operators.dedup import latest


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `changes` replace target rows with the same key; new keys are
    inserted. `changes` must hold one row per key (deduplicate first).
    Applying the same changes again gives the same table."""
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def merge_newer(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert where a change replaces the target row only if it is strictly
    newer on `order` (compared left to right); ties keep the target row.

    Both sides are unioned and reduced per key, one shuffle on the key.
    """
    cols = target.columns
    t = target.select(*cols).withColumn("__prio", F.lit(1))
    c = changes.select(*cols).withColumn("__prio", F.lit(0))
    both = t.unionByName(c)
    sort = [F.col(o).desc_nulls_last() for o in order] + [F.col("__prio").desc()]
    return latest(both, keys, sort).drop("__prio")


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where `cond` holds; other rows are unchanged."""
    return df.withColumns({name: F.when(cond, value).otherwise(F.col(name)) for name, value in assignments.items()})


def soft_delete(df: DataFrame, cond: Column, as_of, flag: str = "is_deleted", changed: str = "updated_at") -> DataFrame:
    """Flag matching rows deleted and move their change time to `as_of`, so
    the next incremental extract sees the delete."""
    return update_where(df, cond, {flag: F.lit(1).cast("bigint"), changed: ntz(as_of)})


def add_column(df: DataFrame, name: str, data_type: str, default) -> DataFrame:
    """Add a column that every existing row reads as `default`."""
    return df.withColumn(name, F.lit(default).cast(data_type))


def conform(batch: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Select `schema`'s columns from `batch` by name, in schema order.

    Columns the batch lacks read their default (or NULL); columns the table
    lacks are dropped. Types are cast to the table's; a cast Spark cannot
    perform fails the job at analysis, and under ANSI mode a value that
    cannot be converted fails it at run time, rather than loading NULL.
    """
    defaults = dict(defaults or {})
    present = {c.lower(): c for c in batch.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def append_by_name(table: DataFrame, batch: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """The table with the batch appended, matching columns by name."""
    return table.unionByName(conform(batch, table.schema, defaults))
