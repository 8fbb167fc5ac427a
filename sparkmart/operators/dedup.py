"""Deduplication: one row per business key, and identical-row removal.

`latest` keeps, per key, the first row of an explicit order that ends in
enough columns to make the choice deterministic. It is written as
`row_number() == 1`, which Spark plans with a partial `WindowGroupLimit`
before the shuffle: each map task forwards at most one row per key, so
replays and hot keys shrink before they cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per `keys` under `order` (a list of sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


# Version order of the order feed: newest change first, then newest arrival,
# then the greater status text; the remaining small columns only make fully
# identical timestamps deterministic. Wide free text (note) and columns no
# report reads for a version choice are left out on purpose: every column in
# this order must be read by every query that deduplicates the feed, so a
# column here defeats Parquet column pruning.
ORDER_VERSION_ORDER = (
    "updated_at",
    "ingested_at",
    "order_status",
    "is_deleted",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "currency",
    "created_at",
)


def version_order(columns: Sequence[str], preferred: Sequence[str] = ORDER_VERSION_ORDER) -> list[Column]:
    """Descending sort expressions over the preferred columns that exist."""
    present = set(columns)
    return [F.col(c).desc_nulls_last() for c in preferred if c in present]


def current_orders(feed: DataFrame, drop_deleted: bool = True) -> DataFrame:
    """The current version of every order.

    Per non-null order_id, the row with the latest updated_at, ties going to
    the latest ingested_at. With `drop_deleted`, orders whose current version
    is soft-deleted (is_deleted = 1) are removed. Raw values are kept.
    """
    rows = feed.where(F.col("order_id").isNotNull())
    cur = latest(rows, ["order_id"], version_order(rows.columns))
    if drop_deleted:
        cur = cur.where(F.coalesce(F.col("is_deleted"), F.lit(0)) != 1)
    return cur


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it from there.

    For results that a plan reads twice (for example a total and a filter
    against that total): the expensive part runs once, and the lineage is
    cut so that losing an executor does not re-run it.
    """
    from sparkmart.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows count once (NULL equals NULL)."""
    return df.dropDuplicates()
