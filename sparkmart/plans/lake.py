"""File-level jobs: sales cleaning to CSV and Parquet, the bronze/silver/gold
order lake, its file inventory, clustered point lookups, partition-pruned
range scans, CSV ingest with quarantine, and schema-drift appends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.functions.dates import ntz
from sparkmart.functions import line_amount, norm_key
from sparkmart.operators.changes import add_column, append_by_name, merge_newer
from sparkmart.operators.dedup import current_orders
from sparkmart.plans.orders import CURRENT_ORDERS_SQL, WS_SQL
from sparkmart.session import new_run_dir
from sparkmart.sources import load, schema_of
from sparkmart.sources.lake import (
    KeyRanges,
    inventory,
    key_ranges,
    read_csv,
    read_layer,
    write_clustered,
    write_csv,
    write_layer,
    write_parquet,
    write_partitioned,
)

MEDALLION_AS_OF = dt.datetime(2026, 1, 1)

CLEAN_SALES_DDL = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, price double, "
    "currency string, order_status string, order_date date, revenue double"
)


def _fingerprint(df: DataFrame) -> tuple:
    """Order-insensitive content check: row count and the sum of row hashes
    (one pass, no shuffle)."""
    row = df.select(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")
    ).first()
    return int(row["n"]), row["h"]


# -------------------------------------------------------- sales cleaning ---


def clean_sales(feed: DataFrame) -> DataFrame:
    """Drop rows without order_id or created_at; unknown customer -> 0;
    status trimmed and lower-cased; order date; exact revenue. No dedup."""
    kept = feed.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
    return kept.select(
        "order_id",
        F.coalesce(F.col("customer_id"), F.lit(0)).cast("bigint").alias("customer_id"),
        "product_id",
        "quantity",
        "price",
        "currency",
        norm_key("order_status").alias("order_status"),
        F.to_date("created_at").alias("order_date"),
        line_amount("quantity", "price").cast("double").alias("revenue"),
    )


def sales_cleaning_job(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """Clean, write CSV (header, ISO dates) and Parquet, read both back and
    check that they hold the same rows; returns the Parquet copy."""
    cleaned = clean_sales(feed)
    pq = write_parquet(cleaned, f"{out_root.rstrip('/')}/cleaned_sales_parquet")
    csv = write_csv(spark.read.parquet(pq), f"{out_root.rstrip('/')}/cleaned_sales_csv")
    from_pq = spark.read.parquet(pq)
    from_csv = read_csv(spark, csv, StructType.fromDDL(CLEAN_SALES_DDL))
    if _fingerprint(from_pq) != _fingerprint(from_csv):
        raise RuntimeError("CSV and Parquet copies of the cleaned sales differ")
    return from_pq


def run_sales_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_cleaning_job(spark, load(spark, data_dir, "order_feed"), new_run_dir(spark, "sales_cleaning"))


# ------------------------------------------------------------- medallion ---


def silver_orders(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current, non-deleted, completed orders with revenue and an audit stamp."""
    cur = current_orders(bronze)
    done = cur.where(norm_key("order_status") == "completed")
    return done.withColumn("revenue", line_amount("quantity", "price")).withColumn(
        "processed_at", ntz(as_of)
    )


def gold_by_product(silver: DataFrame) -> DataFrame:
    return silver.groupBy("product_id").agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def medallion_job(
    spark: SparkSession, feed: DataFrame, lake_root: str, as_of: dt.datetime = MEDALLION_AS_OF
) -> DataFrame:
    """Bronze (raw rows as landed), silver (completed current orders with
    revenue and processed_at), gold (revenue and orders per product). Each
    layer is read back from storage by the next; returns the gold dataset."""
    write_layer(feed, lake_root, "bronze", "orders")
    bronze = read_layer(spark, lake_root, "bronze", "orders")
    write_layer(silver_orders(bronze, as_of), lake_root, "silver", "orders")
    silver = read_layer(spark, lake_root, "silver", "orders")
    write_layer(gold_by_product(silver), lake_root, "gold", "revenue_by_product")
    # The file listing of the three layers, kept beside them.
    inventory(spark, lake_root).write.mode("overwrite").parquet(f"{lake_root.rstrip('/')}/_inventory")
    return read_layer(spark, lake_root, "gold", "revenue_by_product")


def run_lake_medallion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return medallion_job(spark, load(spark, data_dir, "order_feed"), new_run_dir(spark, "lake_medallion"))


def run_lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "lake_inventory")
    medallion_job(spark, load(spark, data_dir, "order_feed"), root)
    return inventory(spark, root)


# ------------------------------------------------------------- layouts ---


def lookup(spark: SparkSession, path: str, key: str, keys: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Rows of the clustered copy at `path` whose `key` is in `keys`.

    The keys' ranges select the folders to read; there are never more than
    the copy has. A semi-join then picks the rows."""
    wanted = keys.select(key).where(F.col(key).between(ranges.low, ranges.high)).distinct()
    folders = sorted(r[0] for r in wanted.select(ranges.number(key)).distinct().collect())
    near = spark.read.parquet(path).where(F.col("key_range").isin(folders))
    return near.join(wanted, key, "left_semi").drop("key_range")


def order_point_lookup(
    spark: SparkSession, feed: DataFrame, root: str, keys: DataFrame, folders: int | None = None
) -> DataFrame:
    ranges = key_ranges(feed, "order_id", folders)
    path = write_clustered(feed, f"{root.rstrip('/')}/order_feed_by_id", "order_id", ranges)
    return lookup(spark, path, "order_id", keys, ranges)


def run_order_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every order_id divisible by 100, plus -1 (absent)."""
    feed = load(spark, data_dir, "order_feed")
    wanted = feed.where(F.col("order_id") % 100 == 0).select("order_id").distinct()
    absent = spark.range(1).select(F.lit(-1).cast("bigint").alias("order_id"))
    return order_point_lookup(spark, feed, new_run_dir(spark, "point_lookup"), wanted.unionByName(absent))


def range_totals(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Totals over start..end (inclusive dates) of the date-partitioned copy;
    the partition filter prunes folders, the timestamp filter is exact."""
    rows = spark.read.parquet(path).where(
        F.col("change_date").between(F.lit(start), F.lit(end))
        & (F.col("updated_at") >= ntz(start))
        & (F.col("updated_at") < ntz(end + dt.timedelta(days=1)))
    )
    exact = F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(24,8)")
    return rows.agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.round(F.sum(exact), 2).cast("double").alias("value"),
    )


def order_date_range_scan(spark: SparkSession, feed: DataFrame, root: str, start: dt.date, end: dt.date) -> DataFrame:
    path = write_partitioned(
        feed.withColumn("change_date", F.to_date("updated_at")), f"{root.rstrip('/')}/order_feed_by_date",
        "change_date", within=["updated_at"],
    )
    return range_totals(spark, path, start, end)


def run_order_date_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_date_range_scan(
        spark, load(spark, data_dir, "order_feed"), new_run_dir(spark, "range_scan"),
        dt.date(2025, 6, 1), dt.date(2025, 6, 30),
    )


# ---------------------------------------------------------------- ingest ---


def ingest_csv(spark: SparkSession, path: str, schema: StructType, out_root: str) -> tuple[DataFrame, DataFrame, dict]:
    """Read landed CSV with a declared schema; lines that fail to parse go
    whole to quarantine with their raw text; typed rows are written as
    Parquet. Returns (loaded rows, quarantined lines, counts)."""
    raw = read_csv(spark, path, schema, corrupt_column="_raw_line")
    out = out_root.rstrip("/")
    flagged = raw.withColumn("__bad", F.col("_raw_line").isNotNull())
    write_parquet(flagged, f"{out}/_parsed")
    parsed = spark.read.parquet(f"{out}/_parsed")
    good = parsed.where(~F.col("__bad")).drop("__bad", "_raw_line")
    bad = parsed.where(F.col("__bad")).select(F.col("_raw_line").alias("raw_line"))
    write_parquet(good, f"{out}/orders")
    write_parquet(bad, f"{out}/quarantine")
    counts = parsed.groupBy("__bad").count().collect()
    summary = {("quarantined" if r["__bad"] else "loaded"): int(r["count"]) for r in counts}
    return spark.read.parquet(f"{out}/orders"), spark.read.parquet(f"{out}/quarantine"), summary


def order_feed_schema() -> StructType:
    return schema_of("order_feed")


def conform_drifted_batch(old: DataFrame, batch: DataFrame, column: str = "is_deleted", default: int = 0) -> DataFrame:
    """Add the missing column (with its default) to the older table, then
    append the drifted batch by column name in the full table order."""
    target = order_feed_schema()
    widened = add_column(old, column, "bigint", default)
    widened = widened.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    return append_by_name(widened, batch)


def upsert_snapshot(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of order changes to a snapshot: the newer
    (updated_at, ingested_at) wins, new orders are inserted."""
    return merge_newer(snapshot, batch, ["order_id"], ["updated_at", "ingested_at"])



# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the jobs return.

SALES_CLEANING_JOB_SQL = f"""
SELECT order_id, coalesce(customer_id, 0) AS customer_id, product_id, quantity, price, currency,
       lower(trim(order_status, {WS_SQL})) AS order_status, CAST(created_at AS DATE) AS order_date,
       CAST(round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,2)), 2) AS DOUBLE) AS revenue
FROM order_feed WHERE order_id IS NOT NULL AND created_at IS NOT NULL
"""

LAKE_MEDALLION_JOB_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT product_id, CAST(sum(revenue) AS DOUBLE) AS total_revenue, count(*) AS total_orders FROM done GROUP BY 1
"""

ORDER_POINT_LOOKUP_SQL = "SELECT * FROM order_feed WHERE order_id % 100 = 0 OR order_id = -1"

ORDER_DATE_RANGE_SCAN_SQL = """
SELECT count(*) AS feed_rows, count(DISTINCT order_id) AS orders,
       CAST(round(sum(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,2))), 2) AS DOUBLE) AS value
FROM order_feed WHERE updated_at >= TIMESTAMP '2025-06-01' AND updated_at < TIMESTAMP '2025-07-01'
"""
