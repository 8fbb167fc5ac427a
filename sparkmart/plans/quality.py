"""Profiling and data-quality checks on the order feed.

These run before loading: key checks, range checks, duplicate counting,
null counts, a numeric description with exact quartiles, the table's shape,
and cheap approximate percentiles. Each check is a single distributed job;
exact quartiles use a range-partitioned scan rather than collecting a
column into one aggregation buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.scan import sequence_scan
from sparkmart.sources import load

NUMERIC_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "sales_rep_id", "quantity", "price", "is_deleted"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_feed")


def null_keys(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows where any key column is NULL, repeated rows kept."""
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return df.where(cond).select(*columns)


def run_order_null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["order_id", "customer_id", "product_id", "quantity", "price", "order_status", "updated_at", "ingested_at"]
    return null_keys(_feed(spark, data_dir), ["order_id"], cols)


def duplicate_versions(df: DataFrame, keys: list[str], ignore: list[str]) -> DataFrame:
    """Keys seen in more than one row: `copies` rows, `variants` distinct rows
    among them (compared on all columns except `ignore`, NULL equal to NULL)."""
    compared = [c for c in df.columns if c not in ignore]
    rows = df.where(F.col(keys[0]).isNotNull()) if keys else df
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*compared)).alias("variants"),
    )
    return grouped.where(F.col("copies") > 1)


def run_order_duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_versions(_feed(spark, data_dir), ["order_id", "updated_at"], ["ingested_at"])


def range_violations(df: DataFrame) -> DataFrame:
    """One row per failing row and rule: negative price, non-positive quantity.

    Both rules are evaluated in one pass; a row failing both yields two rows.
    """
    reasons = F.filter(
        F.array(
            F.when(F.col("price") < 0, F.lit("negative_price")),
            F.when(F.col("quantity") <= 0, F.lit("non_positive_quantity")),
        ),
        lambda r: r.isNotNull(),
    )
    flagged = df.select("order_id", "updated_at", "ingested_at", "quantity", "price", reasons.alias("reasons"))
    flagged = flagged.where(F.size("reasons") > 0)
    return flagged.select(
        "order_id", "updated_at", "ingested_at", "quantity", "price", F.explode("reasons").alias("reason")
    )


def run_order_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_violations(_feed(spark, data_dir))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows and duplicate_rows (surplus whole-row copies)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    totals = per_row.agg(
        F.sum("n").cast("bigint").alias("total_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return totals.select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "distinct_rows",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def run_order_duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_count(_feed(spark, data_dir))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column in one pass, one output row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint")
    )


def run_order_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(_feed(spark, data_dir))


def describe_numeric(df: DataFrame, columns: list[str], quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact linear-interpolated quartiles, max;
    a column without values has count 0 and NULL for the rest.

    Values are unpivoted and counted, so only distinct values are shuffled and
    sorted. A distributed scan gives each its running count, which says where
    it stands among all values; two places per quantile and column are kept.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "column_name", "v")
    distinct = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    counted = sequence_scan(distinct, segment=["column_name"], order=["v"], running="n").drop("seq", "lag1")
    totals = counted.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    # One row per column.
    squares = F.sum(F.col("n") * F.pow(F.col("v") - F.col("mean"), 2))
    spread = counted.join(F.broadcast(totals.select("column_name", "mean", "count")), "column_name").groupBy("column_name")
    std = spread.agg(F.sqrt(squares / F.nullif(F.max("count") - 1, F.lit(0))).alias("std"))
    moments = totals.join(std, "column_name")
    qs = F.array(*[F.lit(float(x)) for x in quantiles])
    wanted = totals.select("column_name", "count", F.explode(qs).alias("q"))
    pos = F.col("q") * (F.col("count") - 1)
    wanted = wanted.select(
        "column_name", "q", (F.floor(pos) + 1).alias("lo"), (F.ceil(pos) + 1).alias("hi"),
        (pos - F.floor(pos)).alias("frac"),
    )
    picks = wanted.select("column_name", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("seq")).distinct()
    holds = (F.col("seq") <= F.col("running")) & (F.col("seq") > F.col("running") - F.col("n"))
    values = counted.join(F.broadcast(picks), "column_name").where(holds).select("column_name", "seq", "v")
    lo = values.select("column_name", F.col("seq").alias("lo"), F.col("v").alias("v_lo"))
    hi = values.select("column_name", F.col("seq").alias("hi"), F.col("v").alias("v_hi"))
    interp = wanted.join(lo, ["column_name", "lo"]).join(hi, ["column_name", "hi"]).select(
        "column_name", "q", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value")
    )
    pivoted = interp.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == x, F.col("value"))).alias(f"p{int(x * 100)}") for x in quantiles]
    )
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = every.join(moments.join(pivoted, "column_name", "left"), "column_name", "left")
    names = [f"p{int(x * 100)}" for x in quantiles]
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", *names, "max")


def run_order_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(_feed(spark, data_dir), NUMERIC_ORDER_COLUMNS)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, and the
    table's row and column counts."""
    spark = df.sparkSession
    cols = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(cols, "column_name string, position int, data_type string")
    rows = df.select(F.count(F.lit(1))).scalar()
    return meta.select(
        "column_name", "position", "data_type", rows.cast("bigint").alias("table_rows"),
        F.lit(len(cols)).cast("int").alias("table_columns"),
    )


def run_order_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_shape(_feed(spark, data_dir))


def approx_percentiles(
    values: DataFrame, column: str, pcts=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Greenwald-Khanna percentiles: each result is an input value whose rank
    is within n / accuracy of the exact rank. One pass, constant memory per
    task, partial sketches merged after the shuffle."""
    agg = values.agg(F.percentile_approx(column, list(pcts), accuracy).alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in pcts]).alias("pct"), F.col("vals").alias("value"))
    return agg.select(F.explode(pairs).alias("p")).select("p.pct", "p.value")


def run_order_value_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    values = feed.where(F.col("price").isNotNull()).select((F.col("quantity") * F.col("price")).alias("value"))
    return approx_percentiles(values, "value")


# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the checks return, over views named after the
# tables; the tests compare each check with its statement.

ORDER_NULL_KEY_CHECK_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_status, updated_at, ingested_at
FROM order_feed WHERE order_id IS NULL
"""

ORDER_DUPLICATE_KEY_CHECK_SQL = """
SELECT order_id, updated_at, count(*) AS copies,
       count(DISTINCT (customer_id, product_id, sales_rep_id, quantity, price, currency, order_status, ship_region,
                       channel, created_at, is_deleted, note)) AS variants
FROM order_feed WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

ORDER_RANGE_CHECK_SQL = """
SELECT order_id, updated_at, ingested_at, quantity, price, 'negative_price' AS reason FROM order_feed WHERE price < 0
UNION ALL
SELECT order_id, updated_at, ingested_at, quantity, price, 'non_positive_quantity' FROM order_feed WHERE quantity <= 0
"""

ORDER_DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed)) AS duplicate_rows
FROM order_feed
"""

ORDER_NULL_COUNTS_SQL = """
UNPIVOT (
    SELECT count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
           count(*) - count(product_id) AS product_id, count(*) - count(sales_rep_id) AS sales_rep_id,
           count(*) - count(quantity) AS quantity, count(*) - count(price) AS price,
           count(*) - count(currency) AS currency, count(*) - count(order_status) AS order_status,
           count(*) - count(ship_region) AS ship_region, count(*) - count(channel) AS channel,
           count(*) - count(created_at) AS created_at, count(*) - count(updated_at) AS updated_at,
           count(*) - count(is_deleted) AS is_deleted, count(*) - count(ingested_at) AS ingested_at,
           count(*) - count(note) AS note
    FROM order_feed
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

ORDER_NUMERIC_DESCRIBE_SQL = """
WITH v AS (
    UNPIVOT (SELECT CAST(order_id AS DOUBLE) AS order_id, CAST(customer_id AS DOUBLE) AS customer_id,
                    CAST(product_id AS DOUBLE) AS product_id, CAST(sales_rep_id AS DOUBLE) AS sales_rep_id,
                    CAST(quantity AS DOUBLE) AS quantity, price, CAST(is_deleted AS DOUBLE) AS is_deleted
             FROM order_feed)
    ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM v GROUP BY 1
"""

ORDER_TABLE_SHAPE_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM order_feed) AS table_rows, CAST(15 AS INTEGER) AS table_columns
FROM information_schema.columns WHERE table_name = 'order_feed'
"""
