"""Order analytics over the order change feed.

Reports read the order snapshot: the current version of every order, soft
deletes included (`order_snapshot`, built by `operators.dedup.current_orders`).
Each `run_*` job builds the snapshot from the feed; a deployment running
many reports builds it once, materializes it, and passes it to each report
function, so the feed is deduplicated (one shuffle) once instead of once
per report. Revenue is `quantity x price` as an
exact decimal rounded half up to 2 places per order; sums stay decimal and
become doubles only in the output. Free-text categories (status, region) are
trimmed of white space and lower-cased before grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import line_amount, mean_half_up, money_to_double, norm_key, ratio_half_up, sum_money
from sparkmart.functions.dates import ntz_micros
from sparkmart.operators.dedup import current_orders, materialize
from sparkmart.operators.relational import top_k
from sparkmart.operators.scan import ranked_scan, sequence_scan
from sparkmart.sources import load


def feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_feed")


def order_snapshot(feed: DataFrame) -> DataFrame:
    """Latest version of every order (non-null order_id), soft deletes
    included, raw columns."""
    return current_orders(feed, drop_deleted=False)


def snapshot_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_snapshot(feed_of(spark, data_dir))


def live(orders: DataFrame) -> DataFrame:
    """Orders whose current version is not soft-deleted."""
    return orders.where(F.coalesce(F.col("is_deleted"), F.lit(0)) != 1)


def completed(df: DataFrame) -> DataFrame:
    """Orders whose status is 'completed' after trimming, ignoring case."""
    return df.where(norm_key("order_status") == F.lit("completed"))


def with_revenue(df: DataFrame, name: str = "revenue") -> DataFrame:
    return df.withColumn(name, line_amount("quantity", "price"))


def completed_revenue(orders: DataFrame) -> DataFrame:
    """Non-deleted, completed orders of a snapshot with their exact revenue."""
    return with_revenue(completed(live(orders)))


# ---------------------------------------------------------------- dedup ---


def latest_order_version(orders: DataFrame) -> DataFrame:
    """One row per non-null order_id: its latest version, raw, deletes included."""
    cols = [
        "order_id", "customer_id", "product_id", "quantity", "price", "currency",
        "order_status", "created_at", "updated_at", "is_deleted", "ingested_at",
    ]
    return orders.select(*cols)


def run_latest_order_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_order_version(snapshot_of(spark, data_dir))


# ------------------------------------------------------------- by period ---


def revenue_by_period(orders: DataFrame, period_col: str, period_expr) -> DataFrame:
    rows = completed_revenue(orders)
    return rows.groupBy(period_expr.alias(period_col)).agg(
        F.count(F.lit(1)).alias("orders"),
        money_to_double(sum_money("revenue")).alias("revenue"),
    )


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per order date."""
    return revenue_by_period(orders, "order_date", F.to_date("created_at"))


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per calendar month ('yyyy-MM')."""
    return revenue_by_period(orders, "month", F.date_format("created_at", "yyyy-MM"))


def run_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_day(snapshot_of(spark, data_dir))


def run_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_month(snapshot_of(spark, data_dir))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Current orders per normalised status; soft-deleted orders count."""
    cur = orders
    status = norm_key("order_status")
    return (
        cur.where(status.isNotNull())
        .groupBy(status.alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def run_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_counts(snapshot_of(spark, data_dir))


def region_revenue_summary(orders: DataFrame) -> DataFrame:
    """Completed order count, revenue and mean revenue per shipping region."""
    rows = completed_revenue(orders)
    return rows.groupBy(norm_key("ship_region").alias("ship_region")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_to_double(sum_money("revenue")).alias("total_revenue"),
        mean_half_up("revenue").alias("avg_revenue"),
    )


def run_region_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_revenue_summary(snapshot_of(spark, data_dir))


# ------------------------------------------------------------ customers ---


def live_orders_with_revenue(orders: DataFrame) -> DataFrame:
    """Non-deleted orders of a snapshot, any status, with revenue."""
    return with_revenue(live(orders))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: current order count, total spend and mean order value."""
    rows = live_orders_with_revenue(orders).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_to_double(sum_money("revenue")).alias("total_spend"),
        mean_half_up("revenue").alias("avg_order_value"),
    )


def run_customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_summary(snapshot_of(spark, data_dir))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Exact decimal spend per non-null customer over current orders."""
    rows = live_orders_with_revenue(orders).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(sum_money("revenue").alias("total_spend"))


def top_spenders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest spend, ties broken by customer_id."""
    spend = customer_spend(orders).where(F.col("total_spend").isNotNull())
    best = top_k(spend, [F.col("total_spend").desc(), F.col("customer_id").asc()], k)
    return best.select("position", "customer_id", money_to_double("total_spend").alias("total_spend"))


def run_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spenders(snapshot_of(spark, data_dir))


def repeat_buyers(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Customers owning at least `min_orders` current orders."""
    cur = live(orders).where(F.col("customer_id").isNotNull())
    counts = cur.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders)


def run_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_buyers(snapshot_of(spark, data_dir))


def inactive_customers(orders: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Customers whose latest current order date is before as_of - days."""
    cur = live(orders).where(F.col("customer_id").isNotNull())
    last = cur.groupBy("customer_id").agg(F.to_date(F.max("created_at")).alias("last_order_date"))
    return last.where(F.col("last_order_date") < F.date_sub(F.lit(as_of), days))


def run_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inactive_customers(snapshot_of(spark, data_dir), dt.date(2026, 1, 1))


def customer_largest_order(orders: DataFrame) -> DataFrame:
    """Per customer, the order with the highest revenue (larger order_id on ties).

    A max over a struct is an ordinary aggregate with a map-side partial
    step, so one very large customer never lands whole in one task.
    """
    rows = live_orders_with_revenue(orders).where(
        F.col("revenue").isNotNull() & F.col("customer_id").isNotNull()
    )
    best = rows.groupBy("customer_id").agg(
        F.max(F.struct("revenue", "order_id", "product_id", "created_at")).alias("m")
    )
    return best.select(
        "customer_id", "m.order_id", money_to_double("m.revenue").alias("revenue"),
        "m.product_id", "m.created_at",
    )


def run_customer_largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_largest_order(snapshot_of(spark, data_dir))


def customer_first_last_order(orders: DataFrame) -> DataFrame:
    """Each customer's first and last current order (by created_at, order_id)."""
    rows = live_orders_with_revenue(orders).where(F.col("customer_id").isNotNull())
    key = F.struct("created_at", "order_id", "revenue")
    agg = rows.groupBy("customer_id").agg(F.min(key).alias("f"), F.max(key).alias("l"))
    return agg.select(
        "customer_id",
        F.col("f.order_id").alias("first_order_id"),
        money_to_double("f.revenue").alias("first_revenue"),
        F.col("l.order_id").alias("last_order_id"),
        money_to_double("l.revenue").alias("last_revenue"),
    )


def run_customer_first_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_first_last_order(snapshot_of(spark, data_dir))


def ranked_customer_orders(orders: DataFrame) -> DataFrame:
    return live_orders_with_revenue(orders).where(
        F.col("revenue").isNotNull() & F.col("customer_id").isNotNull()
    )


def top_orders_per_customer(orders: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's n largest orders by revenue, ties to the smaller order_id.

    `row_number() <= n` is planned with a partial WindowGroupLimit before
    the shuffle, so each task forwards at most n rows per customer.
    """
    rows = ranked_customer_orders(orders)
    w = Window.partitionBy("customer_id").orderBy(F.col("revenue").desc(), F.col("order_id").asc())
    ranked = rows.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
    return ranked.select("customer_id", "order_id", money_to_double("revenue").alias("revenue"), "position")


def run_top_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_orders_per_customer(snapshot_of(spark, data_dir))


def nth_distinct_value_orders(orders: DataFrame, n: int = 2) -> DataFrame:
    """Orders at each customer's n-th highest distinct revenue, ties included."""
    rows = ranked_customer_orders(orders)
    w = Window.partitionBy("customer_id").orderBy(F.col("revenue").desc())
    ranked = rows.withColumn("__dr", F.dense_rank().over(w)).where(F.col("__dr") == n)
    return ranked.select("customer_id", "order_id", money_to_double("revenue").alias("revenue"))


def run_second_largest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return nth_distinct_value_orders(snapshot_of(spark, data_dir), 2)


# ---------------------------------------------------------------- top-k ---


def largest_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k current orders with the highest revenue."""
    rows = live_orders_with_revenue(orders).where(F.col("revenue").isNotNull())
    best = top_k(rows, [F.col("revenue").desc(), F.col("order_id").asc()], k)
    return best.select("position", "order_id", money_to_double("revenue").alias("revenue"))


def run_largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_orders(snapshot_of(spark, data_dir))


def product_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue per product; products without revenue left out."""
    rows = completed_revenue(orders)
    agg = rows.groupBy("product_id").agg(sum_money("revenue").alias("revenue"))
    return agg.where(F.col("revenue").isNotNull())


def product_revenue_extremes(orders: DataFrame, k: int = 5) -> DataFrame:
    """Top k and bottom k products by completed revenue, as one distinct list."""
    rev = product_revenue(orders)
    top = rev.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    bottom = rev.orderBy(F.col("revenue").asc(), F.col("product_id").asc()).limit(k)
    both = top.union(bottom).distinct()
    return both.select("product_id", money_to_double("revenue").alias("revenue"))


def run_product_revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_revenue_extremes(snapshot_of(spark, data_dir))


# ------------------------------------------------------- versus the mean ---


def customers_above_average_total(orders: DataFrame) -> DataFrame:
    """Customers whose completed revenue total beats the mean of all totals."""
    rows = completed_revenue(orders).where(F.col("customer_id").isNotNull())
    totals = rows.groupBy("customer_id").agg(sum_money("revenue").alias("total"))
    totals = materialize(totals.where(F.col("total").isNotNull()))
    stats = totals.agg(F.sum("total").alias("s"), F.count("total").alias("n"))
    s, n = stats.select("s").scalar(), stats.select("n").scalar()
    avg_total = ratio_half_up(s, n)
    return totals.where(F.col("total") * n > s).select(
        "customer_id", money_to_double("total").alias("total"), avg_total.cast("double").alias("avg_total")
    )


def run_customers_above_average_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_above_average_total(snapshot_of(spark, data_dir))


def orders_above_average_value(orders: DataFrame) -> DataFrame:
    """Current orders whose revenue beats the mean revenue of all current orders."""
    rows = materialize(live_orders_with_revenue(orders).select("order_id", "revenue"))
    stats = rows.agg(F.sum("revenue").alias("s"), F.count("revenue").alias("n"))
    s, n = stats.select("s").scalar(), stats.select("n").scalar()
    avg = ratio_half_up(s, n)
    return rows.where(F.col("revenue") * n > s).select(
        "order_id", money_to_double("revenue").alias("revenue"), avg.cast("double").alias("avg_revenue")
    )


def run_orders_above_average_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_above_average_value(snapshot_of(spark, data_dir))


# -------------------------------------------------------------- windows ---


def monthly_running_revenue(orders: DataFrame) -> DataFrame:
    """Running completed revenue that restarts each calendar month.

    A month is a huge window partition (a 24-month feed has 24 keys), so the
    running sum is a distributed segmented scan, not a per-month window.
    """
    rows = completed_revenue(orders).where(F.col("price").isNotNull())
    rows = rows.select(
        "order_id", F.date_format("created_at", "yyyy-MM").alias("month"), "created_at", "revenue"
    )
    scanned = sequence_scan(
        rows, segment=["month"], order=["created_at", "order_id"], running="revenue"
    )
    return scanned.select(
        "order_id", "month", "created_at", money_to_double("revenue").alias("revenue"),
        money_to_double("running").alias("running_in_month"),
    )


def run_monthly_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_running_revenue(snapshot_of(spark, data_dir))


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Completed revenue per month, the previous month's and the growth %.

    The window runs over the monthly aggregate (one row per month), which
    is small whatever the size of the feed.
    """
    rows = completed_revenue(orders).where(F.col("price").isNotNull())
    months = rows.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        sum_money("revenue").alias("revenue")
    )
    # The step over the monthly rows reads best as SQL; `spark.sql` with a
    # frame argument plans it together with the aggregate above.
    growth = rows.sparkSession.sql(
        """
        SELECT month, revenue, prev_revenue,
               sign(revenue - prev_revenue) * sign(prev_revenue)
                 * ((abs(revenue - prev_revenue) * 20000 + abs(prev_revenue)) div nullif(abs(prev_revenue) * 2, 0)) / 100 AS growth_pct
        FROM (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue FROM {months})
        """,
        months=months,
    )
    return growth.select(
        "month", money_to_double("revenue").alias("revenue"),
        money_to_double("prev_revenue").alias("prev_revenue"), F.col("growth_pct").cast("double").alias("growth_pct"),
    )


def run_monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_growth(snapshot_of(spark, data_dir))


def order_global_sequence(orders: DataFrame) -> DataFrame:
    """Number all current orders by (created_at, order_id) and give the gap
    in whole seconds since the previous order.

    There is no partition key, so a plain window would put every order in
    one task; the distributed scan range-partitions the orders instead.
    """
    cur = live(orders).select("order_id", "created_at")
    scanned = sequence_scan(cur, segment=[], order=["created_at", "order_id"], lag_of="created_at")
    # Whole seconds between wall-clock times, rounded down, with no zone or
    # daylight-saving shift involved.
    gap = F.floor((ntz_micros("created_at") - ntz_micros("lag1")) / F.lit(1_000_000)).cast("bigint")
    return scanned.select("order_id", "created_at", F.col("seq").cast("bigint").alias("seq"), gap.alias("gap_seconds"))


def run_order_global_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_global_sequence(snapshot_of(spark, data_dir))


def window_feature_rows(orders: DataFrame) -> DataFrame:
    """Completed current orders with customer and price, plus revenue."""
    rows = completed_revenue(orders).where(F.col("customer_id").isNotNull() & F.col("price").isNotNull())
    return rows.select("order_id", "customer_id", "created_at", "ship_region", "revenue")


def order_window_features(orders: DataFrame) -> DataFrame:
    """Per-customer order features: dense revenue rank, running total,
    previous revenue, change, trend, 3-order moving average and share.

    Customers are skewed (one account holds a tenth of the feed), so the
    ordered features come from distributed scans that split a hot customer
    across tasks, and the customer total is a partially aggregated join.
    """
    rows = window_feature_rows(orders)
    seq = sequence_scan(
        rows, segment=["customer_id"], order=["created_at", "order_id"], running="revenue", lag_of="revenue", lags=2
    )
    ranks = ranked_scan(
        rows.select("order_id", "customer_id", "revenue"),
        segment=["customer_id"], key="revenue", descending=True, tiebreak=["order_id"],
    ).select("order_id", F.col("dense_rank").alias("revenue_rank"))
    totals = rows.groupBy("customer_id").agg(F.sum("revenue").alias("customer_total"))
    out = seq.join(ranks, "order_id").join(totals, "customer_id")
    change = F.col("revenue") - F.col("lag1")
    window_sum = F.col("revenue") + F.coalesce(F.col("lag1"), F.lit(0)) + F.coalesce(F.col("lag2"), F.lit(0))
    window_n = F.lit(1) + F.col("lag1").isNotNull().cast("int") + F.col("lag2").isNotNull().cast("int")
    trend = F.when(change > 0, "UP").when(change < 0, "DOWN").otherwise("FIRST ORDER")
    pct = ratio_half_up(F.col("revenue") * 100, F.col("customer_total"))
    return out.select(
        "order_id", "customer_id", "created_at",
        money_to_double("revenue").alias("revenue"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        money_to_double("running").alias("running_total"),
        money_to_double("lag1").alias("prev_order_revenue"),
        money_to_double(F.round(change, 2)).alias("revenue_change"),
        trend.alias("trend"),
        money_to_double(ratio_half_up(window_sum, window_n)).alias("moving_avg_3"),
        money_to_double("customer_total").alias("customer_total"),
        money_to_double(pct).alias("pct_of_customer_total"),
    )


# ------------------------------------------------------- recent / share ---


def recent_orders(orders: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Current orders created in the `days` days up to `as_of`
    (as_of - days <= created date <= as_of), with their revenue."""
    cur = live_orders_with_revenue(orders)
    day = F.to_date("created_at")
    rows = cur.where((day >= F.date_sub(F.lit(as_of), days)) & (day <= F.lit(as_of)))
    return rows.select("order_id", "customer_id", "created_at", money_to_double("revenue").alias("revenue"))


def run_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_orders(snapshot_of(spark, data_dir), dt.date(2025, 12, 31))


def channel_order_share(orders: DataFrame) -> DataFrame:
    """Current orders and revenue per sales channel, with each channel's
    share of all revenue in percent. The share's window runs over the
    per-channel aggregate (a handful of rows), never over orders."""
    rows = live_orders_with_revenue(orders)
    per = rows.groupBy(norm_key("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), sum_money("revenue").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy())
    share = ratio_half_up(F.col("revenue") * 100, total)
    return per.select(
        "channel", "orders", money_to_double("revenue").alias("revenue"),
        money_to_double(share).alias("revenue_share_pct"),
    )


def run_channel_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_order_share(snapshot_of(spark, data_dir))


# ------------------------------------------------------------ calendar ---


def date_dimension_build(feed: DataFrame) -> DataFrame:
    """Calendar rows for every distinct created_at date (weekday 1 = Monday)."""
    d = feed.select(F.to_date("created_at").alias("date_id")).distinct()
    return d.select(
        "date_id",
        F.year("date_id").cast("int").alias("year"),
        F.month("date_id").cast("int").alias("month"),
        F.dayofmonth("date_id").cast("int").alias("day"),
        (F.weekday("date_id") + 1).cast("int").alias("weekday"),
    )


def run_date_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_dimension_build(feed_of(spark, data_dir))



FEATURE_INPUT = (
    "order_id", "customer_id", "quantity", "price", "order_status", "ship_region", "created_at", "is_deleted",
)


def run_order_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze: the order columns that the features and the region report
    read; silver: the feature rows; gold: completed revenue by region."""
    from sparkmart.session import new_run_dir
    from sparkmart.sources.lake import write_layer, read_layer

    root = new_run_dir(spark, "order_window_features")
    write_layer(snapshot_of(spark, data_dir).select(*FEATURE_INPUT), root, "bronze", "orders")
    orders = read_layer(spark, root, "bronze", "orders")
    write_layer(order_window_features(orders), root, "silver", "order_features")
    write_layer(region_revenue_summary(orders), root, "gold", "revenue_by_region")
    return read_layer(spark, root, "silver", "order_features")


# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the order reports return, over views named
# after the tables; the tests compare each report with its statement.

WS_SQL = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def half_up_sql(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero to 2 places, computed
    exactly in integers (num and den have at most 2 decimals); NULL when
    den is 0 or NULL. DuckDB divides decimals in floating point, so its own
    round() can land on the wrong side of a .xx5."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * 100 + abs({d})) // (2 * abs({d}))) / 100.0 END"
    )
REVENUE_SQL = "round(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,2)), 2)"
CURRENT_ORDERS_SQL = f"""
latest_versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, order_status DESC NULLS LAST,
                     is_deleted DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                     quantity DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST,
                     created_at DESC NULLS LAST
        ) AS rn
        FROM order_feed WHERE order_id IS NOT NULL
    ) WHERE rn = 1
),
cur AS (
    SELECT *, {REVENUE_SQL} AS revenue, lower(trim(order_status, {WS_SQL})) AS status_key
    FROM latest_versions WHERE coalesce(is_deleted, 0) <> 1
),
done AS (SELECT * FROM cur WHERE status_key = 'completed')
"""

REVENUE_BY_DAY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT CAST(created_at AS DATE) AS order_date, count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM done GROUP BY 1
"""

REVENUE_BY_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM done GROUP BY 1
"""

ORDER_STATUS_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT lower(trim(order_status, {WS_SQL})) AS status, count(*) AS orders
FROM latest_versions WHERE order_status IS NOT NULL GROUP BY 1
"""

LATEST_ORDER_VERSION_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, customer_id, product_id, quantity, price, currency, order_status, created_at, updated_at,
       is_deleted, ingested_at
FROM latest_versions
"""

REGION_REVENUE_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT lower(trim(ship_region, {WS_SQL})) AS ship_region, count(*) AS total_orders,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       CAST({half_up_sql("sum(revenue)", "count(revenue)")} AS DOUBLE) AS avg_revenue
FROM done GROUP BY 1
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT customer_id, count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS total_spend,
       CAST({half_up_sql("sum(revenue)", "count(revenue)")} AS DOUBLE) AS avg_order_value
FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
"""

TOP_SPENDERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
spend AS (SELECT customer_id, sum(revenue) AS s FROM cur WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY s DESC, customer_id) AS INTEGER) AS position, customer_id,
       CAST(s AS DOUBLE) AS total_spend
FROM spend WHERE s IS NOT NULL ORDER BY s DESC, customer_id LIMIT 10
"""

REPEAT_BUYERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT customer_id, count(*) AS orders FROM cur WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

INACTIVE_CUSTOMERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT customer_id, CAST(max(created_at) AS DATE) AS last_order_date
FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
HAVING CAST(max(created_at) AS DATE) < DATE '2025-10-03'
"""

CUSTOMER_LARGEST_ORDER_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, order_id DESC) AS rn
    FROM cur WHERE revenue IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, order_id, CAST(revenue AS DOUBLE) AS revenue, product_id, created_at FROM ranked WHERE rn = 1
"""

CUSTOMER_FIRST_LAST_ORDER_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS f,
              row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC) AS l
    FROM cur WHERE customer_id IS NOT NULL
)
SELECT a.customer_id, a.order_id AS first_order_id, CAST(a.revenue AS DOUBLE) AS first_revenue,
       b.order_id AS last_order_id, CAST(b.revenue AS DOUBLE) AS last_revenue
FROM ranked a JOIN ranked b ON a.customer_id = b.customer_id AND a.f = 1 AND b.l = 1
"""

TOP_ORDERS_PER_CUSTOMER_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
ranked AS (
    SELECT customer_id, order_id, revenue,
           row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, order_id) AS position
    FROM cur WHERE revenue IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, order_id, CAST(revenue AS DOUBLE) AS revenue, CAST(position AS INTEGER) AS position
FROM ranked WHERE position <= 3
"""

SECOND_LARGEST_ORDER_PER_CUSTOMER_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
ranked AS (
    SELECT customer_id, order_id, revenue, dense_rank() OVER (PARTITION BY customer_id ORDER BY revenue DESC) AS dr
    FROM cur WHERE revenue IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, order_id, CAST(revenue AS DOUBLE) AS revenue FROM ranked WHERE dr = 2
"""

LARGEST_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, order_id) AS INTEGER) AS position, order_id,
       CAST(revenue AS DOUBLE) AS revenue
FROM cur WHERE revenue IS NOT NULL ORDER BY revenue DESC, order_id LIMIT 10
"""

PRODUCT_REVENUE_EXTREMES_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
p AS (SELECT product_id, sum(revenue) AS revenue FROM done GROUP BY 1 HAVING sum(revenue) IS NOT NULL),
top5 AS (SELECT * FROM p ORDER BY revenue DESC, product_id LIMIT 5),
bottom5 AS (SELECT * FROM p ORDER BY revenue, product_id LIMIT 5)
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue FROM (SELECT * FROM top5 UNION SELECT * FROM bottom5)
"""

CUSTOMERS_ABOVE_AVERAGE_TOTAL_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
t AS (
    SELECT customer_id, sum(revenue) AS total FROM done WHERE customer_id IS NOT NULL
    GROUP BY 1 HAVING sum(revenue) IS NOT NULL
),
a AS (SELECT sum(total) AS s, count(total) AS n FROM t)
SELECT customer_id, CAST(total AS DOUBLE) AS total,
       CAST({half_up_sql("s", "n")} AS DOUBLE) AS avg_total
FROM t, a WHERE total * n > s
"""

ORDERS_ABOVE_AVERAGE_VALUE_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
a AS (SELECT sum(revenue) AS s, count(revenue) AS n FROM cur)
SELECT order_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST({half_up_sql("s", "n")} AS DOUBLE) AS avg_revenue
FROM cur, a WHERE revenue * n > s
"""

MONTHLY_RUNNING_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, strftime(created_at, '%Y-%m') AS month, created_at, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (
           PARTITION BY strftime(created_at, '%Y-%m') ORDER BY created_at, order_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_in_month
FROM done WHERE price IS NOT NULL
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
m AS (SELECT strftime(created_at, '%Y-%m') AS month, sum(revenue) AS revenue FROM done WHERE price IS NOT NULL GROUP BY 1),
g AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_revenue,
       CAST({half_up_sql("(revenue - prev) * 100", "prev")} AS DOUBLE) AS growth_pct
FROM g
"""

ORDER_GLOBAL_SEQUENCE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, created_at, row_number() OVER (ORDER BY created_at, order_id) AS seq,
       CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER (ORDER BY created_at, order_id))) / 1000000)
            AS BIGINT) AS gap_seconds
FROM cur
"""

ORDER_WINDOW_FEATURES_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
f AS (
    SELECT order_id, customer_id, created_at, revenue,
           dense_rank() OVER (PARTITION BY customer_id ORDER BY revenue DESC) AS revenue_rank,
           sum(revenue) OVER w AS running_total,
           lag(revenue) OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS prev,
           sum(revenue) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS msum,
           count(revenue) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mcount,
           sum(revenue) OVER (PARTITION BY customer_id) AS customer_total
    FROM done WHERE customer_id IS NOT NULL AND price IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT order_id, customer_id, created_at, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue_rank AS INTEGER) AS revenue_rank, CAST(running_total AS DOUBLE) AS running_total,
       CAST(prev AS DOUBLE) AS prev_order_revenue, CAST(round(revenue - prev, 2) AS DOUBLE) AS revenue_change,
       CASE WHEN revenue - prev > 0 THEN 'UP' WHEN revenue - prev < 0 THEN 'DOWN' ELSE 'FIRST ORDER' END AS trend,
       CAST({half_up_sql("msum", "mcount")} AS DOUBLE) AS moving_avg_3,
       CAST(customer_total AS DOUBLE) AS customer_total,
       CAST({half_up_sql("revenue * 100", "customer_total")} AS DOUBLE) AS pct_of_customer_total
FROM f
"""

DATE_DIMENSION_BUILD_SQL = """
SELECT DISTINCT CAST(created_at AS DATE) AS date_id, CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month, CAST(day(created_at) AS INTEGER) AS day,
       CAST(isodow(created_at) AS INTEGER) AS weekday
FROM order_feed
"""

RECENT_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, customer_id, created_at, CAST(revenue AS DOUBLE) AS revenue FROM cur
WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""

CHANNEL_ORDER_SHARE_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
c AS (SELECT lower(trim(channel, {WS_SQL})) AS channel, count(*) AS orders, sum(revenue) AS revenue FROM cur GROUP BY 1)
SELECT channel, orders, CAST(revenue AS DOUBLE) AS revenue,
       CAST({half_up_sql("revenue * 100", "(SELECT sum(revenue) FROM c)")} AS DOUBLE) AS revenue_share_pct
FROM c
"""
