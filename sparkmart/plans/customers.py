"""Customer, payment, product and currency reports that join the order feed
to its neighbours: reconciliation, anti-joins (never ordered, unpaid,
orphan payments), joins with residual conditions, per-category winners, and
currency conversion at the rate in force on the order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import money_to_double, norm_key, ratio_half_up, sum_money, trimmed, upper_key
from sparkmart.operators.asof import daily_calendar
from sparkmart.operators.dedup import current_orders, latest
from sparkmart.operators.relational import ties_at_extreme
from sparkmart.plans.orders import CURRENT_ORDERS_SQL, WS_SQL, completed_revenue, order_snapshot
from sparkmart.session import new_run_dir
from sparkmart.sources import load
from sparkmart.sources.lake import write_parquet


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)


def customer_completed_order_counts(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every known customer with their number of completed current orders."""
    known = customers.select("customer_id").distinct()
    done = completed_revenue(order_snapshot(feed)).where(F.col("customer_id").isNotNull())
    counts = done.groupBy("customer_id").agg(F.count(F.lit(1)).alias("completed_orders"))
    return known.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders")
    )


def run_customer_completed_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_completed_order_counts(_t(spark, data_dir, "customer_feed"), _t(spark, data_dir, "order_feed"))


def customer_order_reconciliation(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Full outer join of the customer ids each side knows, with flags."""
    known = customers.select("customer_id").distinct().withColumn("__c", F.lit(True))
    ordered = (
        feed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    both = known.join(ordered, "customer_id", "full")
    return both.select(
        "customer_id",
        F.coalesce("__c", F.lit(False)).alias("in_customers"),
        F.col("feed_rows").isNotNull().alias("in_orders"),
        F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"),
    )


def run_customer_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_reconciliation(_t(spark, data_dir, "customer_feed"), _t(spark, data_dir, "order_feed"))


def latest_customer_names(customers: DataFrame) -> DataFrame:
    """Per customer: trimmed name from the latest row (greatest name on ties)."""
    named = customers.withColumn("__name", trimmed("name"))
    best = latest(
        named, ["customer_id"], [F.col("updated_at").desc_nulls_last(), F.col("__name").desc_nulls_last()]
    )
    return best.select("customer_id", F.col("__name").alias("name"))


def never_ordered_customers(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Customers whose id appears on no order_feed row at all."""
    # Distinct ids first: the partial aggregate shrinks a hot customer's
    # many rows inside each map task before the join's shuffle.
    ordered = feed.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return latest_customer_names(customers).join(ordered, "customer_id", "left_anti")


def run_never_ordered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return never_ordered_customers(_t(spark, data_dir, "customer_feed"), _t(spark, data_dir, "order_feed"))


def payment_orphans(payments: DataFrame, feed: DataFrame) -> DataFrame:
    """Payments whose order_id matches no order_feed row (copies count once)."""
    unique = payments.dropDuplicates(["payment_id"])
    known = feed.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    orphans = unique.join(known, "order_id", "left_anti")
    return orphans.select("payment_id", "order_id", "paid_at", "amount", "currency", "status")


def run_payment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_orphans(_t(spark, data_dir, "payments"), _t(spark, data_dir, "order_feed"))


def captured_payments(payments: DataFrame) -> DataFrame:
    """Distinct payments with status 'captured' (trimmed, case ignored)."""
    return payments.dropDuplicates(["payment_id"]).where(norm_key("status") == F.lit("captured"))


def orders_without_payment(feed: DataFrame, payments: DataFrame) -> DataFrame:
    """Live orders (not deleted, cancelled or refunded) with no captured payment."""
    cur = current_orders(feed)
    live = cur.where(~norm_key("order_status").isin("cancelled", "refund") | F.col("order_status").isNull())
    paid = captured_payments(payments).select("order_id").distinct()
    unpaid = live.join(paid, "order_id", "left_anti")
    return unpaid.select("order_id", "customer_id", trimmed("order_status").alias("order_status"), "created_at")


def run_orders_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_without_payment(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "payments"))


def orders_above_list_price(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders sold above their product's list price (equi-join on
    product_id with a residual price condition)."""
    cur = current_orders(feed).select("order_id", "product_id", "price")
    prod = products.select("product_id", "list_price")
    joined = cur.join(prod, (cur.product_id == prod.product_id) & (cur.price > prod.list_price), "inner")
    return joined.select("order_id", cur.product_id, "price", "list_price")


def run_orders_above_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_above_list_price(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "products"))


def best_product_per_category(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Per category (as stored, NULL one group), the top product(s) by
    completed revenue; ties all appear."""
    rev = completed_revenue(order_snapshot(feed)).where(F.col("revenue").isNotNull())
    per_product = rev.groupBy("product_id").agg(sum_money("revenue").alias("product_revenue"))
    with_cat = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    best = ties_at_extreme(with_cat, "product_revenue", ["category"], largest=True)
    return best.select("category", "product_id", money_to_double("product_revenue").alias("product_revenue"))


def run_best_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_product_per_category(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "products"))


# One @ with text before it and, after it, two or more parts separated by dots.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+$"


def customer_email_quality(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers whose latest email, from either table, is missing or malformed.

    One aggregate per customer takes the latest email and tells whether the
    customer is known, so updates of unknown customers need no join."""
    email = F.nullif(trimmed("email"), F.lit(""))
    known = customers.select("customer_id", F.col("updated_at").alias("at"), email.alias("email"), F.lit(True).alias("known"))
    typed = updates.select(
        "customer_id", F.col("submitted_at").cast("timestamp_ntz").alias("at"), email.alias("email"), F.lit(False).alias("known")
    )
    rows = known.unionByName(typed).where(F.col("customer_id").isNotNull())
    last = rows.groupBy("customer_id").agg(F.max(F.struct("at", "email")).alias("last"), F.max("known").alias("known"))
    last = last.where("known").select("customer_id", F.col("last.email").alias("email"), F.col("last.at").alias("email_at"))
    problem = F.when(F.col("email").isNull(), "missing").when(~F.col("email").rlike(EMAIL_PATTERN), "malformed")
    return last.withColumn("problem", problem).where(F.col("problem").isNotNull())


def run_customer_email_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_email_quality(_t(spark, data_dir, "customer_feed"), _t(spark, data_dir, "contact_updates"))


# ------------------------------------------------------------- currency ---


def rate_calendar(fx_rates: DataFrame, until) -> DataFrame:
    """One row per currency and day. It is written first: Spark then knows
    its size and broadcasts it, if small enough, instead of shuffling the
    orders on currency and day, where a few values hold most rows."""
    rates = fx_rates.select(upper_key("currency").alias("currency"), "rate_date", "units_per_usd")
    calendar = daily_calendar(rates, "currency", "rate_date", "units_per_usd", until=until)
    spark = fx_rates.sparkSession
    return spark.read.parquet(write_parquet(calendar, f"{new_run_dir(spark, 'rate_calendar')}/rates"))


def to_usd(amount, rate):
    """amount / units_per_usd to 14 places, for sums that are rounded at the
    end; NULL when either is missing."""
    return F.try_divide(amount.cast("decimal(22,6)"), rate.cast("decimal(16,8)"))


def orders_usd_amounts(feed: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each current order's value in US dollars at the rate in force on its
    order date (latest rate_date on or before it)."""
    cur = current_orders(feed).select(
        "order_id", upper_key("currency").alias("currency"), F.to_date("created_at").alias("day"),
        (F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(24,8)")).alias("amount"),
    )
    until = feed.select(F.max(F.to_date("created_at"))).scalar()
    cal = rate_calendar(fx_rates, until)
    joined = cur.join(cal, ["currency", "day"], "left")
    usd = ratio_half_up(F.col("amount"), F.col("units_per_usd"))
    return joined.select(
        "order_id", "currency", F.col("amount").cast("double").alias("amount"), "rate_date",
        usd.cast("double").alias("amount_usd"),
    )


def run_orders_usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_usd_amounts(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "fx_rates"))


def daily_order_totals(feed: DataFrame, payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per order date: live orders, gross value and captured payments in USD,
    and orders without a captured payment.

    Payments are reduced to one row per order before the join, so an order
    with several captured payments is counted once and the join never fans
    out.
    """
    cur = current_orders(feed)
    live = cur.where(~norm_key("order_status").eqNullSafe(F.lit("cancelled")))
    orders = live.select(
        "order_id",
        F.to_date("created_at").alias("day"),
        upper_key("currency").alias("currency"),
        (F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(24,8)")).alias("amount"),
    )
    pays = captured_payments(payments).select(
        "order_id", F.to_date("paid_at").alias("day"), upper_key("currency").alias("currency"), "amount"
    )
    until = F.greatest(
        feed.select(F.max(F.to_date("created_at"))).scalar(), payments.select(F.max(F.to_date("paid_at"))).scalar()
    )
    cal = rate_calendar(fx_rates, until)
    orders_usd = orders.join(cal, ["currency", "day"], "left").select(
        "order_id", "day", to_usd(F.col("amount"), F.col("units_per_usd")).alias("gross_usd")
    )
    pays_usd = pays.join(cal, ["currency", "day"], "left").select(
        "order_id", to_usd(F.col("amount"), F.col("units_per_usd")).alias("paid_usd")
    )
    per_order = pays_usd.groupBy("order_id").agg(F.sum("paid_usd").alias("paid_usd"))
    joined = orders_usd.join(per_order.withColumn("__paid", F.lit(True)), "order_id", "left")
    return joined.groupBy(F.col("day").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum("gross_usd"), 2).cast("double").alias("gross_usd"),
        F.round(F.sum("paid_usd"), 2).cast("double").alias("paid_usd"),
        F.count_if(F.col("__paid").isNull()).cast("bigint").alias("unpaid_orders"),
    )


def run_daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_totals(
        _t(spark, data_dir, "order_feed"), _t(spark, data_dir, "payments"), _t(spark, data_dir, "fx_rates")
    )



# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the reports return (CURRENT_ORDERS_SQL defines
# `latest_versions`, `cur` and `done`).

CUSTOMER_COMPLETED_ORDER_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
c AS (SELECT customer_id, count(*) AS n FROM done WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT k.customer_id, coalesce(c.n, 0) AS completed_orders
FROM (SELECT DISTINCT customer_id FROM customer_feed) k LEFT JOIN c USING (customer_id)
"""

CUSTOMER_ORDER_RECONCILIATION_SQL = """
WITH k AS (SELECT DISTINCT customer_id FROM customer_feed),
o AS (SELECT customer_id, count(*) AS n FROM order_feed WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT coalesce(k.customer_id, o.customer_id) AS customer_id, k.customer_id IS NOT NULL AS in_customers,
       o.customer_id IS NOT NULL AS in_orders, coalesce(o.n, 0) AS feed_rows
FROM k FULL OUTER JOIN o ON k.customer_id = o.customer_id
"""

NEVER_ORDERED_CUSTOMERS_SQL = f"""
WITH n AS (
    SELECT customer_id, trim(name, {WS_SQL}) AS name,
           row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, trim(name, {WS_SQL}) DESC) AS rn
    FROM customer_feed
)
SELECT customer_id, name FROM n
WHERE rn = 1 AND customer_id NOT IN (SELECT customer_id FROM order_feed WHERE customer_id IS NOT NULL)
"""

PAYMENT_ORPHANS_SQL = """
SELECT DISTINCT payment_id, order_id, paid_at, amount, currency, status FROM payments
WHERE order_id NOT IN (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL)
"""

ORDERS_WITHOUT_PAYMENT_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, customer_id, trim(order_status, {WS_SQL}) AS order_status, created_at FROM cur
WHERE (status_key IS NULL OR status_key NOT IN ('cancelled', 'refund'))
  AND order_id NOT IN (SELECT order_id FROM payments WHERE lower(trim(status, {WS_SQL})) = 'captured')
"""

ORDERS_ABOVE_LIST_PRICE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT c.order_id, c.product_id, c.price, p.list_price FROM cur c JOIN products p
ON c.product_id = p.product_id AND c.price > p.list_price
"""

BEST_PRODUCT_PER_CATEGORY_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
r AS (
    SELECT p.category, d.product_id, sum(d.revenue) AS product_revenue FROM done d
    JOIN products p ON d.product_id = p.product_id WHERE d.revenue IS NOT NULL GROUP BY 1, 2
)
SELECT category, product_id, CAST(product_revenue AS DOUBLE) AS product_revenue FROM r
WHERE product_revenue = (SELECT max(product_revenue) FROM r r2 WHERE r2.category IS NOT DISTINCT FROM r.category)
"""

ORDERS_USD_AMOUNTS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
o AS (
    SELECT order_id, upper(trim(currency, {WS_SQL})) AS currency, CAST(created_at AS DATE) AS d,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,2)) AS amount
    FROM cur
),
r AS (SELECT upper(trim(currency, {WS_SQL})) AS currency, rate_date, units_per_usd FROM fx_rates)
SELECT o.order_id, o.currency, CAST(o.amount AS DOUBLE) AS amount, r.rate_date,
       round(CAST(o.amount AS DOUBLE) / r.units_per_usd, 2) AS amount_usd
FROM o ASOF LEFT JOIN r ON o.currency = r.currency AND o.d >= r.rate_date
"""

DAILY_ORDER_TOTALS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
r AS (SELECT upper(trim(currency, {WS_SQL})) AS currency, rate_date, units_per_usd FROM fx_rates),
o AS (
    SELECT order_id, CAST(created_at AS DATE) AS d, upper(trim(currency, {WS_SQL})) AS currency,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,2)) AS amount
    FROM cur WHERE status_key IS DISTINCT FROM 'cancelled'
),
ou AS (SELECT o.order_id, o.d, CAST(o.amount AS DOUBLE) / r.units_per_usd AS gross
       FROM o ASOF LEFT JOIN r ON o.currency = r.currency AND o.d >= r.rate_date),
p AS (
    SELECT DISTINCT payment_id, order_id, CAST(paid_at AS DATE) AS d, upper(trim(currency, {WS_SQL})) AS currency,
           amount FROM payments WHERE lower(trim(status, {WS_SQL})) = 'captured'
),
pu AS (SELECT p.order_id, sum(p.amount / r.units_per_usd) AS paid, true AS has_payment
       FROM p ASOF LEFT JOIN r ON p.currency = r.currency AND p.d >= r.rate_date GROUP BY 1)
SELECT ou.d AS order_date, count(*) AS orders, round(sum(gross), 2) AS gross_usd, round(sum(paid), 2) AS paid_usd,
       count(*) FILTER (WHERE has_payment IS NULL) AS unpaid_orders
FROM ou LEFT JOIN pu USING (order_id) GROUP BY 1
"""

CUSTOMER_EMAIL_QUALITY_SQL = f"""
WITH e AS (
    SELECT customer_id, email, updated_at AS email_at FROM customer_feed
    UNION ALL
    SELECT customer_id, email, submitted_at FROM contact_updates
    WHERE customer_id IN (SELECT customer_id FROM customer_feed)
),
l AS (
    SELECT customer_id, nullif(trim(email, {WS_SQL}), '') AS email, email_at FROM e WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY email_at DESC NULLS LAST, nullif(trim(email, {WS_SQL}), '') DESC NULLS LAST) = 1
)
SELECT *, CASE WHEN email IS NULL THEN 'missing' ELSE 'malformed' END AS problem FROM l
WHERE email IS NULL OR NOT regexp_full_match(email, '[^\\s@]+@[^\\s@.]+(\\.[^\\s@.]+)+')
"""
