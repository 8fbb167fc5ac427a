"""Payment reports: processing fees from a hand-kept table, and captured
payments against order totals in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import norm_key, upper_key
from sparkmart.operators.dedup import current_orders
from sparkmart.plans.customers import captured_payments, rate_calendar, to_usd
from sparkmart.plans.orders import CURRENT_ORDERS_SQL, WS_SQL
from sparkmart.sources import load

# Processing fee in percent of the amount, by payment method.
FEE_PCT = {"card": 2.0, "wallet": 1.5, "bank_transfer": 0.5, "upi": 0.0, "cheque": 1.0}


def payment_fee_report(payments: DataFrame, fees: dict[str, float] = FEE_PCT) -> DataFrame:
    """Captured amount and processing fee per method and currency.

    Payments are totalled first, so the fee table meets one row per method
    and currency. A method without a fee keeps its row with a NULL fee."""
    paid = captured_payments(payments).select(
        norm_key("method").alias("method"), upper_key("currency").alias("currency"),
        F.col("amount").cast("decimal(24,8)").alias("amount"),
    )
    totals = paid.groupBy("method", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(28,8)").alias("total")
    )
    table = payments.sparkSession.createDataFrame(list(fees.items()), "method string, fee_pct double")
    fee = F.col("total") * (F.col("fee_pct").cast("decimal(6,3)") * F.lit("0.01").cast("decimal(3,2)"))
    return totals.join(F.broadcast(table), "method", "left").select(
        "method", "currency", "payments", F.round("total", 2).cast("double").alias("amount"), "fee_pct",
        F.round(fee, 2).cast("double").alias("fee"),
    )


def run_payment_fee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_fee_report(load(spark, data_dir, "payments"))


def payment_reconciliation_by_day(feed: DataFrame, payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Captured payments against order totals in dollars, per order date.

    Everything converts at the rate of the order's date. Totals and payments
    go through one rate lookup as rows of the same shape and are then put
    together per order. Orders with a part that has no dollar value are
    counted as unchecked and enter no sum."""
    status = norm_key("order_status")
    live = current_orders(feed).where(status.isNull() | ~status.isin("cancelled", "refund"))
    orders = live.select(
        "order_id", F.to_date("created_at").alias("day"), upper_key("currency").alias("currency"),
        (F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(24,8)")).alias("amount"),
        F.lit(False).alias("paid"),
    )
    pays = captured_payments(payments).select(
        "order_id", upper_key("currency").alias("currency"), F.col("amount").cast("decimal(24,8)").alias("amount")
    )
    pays = pays.join(orders.select("order_id", "day"), "order_id").withColumn("paid", F.lit(True))
    calendar = rate_calendar(fx_rates, feed.select(F.max(F.to_date("created_at"))).scalar())
    parts = orders.unionByName(pays).join(calendar, ["currency", "day"], "left")
    parts = parts.withColumn("usd", to_usd(F.col("amount"), F.col("units_per_usd")))
    per_order = parts.groupBy("order_id", "day").agg(
        F.round(F.sum(F.when(~F.col("paid"), F.col("usd"))), 2).alias("total"),
        F.round(F.coalesce(F.sum(F.when(F.col("paid"), F.col("usd"))), F.lit(0)), 2).alias("paid"),
        (F.count_if(F.col("usd").isNull()) == 0).alias("checked"),
    )
    checked = F.col("checked")
    return per_order.groupBy(F.col("day").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(checked, F.col("total"))).cast("double"), F.lit(0.0)).alias("order_usd"),
        F.coalesce(F.sum(F.when(checked, F.col("paid"))).cast("double"), F.lit(0.0)).alias("paid_usd"),
        F.count_if(checked & (F.col("paid") > F.col("total"))).alias("overpaid_orders"),
        F.count_if(checked & (F.col("paid") < F.col("total"))).alias("underpaid_orders"),
        F.count_if(~checked).alias("unchecked_orders"),
    )


def run_payment_reconciliation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_reconciliation_by_day(
        load(spark, data_dir, "order_feed"), load(spark, data_dir, "payments"), load(spark, data_dir, "fx_rates")
    )


# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the reports return.

CAPTURED_SQL = f"""
captured AS (
    SELECT DISTINCT payment_id, order_id, amount, lower(trim(method, {WS_SQL})) AS method,
           upper(trim(currency, {WS_SQL})) AS currency
    FROM payments WHERE lower(trim(status, {WS_SQL})) = 'captured'
)
"""

PAYMENT_FEE_REPORT_SQL = f"""
WITH {CAPTURED_SQL},
fees(method, fee_pct) AS (VALUES ('card', 2.0), ('wallet', 1.5), ('bank_transfer', 0.5), ('upi', 0.0), ('cheque', 1.0)),
t AS (SELECT method, currency, count(*) AS payments, sum(CAST(amount AS DECIMAL(18,2))) AS total FROM captured GROUP BY ALL)
SELECT t.method, currency, payments, CAST(total AS DOUBLE) AS amount, CAST(fee_pct AS DOUBLE) AS fee_pct,
       CAST(round(CAST(total AS DECIMAL(24,2)) * CAST(fee_pct / 100 AS DECIMAL(6,4)), 2) AS DOUBLE) AS fee
FROM t LEFT JOIN fees ON t.method = fees.method
"""

PAYMENT_RECONCILIATION_BY_DAY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}, {CAPTURED_SQL},
r AS (SELECT upper(trim(currency, {WS_SQL})) AS currency, rate_date, units_per_usd FROM fx_rates),
o AS (
    SELECT order_id, CAST(created_at AS DATE) AS d, upper(trim(currency, {WS_SQL})) AS currency,
           CAST(quantity AS DOUBLE) * price AS amount
    FROM cur WHERE status_key IS NULL OR status_key NOT IN ('cancelled', 'refund')
),
ou AS (SELECT order_id, d, round(amount / units_per_usd, 2) AS total
       FROM o ASOF LEFT JOIN r ON o.currency = r.currency AND o.d >= r.rate_date),
p AS (SELECT o.order_id, o.d, c.currency, c.amount FROM captured c JOIN o ON c.order_id = o.order_id),
pu AS (SELECT order_id, round(sum(amount / units_per_usd), 2) AS paid, count(*) - count(amount / units_per_usd) AS gaps
       FROM p ASOF LEFT JOIN r ON p.currency = r.currency AND p.d >= r.rate_date GROUP BY 1),
j AS (SELECT d, total, coalesce(paid, 0) AS paid, total IS NOT NULL AND coalesce(gaps, 0) = 0 AS checked
      FROM ou LEFT JOIN pu USING (order_id))
SELECT d AS order_date, count(*) AS orders, coalesce(round(sum(total) FILTER (WHERE checked), 2), 0) AS order_usd,
       coalesce(round(sum(paid) FILTER (WHERE checked), 2), 0) AS paid_usd,
       count(*) FILTER (WHERE checked AND paid > total) AS overpaid_orders,
       count(*) FILTER (WHERE checked AND paid < total) AS underpaid_orders,
       count(*) FILTER (WHERE NOT checked) AS unchecked_orders
FROM j GROUP BY 1
"""
