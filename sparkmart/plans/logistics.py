"""Delivery, ride and viewing reports.

These tables land with exact duplicate rows; rows sharing a delivery_id or
ride_id are copies, so deduplication keys on that id alone (one hashed
column instead of whole rows). Driver ids, cities and titles vary in case
and white space and are normalised before grouping. Per-driver and
per-title aggregates are partially aggregated before the shuffle, so a
driver with a tenth of all deliveries costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import mean_half_up, norm_key, ratio_half_up, upper_key
from sparkmart.operators.relational import ties_at_extreme
from sparkmart.plans.orders import WS_SQL, half_up_sql
from sparkmart.sources import load


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)


# ----------------------------------------------------------- deliveries ---


def unique_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.dropDuplicates(["delivery_id"]).withColumn("driver_id", upper_key("driver_id"))


def delivery_driver_stats(deliveries: DataFrame) -> DataFrame:
    """Per normalised driver id: deliveries and mean delivery time (copies once)."""
    d = unique_deliveries(deliveries)
    return d.groupBy("driver_id").agg(
        F.count("delivery_id").alias("deliveries"),
        mean_half_up("delivery_time_minutes", in_scale=0).alias("avg_minutes"),
    )


def run_delivery_driver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_driver_stats(_t(spark, data_dir, "deliveries"))


def fastest_driver(deliveries: DataFrame) -> DataFrame:
    """Driver(s) with the lowest exact mean delivery time."""
    d = unique_deliveries(deliveries)
    means = d.groupBy("driver_id").agg(
        F.sum(F.col("delivery_time_minutes").cast("decimal(28,0)")).alias("__s"),
        F.count("delivery_time_minutes").alias("__n"),
    ).where(F.col("__n") > 0)
    means = means.withColumn("__mean", F.col("__s").cast("decimal(20,0)") / F.col("__n").cast("decimal(17,0)"))
    best = ties_at_extreme(means, "__mean", largest=False)
    return best.select("driver_id", ratio_half_up(F.col("__s"), F.col("__n")).cast("double").alias("avg_minutes"))


def run_fastest_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return fastest_driver(_t(spark, data_dir, "deliveries"))


def delivery_daily_mean(deliveries: DataFrame) -> DataFrame:
    """Per delivery date: deliveries and mean delivery time (copies once)."""
    d = deliveries.dropDuplicates(["delivery_id"])
    return d.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        mean_half_up("delivery_time_minutes", in_scale=0).alias("avg_minutes"),
    )


def run_delivery_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_daily_mean(_t(spark, data_dir, "deliveries"))


def busy_drivers(deliveries: DataFrame, more_than: int = 2) -> DataFrame:
    """Drivers with more than `more_than` deliveries."""
    d = unique_deliveries(deliveries)
    counts = d.groupBy("driver_id").agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.where(F.col("deliveries") > more_than)


def run_busy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return busy_drivers(_t(spark, data_dir, "deliveries"))


def delivery_time_range_check(deliveries: DataFrame, max_minutes: int = 24 * 60) -> DataFrame:
    """Deliveries (copies once) whose time is negative or longer than a day,
    with the rule they break; NULL times break no rule."""
    d = unique_deliveries(deliveries)
    minutes = F.col("delivery_time_minutes")
    reason = F.when(minutes < 0, F.lit("negative_minutes")).when(minutes > max_minutes, F.lit("over_a_day"))
    flagged = d.select("delivery_id", "driver_id", "delivery_date", "delivery_time_minutes", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def run_delivery_time_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_time_range_check(_t(spark, data_dir, "deliveries"))


# ---------------------------------------------------------------- rides ---


def unique_rides(rides: DataFrame) -> DataFrame:
    return rides.dropDuplicates(["ride_id"])


def ride_driver_revenue(rides: DataFrame) -> DataFrame:
    """Per driver id as stored: rides and fare revenue (copies once)."""
    r = unique_rides(rides)
    return r.groupBy("driver_id").agg(F.count("ride_id").alias("rides"), F.sum("ride_fare").alias("revenue"))


def run_ride_driver_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_driver_revenue(_t(spark, data_dir, "rides"))


def rides_per_city(rides: DataFrame) -> DataFrame:
    r = unique_rides(rides).withColumn("city", norm_key("city"))
    return r.groupBy("city").agg(
        F.count(F.lit(1)).alias("rides"), mean_half_up("ride_fare", in_scale=0).alias("avg_fare")
    )


def top_ride_city(rides: DataFrame) -> DataFrame:
    """The normalised city or cities with the most rides; ties all appear."""
    counts = rides_per_city(rides).where(F.col("city").isNotNull()).select("city", "rides")
    return ties_at_extreme(counts, "rides", largest=True)


def run_top_ride_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ride_city(_t(spark, data_dir, "rides"))


def city_mean_fare(rides: DataFrame) -> DataFrame:
    """Per normalised city (NULL one group): rides and mean fare."""
    return rides_per_city(rides)


def run_city_mean_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_mean_fare(_t(spark, data_dir, "rides"))


# -------------------------------------------------------------- viewing ---


def watch_minutes_per_user_day(history: DataFrame) -> DataFrame:
    """Minutes watched and sessions per user and day; every row counts."""
    return history.groupBy("user_id", "watch_date").agg(
        F.sum("watch_minutes").alias("minutes"), F.count(F.lit(1)).alias("sessions")
    )


def run_watch_minutes_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_minutes_per_user_day(_t(spark, data_dir, "watch_history"))


def most_watched_title(history: DataFrame) -> DataFrame:
    """The normalised title or titles with the most views; ties all appear."""
    titled = history.withColumn("title", norm_key("title")).where(F.col("title").isNotNull())
    views = titled.groupBy("title").agg(F.count(F.lit(1)).alias("views"))
    return ties_at_extreme(views, "views", largest=True)


def run_most_watched_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_watched_title(_t(spark, data_dir, "watch_history"))


def top_title_per_user(history: DataFrame) -> DataFrame:
    """Each viewer's title or titles with the most minutes; ties all appear."""
    titled = history.withColumn("title", norm_key("title")).where(F.col("title").isNotNull())
    minutes = titled.groupBy("user_id", "title").agg(F.sum("watch_minutes").alias("minutes"))
    return ties_at_extreme(minutes, "minutes", ["user_id"], largest=True).select("user_id", "title", "minutes")


def run_top_title_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_title_per_user(_t(spark, data_dir, "watch_history"))


def heavy_watch_users(history: DataFrame, more_than: int = 200) -> DataFrame:
    """Viewers whose total minutes exceed `more_than`."""
    totals = history.groupBy("user_id").agg(F.sum("watch_minutes").alias("minutes"))
    return totals.where(F.col("minutes") > more_than)


def run_heavy_watch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_watch_users(_t(spark, data_dir, "watch_history"))


# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the reports return (see plans.orders.half_up_sql).

DELIVERY_DRIVER_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT upper(trim(driver_id, {WS_SQL})) AS driver_id, count(delivery_id) AS deliveries,
       CAST({half_up_sql("sum(delivery_time_minutes)", "count(delivery_time_minutes)")} AS DOUBLE) AS avg_minutes
FROM d GROUP BY 1
"""

FASTEST_DRIVER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM deliveries),
m AS (
    SELECT upper(trim(driver_id, {WS_SQL})) AS driver_id, sum(delivery_time_minutes) AS s,
           count(delivery_time_minutes) AS n
    FROM d GROUP BY 1 HAVING count(delivery_time_minutes) > 0
)
SELECT driver_id, CAST({half_up_sql("s", "n")} AS DOUBLE) AS avg_minutes FROM m
WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.s * m.n < m.s * m2.n)
"""

DELIVERY_DAILY_MEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT delivery_date, count(*) AS deliveries,
       CAST({half_up_sql("sum(delivery_time_minutes)", "count(delivery_time_minutes)")} AS DOUBLE) AS avg_minutes
FROM d GROUP BY 1
"""

BUSY_DRIVERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT upper(trim(driver_id, {WS_SQL})) AS driver_id, count(*) AS deliveries FROM d GROUP BY 1 HAVING count(*) > 2
"""

RIDE_DRIVER_REVENUE_SQL = """
WITH r AS (SELECT DISTINCT * FROM rides)
SELECT driver_id, count(ride_id) AS rides, CAST(sum(ride_fare) AS BIGINT) AS revenue FROM r GROUP BY 1
"""

TOP_RIDE_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM rides),
c AS (SELECT lower(trim(city, {WS_SQL})) AS city, count(*) AS rides FROM r WHERE city IS NOT NULL GROUP BY 1)
SELECT city, rides FROM c WHERE rides = (SELECT max(rides) FROM c)
"""

CITY_MEAN_FARE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM rides)
SELECT lower(trim(city, {WS_SQL})) AS city, count(*) AS rides,
       CAST({half_up_sql("sum(ride_fare)", "count(ride_fare)")} AS DOUBLE) AS avg_fare
FROM r GROUP BY 1
"""

WATCH_MINUTES_PER_USER_DAY_SQL = """
SELECT user_id, watch_date, CAST(sum(watch_minutes) AS BIGINT) AS minutes, count(*) AS sessions
FROM watch_history GROUP BY 1, 2
"""

MOST_WATCHED_TITLE_SQL = f"""
WITH c AS (
    SELECT lower(trim(title, {WS_SQL})) AS title, count(*) AS views FROM watch_history
    WHERE title IS NOT NULL GROUP BY 1
)
SELECT title, views FROM c WHERE views = (SELECT max(views) FROM c)
"""

TOP_TITLE_PER_USER_SQL = f"""
WITH m AS (
    SELECT user_id, lower(trim(title, {WS_SQL})) AS title, sum(watch_minutes) AS minutes FROM watch_history
    WHERE title IS NOT NULL GROUP BY 1, 2 HAVING sum(watch_minutes) IS NOT NULL
)
SELECT user_id, title, CAST(minutes AS BIGINT) AS minutes FROM m
WHERE minutes = (SELECT max(minutes) FROM m m2 WHERE m2.user_id = m.user_id)
"""

HEAVY_WATCH_USERS_SQL = """
SELECT user_id, CAST(sum(watch_minutes) AS BIGINT) AS minutes FROM watch_history
GROUP BY 1 HAVING sum(watch_minutes) > 200
"""

DELIVERY_TIME_RANGE_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT delivery_id, upper(trim(driver_id, {WS_SQL})) AS driver_id, delivery_date, delivery_time_minutes,
       CASE WHEN delivery_time_minutes < 0 THEN 'negative_minutes' ELSE 'over_a_day' END AS reason
FROM d WHERE delivery_time_minutes < 0 OR delivery_time_minutes > 1440
"""
