"""Customer dimensions, surrogate keys, the star schema and the warehouse load.

The customer feed lands one row per change. The type-2 dimension versions
every change of name, email, city and segment (trimmed, case kept); the
type-1 snapshot keeps only the latest values. Facts link to the current
customer version by surrogate key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import month_starts, ntz
from sparkmart.functions import line_amount, money_to_double, norm_key, sum_money, trimmed
from sparkmart.operators.dedup import current_orders, latest, materialize
from sparkmart.operators.dimensions import (
    assign_keys,
    current_versions,
    late_keys,
    resolve_ties,
    scd1_apply,
    scd2_apply,
    scd2_changes,
)
from sparkmart.plans.loads import COMPACT_EVERY, extract_changes
from sparkmart.plans.orders import CURRENT_ORDERS_SQL, WS_SQL
from sparkmart.session import new_run_dir
from sparkmart.sources import load
from sparkmart.sources.lake import write_parquet
from sparkmart.sources.state import (
    commit_state,
    read_version,
    seed_state,
    version_path,
    write_measured,
    write_version,
)
from sparkmart.sources.tables import ddl

TRACKED = ["name", "email", "city", "segment"]
# Among customer rows with the same change time, the greatest trimmed city
# wins, then email, name and segment.
TIE_ORDER = ["city", "email", "name", "segment"]
DIM_COLUMNS = ["surrogate_key", "customer_id", *TRACKED, "start_date", "end_date", "is_current"]
LOAD_DATE = dt.date(2026, 1, 1)


def trimmed_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", *[trimmed(c).alias(c) for c in TRACKED], "signup_date", "updated_at")


def customer_changes(customers: DataFrame) -> DataFrame:
    """Customer rows as the type-2 dimension takes them, one per change time."""
    return resolve_ties(trimmed_customers(customers).drop("signup_date"), ["customer_id"], "updated_at", TIE_ORDER)


def late_history(customers: DataFrame, seen: DataFrame) -> DataFrame:
    """All rows, old and new, of the customers with a change that comes late."""
    late = materialize(late_keys(customers, seen, ["customer_id"], "updated_at"))
    return customer_changes(seen.unionByName(customers).join(late, "customer_id", "left_semi"))


def customer_scd2(customers: DataFrame, dim: DataFrame | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Apply customer rows to a type-2 dimension (new if `dim` is None).

    Rows may arrive late if `seen` holds those applied before; without it, a
    row older than its customer's current version is ignored."""
    complete = late_history(customers, seen) if dim is not None and seen is not None else None
    return scd2_apply(dim, customer_changes(customers), ["customer_id"], TRACKED, "updated_at", complete=complete)


def customer_scd2_history(customers: DataFrame) -> DataFrame:
    return customer_scd2(customers).select(*DIM_COLUMNS)


def run_customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, write it, and return the written table."""
    dim = customer_scd2(load(spark, data_dir, "customer_feed"))
    path = write_parquet(dim, f"{new_run_dir(spark, 'customer_scd2')}/dim_customers")
    return spark.read.parquet(path).select(*DIM_COLUMNS)


def customer_scd1_snapshot(customers: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    return scd1_apply(snapshot, trimmed_customers(customers), ["customer_id"], "updated_at", TIE_ORDER)


def run_customer_scd1_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = customer_scd1_snapshot(load(spark, data_dir, "customer_feed"))
    path = write_parquet(snap, f"{new_run_dir(spark, 'customer_scd1')}/dim_customers_scd1")
    return spark.read.parquet(path)


def customer_surrogate_keys(customers: DataFrame, cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Keys 1..m for customers first seen before `cutoff` (in customer_id
    order), then m+1.. for the rest, also in customer_id order."""
    first_seen = customers.groupBy("customer_id").agg(F.min("updated_at").alias("__first"))
    flagged = first_seen.select("customer_id", (F.col("__first") >= ntz(cutoff)).alias("is_new"))
    # One numbering in (is_new, customer_id) order: existing customers take
    # 1..m and new ones continue from m + 1.
    keyed = assign_keys(flagged, ["is_new", "customer_id"])
    return keyed.select("customer_id", "surrogate_key", "is_new")


def run_customer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_surrogate_keys(load(spark, data_dir, "customer_feed"))


def link_current_customer(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Swap customer_id for the current version's surrogate key; orders
    without a current version (NULL or unknown customer) drop out."""
    cur = current_versions(dim).select("customer_id", F.col("surrogate_key").alias("customer_key"), "city")
    return orders.join(cur, "customer_id", "inner")


def fact_customer_key_lookup(feed: DataFrame, dim: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    linked = link_current_customer(current_orders(feed), dim)
    return linked.select(
        "order_id",
        "customer_key",
        line_amount("quantity", "price").cast("double").alias("order_amount"),
        trimmed("order_status").alias("order_status"),
        F.lit(load_date).alias("sale_date"),
    )


def run_fact_customer_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link facts to the dimension and append them to the sales fact table."""
    dim = customer_scd2(load(spark, data_dir, "customer_feed"))
    facts = fact_customer_key_lookup(load(spark, data_dir, "order_feed"), dim)
    path = f"{new_run_dir(spark, 'fact_key_lookup')}/fact_sales"
    facts.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def customer_dimension_point_in_time(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Each current order with the customer version valid on its creation
    date beside the current one. Versions hold over [start_date, end_date),
    so an order meets at most one; orders without a version are kept."""
    orders = current_orders(feed).select("order_id", "customer_id", "created_at")
    then = dim.where("end_date IS NULL OR end_date > start_date").select(
        F.col("customer_id").alias("__id"), "start_date", "end_date",
        F.col("surrogate_key").alias("key_at_creation"), F.col("city").alias("city_at_creation"),
    )
    now = current_versions(dim).select(
        "customer_id", F.col("surrogate_key").alias("current_key"), F.col("city").alias("current_city")
    )
    day = F.to_date("created_at")
    valid = (F.col("start_date") <= day) & (F.col("end_date").isNull() | (day < F.col("end_date")))
    linked = orders.join(then, (F.col("customer_id") == F.col("__id")) & valid, "left").join(now, "customer_id", "left")
    return linked.select(
        "order_id", "customer_id", "created_at", "key_at_creation", "city_at_creation", "current_key", "current_city"
    )


def run_customer_dimension_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = run_customer_scd2_history(spark, data_dir)
    return customer_dimension_point_in_time(load(spark, data_dir, "order_feed"), dim)


# ---------------------------------------------------------------- star ---


def build_star(feed: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Split current orders into a sales fact and its three dimensions.

    Facts whose customer or product has no dimension row are kept.
    """
    cur = current_orders(feed)
    fact = cur.select(
        "order_id", "customer_id", "product_id",
        F.date_format("created_at", "yyyy-MM-dd").alias("date_id"),
        "quantity",
        line_amount("quantity", "price").cast("double").alias("total_amount"),
        norm_key("order_status").alias("order_status"),
    )
    dim_customer = scd1_apply(
        None, customers, ["customer_id"], "updated_at", ["city"]
    ).select("customer_id", "name", "email", "city", "segment", "signup_date")
    dim_product = products.select("product_id", "product_name", "category", "brand", "list_price")
    return {
        "fact_sales": fact, "dim_customer": dim_customer, "dim_product": dim_product, "dim_date": date_rows(fact),
    }


def date_rows(fact: DataFrame) -> DataFrame:
    """The date dimension of a fact."""
    return fact.select("date_id").distinct().select(
        "date_id",
        F.substring("date_id", 1, 4).cast("int").alias("year"),
        F.substring("date_id", 6, 2).cast("int").alias("month"),
        F.substring("date_id", 9, 2).cast("int").alias("day"),
    )


def write_star(star: dict[str, DataFrame], root: str) -> dict[str, str]:
    return {name: write_parquet(df, f"{root.rstrip('/')}/{name}") for name, df in star.items()}


def run_star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    star = build_star(
        load(spark, data_dir, "order_feed"), load(spark, data_dir, "customer_feed"), load(spark, data_dir, "products")
    )
    root = new_run_dir(spark, "star_schema")
    fact = spark.read.parquet(write_star({"fact_sales": star.pop("fact_sales")}, root)["fact_sales"])
    write_star(star | {"dim_date": date_rows(fact)}, root)
    return fact


def star_revenue_by_category_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Completed revenue by product category and month over the star."""
    done = fact.where(F.col("order_status") == "completed")
    joined = done.join(dim_product.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category", F.substring("date_id", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_to_double(sum_money("total_amount")).alias("revenue"),
    )


def run_star_revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    star = build_star(
        load(spark, data_dir, "order_feed"), load(spark, data_dir, "customer_feed"), load(spark, data_dir, "products")
    )
    return star_revenue_by_category_month(star["fact_sales"], star["dim_product"])


# ------------------------------------------------------------ warehouse ---

WAREHOUSE_PIPELINE = "warehouse_customers_orders"
STORED_DIM_DDL = (
    "surrogate_key bigint, customer_id bigint, name string, email string, city string, segment string, "
    "start_date date, end_date date, is_current bigint, opened_at timestamp_ntz, run_id bigint"
)
STORED_FACT_DDL = (
    "order_id bigint, customer_key bigint, order_amount decimal(28,2), order_status string, sale_date date, "
    "run_id bigint, updated_at timestamp_ntz"
)


def version_rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of customer versions that each run wrote, replaced ones too."""
    schema = ddl(STORED_DIM_DDL)
    return spark.read.schema(schema).parquet(*paths) if paths else read_version(spark, None, schema)


def stored_dimension(spark: SparkSession, paths: list[str], customers: DataFrame | None = None) -> DataFrame:
    """The customer dimension from the versions that each run wrote: the
    newest run's row of every surrogate key. With `customers`, only theirs."""
    rows = version_rows(spark, paths)
    if customers is not None:
        rows = rows.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    return latest(rows, ["surrogate_key"], [F.col("run_id").desc()]).drop("run_id")


def current_keys(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(customer_id, __key): the surrogate key of each customer's current
    version. Loads key versions in order of opening, so it is the greatest."""
    return version_rows(spark, paths).groupBy("customer_id").agg(F.max("surrogate_key").alias("__key"))


def warehouse_load(
    spark: SparkSession,
    customers: DataFrame,
    feed: DataFrame,
    root: str,
    load_date: dt.date = LOAD_DATE,
    seen_before: dt.date | None = None,
    initial_mark: dt.datetime = dt.datetime(2023, 12, 31),
) -> tuple[list[str], list[str]]:
    """One warehouse load of the rows changed after the stored mark and, if
    given, before the date `seen_before`.

    The customer dimension takes the type-2 changes: the run writes only the
    versions that it opens or closes, keyed after the current maximum. Every
    changed order replaces its fact by one that links to the customer's
    current version, or by none if it is deleted or has no known customer.
    All folders of a run are new and count only once the state names them, so
    a run that stopped midway can be repeated. Returns the folders of the
    dimension and those of the facts now in force."""
    loaded_at = dt.datetime.combine(load_date, dt.time())
    people = seed_state(spark, root, f"{WAREHOUSE_PIPELINE}: dimension", dt.datetime(1, 1, 1), loaded_at)
    state = seed_state(spark, root, WAREHOUSE_PIPELINE, initial_mark, loaded_at)
    run_id = int(state["run_id"]) + 1
    if seen_before is not None:
        customers, feed = (rows.where(F.col("updated_at") < ntz(seen_before)) for rows in (customers, feed))

    versions = list(people["delta_paths"] or [])
    customers = customers.where(F.col("updated_at") > ntz(people["last_run_time"]))
    newest = customers.agg(F.max("updated_at")).first()[0]
    if newest is not None:
        version = int(people["run_id"]) + 1
        changes = materialize(customer_changes(customers))
        known = materialize(current_versions(stored_dimension(spark, versions, changes)))
        last_key = version_rows(spark, versions).agg(F.coalesce(F.max("surrogate_key"), F.lit(0))).first()[0]
        delta = scd2_changes(known, changes, ["customer_id"], TRACKED, "updated_at", last_key=last_key)
        versions.append(write_version(delta.withColumn("run_id", F.lit(version).cast("bigint")), root, "dim_customers", version))
        if len(versions) > COMPACT_EVERY:
            merged = stored_dimension(spark, versions).withColumn("run_id", F.lit(version).cast("bigint"))
            versions = [write_version(merged, root, "dim_customers", version)]
        commit_state(spark, root, people["pipeline_name"], version, newest, None, 0, loaded_at, versions)

    keys = current_keys(spark, versions)
    live = F.coalesce(F.col("is_deleted"), F.lit(0)) != 1
    changed = extract_changes(feed, state["last_run_time"]).join(keys, "customer_id", "left").select(
        "order_id", F.when(live, F.col("__key")).alias("customer_key"),
        line_amount("quantity", "price").alias("order_amount"),
        trimmed("order_status").alias("order_status"),
        F.lit(load_date).alias("sale_date"), F.lit(run_id).cast("bigint").alias("run_id"), "updated_at",
    )
    path = version_path(root, "fact_sales", run_id)
    written = write_measured(changed, path, rows=F.count(F.lit(1)), newest=F.max("updated_at"))
    if not written["rows"]:
        return versions, list(state["delta_paths"] or [])
    deltas = [*(state["delta_paths"] or []), path]
    if len(deltas) > COMPACT_EVERY:
        deltas = [write_version(warehouse_facts(spark, deltas), root, "fact_sales", run_id)]
    commit_state(spark, root, WAREHOUSE_PIPELINE, run_id, written["newest"], None, written["rows"], loaded_at, deltas)
    return versions, deltas


def completed_revenue(spark: SparkSession, versions: list[str], facts: list[str], by: list[str]) -> DataFrame:
    """Completed revenue by city of the linked customer version, or also by
    the date of the load that made the fact."""
    done = warehouse_facts(spark, facts).where(F.lower("order_status") == "completed")
    cities = stored_dimension(spark, versions).select(F.col("surrogate_key").alias("customer_key"), norm_key("city").alias("city"))
    return done.join(cities, "customer_key").groupBy(*by).agg(
        money_to_double(sum_money("order_amount")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def warehouse_run(
    spark: SparkSession, customers: DataFrame, feed: DataFrame, root: str, load_date: dt.date = LOAD_DATE
) -> DataFrame:
    """One warehouse load; returns completed revenue by city."""
    return completed_revenue(spark, *warehouse_load(spark, customers, feed, root, load_date), by=["city"])


def run_warehouse_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load on the first of every month from February 2024 until every row
    has been seen; completed revenue by load date and city after the last."""
    root = new_run_dir(spark, "warehouse_monthly")
    customers, feed = load(spark, data_dir, "customer_feed"), load(spark, data_dir, "order_feed")
    newest = [t.agg(F.max("updated_at")).first()[0] for t in (customers, feed)]
    for day in month_starts(dt.date(2024, 2, 1), max(filter(None, newest), default=None)):
        stored = warehouse_load(spark, customers, feed, root, load_date=day, seen_before=day)
    report = completed_revenue(spark, *stored, by=["sale_date", "city"])
    return report.select("sale_date", "city", "orders", "revenue")


def warehouse_facts(spark: SparkSession, deltas: list[str]) -> DataFrame:
    """The current fact of every order: its newest run's, if that gave one."""
    if not deltas:
        return read_version(spark, None, ddl(STORED_FACT_DDL))
    newest = latest(spark.read.parquet(*deltas), ["order_id"], [F.col("run_id").desc()])
    return newest.where(F.col("customer_key").isNotNull())


def run_warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "warehouse")
    return warehouse_run(spark, load(spark, data_dir, "customer_feed"), load(spark, data_dir, "order_feed"), root)



# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the jobs return.

SCD2_SQL = f"""
trimmed_feed AS (
    SELECT DISTINCT customer_id, trim(name, {WS_SQL}) AS name, trim(email, {WS_SQL}) AS email,
           trim(city, {WS_SQL}) AS city, trim(segment, {WS_SQL}) AS segment, updated_at
    FROM customer_feed
),
one_per_time AS (
    SELECT * FROM trimmed_feed QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST, segment DESC NULLS LAST) = 1
),
compared AS (
    SELECT *, row_number() OVER w AS k, lag(name) OVER w AS pn, lag(email) OVER w AS pe, lag(city) OVER w AS pc,
           lag(segment) OVER w AS ps
    FROM one_per_time WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
opened AS (
    SELECT * FROM compared WHERE k = 1 OR pn IS DISTINCT FROM name OR pe IS DISTINCT FROM email
        OR pc IS DISTINCT FROM city OR ps IS DISTINCT FROM segment
),
dim AS (
    SELECT row_number() OVER (ORDER BY updated_at, customer_id) AS surrogate_key, customer_id, name, email, city,
           segment, CAST(updated_at AS DATE) AS start_date,
           CAST(lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS DATE) AS end_date,
           CASE WHEN lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL THEN 1 ELSE 0 END
               AS is_current
    FROM opened
)
"""

CUSTOMER_SCD2_HISTORY_SQL = f"WITH {SCD2_SQL} SELECT * FROM dim"

CUSTOMER_SCD1_SNAPSHOT_SQL = f"""
SELECT customer_id, trim(name, {WS_SQL}) AS name, trim(email, {WS_SQL}) AS email, trim(city, {WS_SQL}) AS city,
       trim(segment, {WS_SQL}) AS segment, signup_date, updated_at
FROM customer_feed QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, trim(city, {WS_SQL}) DESC NULLS LAST, trim(email, {WS_SQL}) DESC NULLS LAST,
             trim(name, {WS_SQL}) DESC NULLS LAST, trim(segment, {WS_SQL}) DESC NULLS LAST) = 1
"""

CUSTOMER_SURROGATE_KEYS_SQL = """
WITH f AS (SELECT customer_id, min(updated_at) < TIMESTAMP '2025-01-01' AS old FROM customer_feed GROUP BY 1),
m AS (SELECT count(*) FILTER (WHERE old) AS m FROM f)
SELECT customer_id,
       CASE WHEN old THEN row_number() OVER (PARTITION BY old ORDER BY customer_id)
            ELSE m + row_number() OVER (PARTITION BY old ORDER BY customer_id) END AS surrogate_key,
       NOT old AS is_new
FROM f, m
"""

FACT_CUSTOMER_KEY_LOOKUP_SQL = f"""
WITH {SCD2_SQL}, {CURRENT_ORDERS_SQL}
SELECT c.order_id, d.surrogate_key AS customer_key, CAST(c.revenue AS DOUBLE) AS order_amount,
       trim(c.order_status, {WS_SQL}) AS order_status, DATE '2026-01-01' AS sale_date
FROM cur c JOIN dim d ON c.customer_id = d.customer_id AND d.is_current = 1
"""

WAREHOUSE_LOAD_JOB_SQL = f"""
WITH {SCD2_SQL}, {CURRENT_ORDERS_SQL}
SELECT lower(trim(d.city, {WS_SQL})) AS city, CAST(sum(c.revenue) AS DOUBLE) AS revenue, count(*) AS orders
FROM done c JOIN dim d ON c.customer_id = d.customer_id AND d.is_current = 1 GROUP BY 1
"""

STAR_SCHEMA_BUILD_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, customer_id, product_id, strftime(created_at, '%Y-%m-%d') AS date_id, quantity,
       CAST(revenue AS DOUBLE) AS total_amount, status_key AS order_status
FROM cur
"""

STAR_REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT p.category, strftime(c.created_at, '%Y-%m') AS month, count(*) AS orders,
       CAST(sum(c.revenue) AS DOUBLE) AS revenue
FROM done c JOIN products p ON c.product_id = p.product_id GROUP BY 1, 2
"""

CUSTOMER_DIMENSION_POINT_IN_TIME_SQL = f"""
WITH {SCD2_SQL}, {CURRENT_ORDERS_SQL}
SELECT c.order_id, c.customer_id, c.created_at, t.surrogate_key AS key_at_creation, t.city AS city_at_creation,
       n.surrogate_key AS current_key, n.city AS current_city
FROM cur c
LEFT JOIN dim t ON c.customer_id = t.customer_id AND t.start_date <= CAST(c.created_at AS DATE)
    AND (t.end_date IS NULL OR CAST(c.created_at AS DATE) < t.end_date)
LEFT JOIN dim n ON c.customer_id = n.customer_id AND n.is_current = 1
"""

# Reference SQL: the load of month m holds a fact for every order last changed
# in the month before it. Its link is the customer version current at that load.
WAREHOUSE_MONTHLY_LOAD_SQL = f"""
WITH {SCD2_SQL},
seen AS (
    SELECT *, greatest(CAST(date_trunc('month', updated_at) + INTERVAL 1 MONTH AS DATE), DATE '2024-02-01') AS sale_date
    FROM order_feed WHERE order_id IS NOT NULL AND updated_at > TIMESTAMP '2023-12-31'
),
facts AS (
    SELECT * FROM seen QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC, order_status DESC NULLS LAST,
                                       is_deleted DESC NULLS LAST, customer_id DESC NULLS LAST,
                                       product_id DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
                                       currency DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
versions AS (
    SELECT customer_id, city, updated_at AS opened,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS closed
    FROM opened
)
SELECT f.sale_date, lower(trim(v.city, {WS_SQL})) AS city, count(*) AS orders,
       CAST(sum(round(CAST(f.quantity AS DECIMAL(18,0)) * CAST(f.price AS DECIMAL(18,2)), 2)) AS DOUBLE) AS revenue
FROM facts f JOIN versions v ON f.customer_id = v.customer_id AND v.opened < f.sale_date
    AND (v.closed IS NULL OR v.closed >= f.sale_date)
WHERE coalesce(f.is_deleted, 0) <> 1 AND lower(trim(f.order_status, {WS_SQL})) = 'completed'
GROUP BY 1, 2
"""
