"""Loads that go through a staging area: monthly reloads of an emptied staging
table, and a gate that lets only sound order rows into the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import month_starts, ntz
from sparkmart.operators.dedup import latest, version_order
from sparkmart.operators.gate import ACCEPTED, judge
from sparkmart.plans.loads import INITIAL_MARK, RunLog, now
from sparkmart.session import new_run_dir
from sparkmart.sources import load
from sparkmart.sources.staging import StagingTable
from sparkmart.sources.state import commit_state, read_version, seed_state, small_table, version_path, write_measured, write_version
from sparkmart.sources.tables import ddl

RELOAD_PIPELINE = "orders_reload"
RELOAD_DDL = "run_date date, staged_rows bigint, staged_orders bigint, mark timestamp_ntz"


def reload_staging(spark: SparkSession, feed: DataFrame, root: str, run_dates: list[dt.date]) -> DataFrame:
    """One run per date: empty the staging table, then fill it with the feed
    rows that changed after the stored mark and before the run's date.

    Rows are staged whole and unchanged. The mark moves to the newest staged
    change once the rows are in, so a run that stopped is repeated in full.
    Returns the staged rows and orders of every run, and its mark."""
    state = seed_state(spark, root, RELOAD_PIPELINE, INITIAL_MARK, now())
    mark, run_id = state["last_run_time"], int(state["run_id"])
    staging = StagingTable(spark, root, "staging_orders").create_like(feed)
    runs = []
    for run_id, day in enumerate(run_dates, start=run_id + 1):
        staging.truncate()
        extract = feed.where((F.col("updated_at") > ntz(mark)) & (F.col("updated_at") < ntz(day)))
        staged = staging.fill(extract, rows=F.count(F.lit(1)), newest=F.max("updated_at"))
        orders = staging.read().agg(F.count_distinct("order_id")).first()[0]
        mark = staged["newest"] or mark
        commit_state(spark, root, RELOAD_PIPELINE, run_id, mark, None, staged["rows"], now())
        runs.append((day.isoformat(), staged["rows"], orders, mark))
    return small_table(spark, runs, ddl(RELOAD_DDL))


def run_staging_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reloads of the staging table from February 2024 until every
    change has been seen; one row per run."""
    feed = load(spark, data_dir, "order_feed")
    runs = month_starts(dt.date(2024, 2, 1), feed.agg(F.max("updated_at")).first()[0])
    return reload_staging(spark, feed, new_run_dir(spark, "staging_reload"), runs)


# ------------------------------------------------------------------ gate ---

GATE_PIPELINE = "orders_gate"
# Rows that break a rule stay out of the fact; a missing price breaks none.
ORDER_RULES = {"negative_price": "price < 0", "non_positive_quantity": "quantity <= 0"}


def gated_load(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Load landed order rows through the gate, and account for every one.

    One pass gives each row its outcome, writes it to the folder of that
    outcome, and counts it: accepted rows are the staging area, the others the
    quarantine, under their reason. The fact then takes the newest accepted
    version of every order, unless it holds a newer one from an earlier load;
    deleted orders stay in it, flagged. Returns, per arrival date and outcome,
    the rows landed and those of them that the fact now holds."""
    state = seed_state(spark, root, GATE_PIPELINE, INITIAL_MARK, now())
    run_id = int(state["run_id"]) + 1
    log = RunLog(spark, root, GATE_PIPELINE, run_id)

    started = now()
    outcomes = ["null_key", "duplicate", *ORDER_RULES, ACCEPTED]
    gated = judge(landed, "order_id", "ingested_at", ORDER_RULES)
    counts = {o: F.count_if(F.col("outcome") == o) for o in outcomes}
    path = version_path(root, "gated", run_id)
    found = write_measured(gated, path, partition_by=["outcome"], **counts)
    for outcome in outcomes:
        log.step(f"gate {outcome}", started, "success", found[outcome])

    started = now()
    judged = spark.read.schema(gated.schema).parquet(path)
    accepted = judged.where(F.col("outcome") == ACCEPTED).drop("outcome").withColumn("run_id", F.lit(run_id).cast("bigint"))
    candidates = accepted.unionByName(read_version(spark, state["table_path"], accepted.schema))
    fact = write_version(latest(candidates, ["order_id"], version_order(candidates.columns)), root, "fact_orders", run_id)
    loaded = spark.read.schema(accepted.schema).parquet(fact).where(F.col("run_id") == run_id)
    log.step("load_fact", started, "success", found[ACCEPTED])
    commit_state(spark, root, GATE_PIPELINE, run_id, state["last_run_time"], fact, found[ACCEPTED], now())
    log.flush()

    day = F.to_date("ingested_at").alias("load_date")
    rows = judged.groupBy(day, "outcome").agg(F.count(F.lit(1)).alias("feed_rows"))
    held = loaded.groupBy(day, F.lit(ACCEPTED).alias("outcome")).agg(F.count(F.lit(1)).alias("fact_rows"))
    return rows.join(held, ["load_date", "outcome"], "left").select(
        "load_date", "outcome", "feed_rows", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")
    )


def run_order_staging_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole order feed through the gate."""
    return gated_load(spark, load(spark, data_dir, "order_feed"), new_run_dir(spark, "order_gate"))


# --------------------------------------------------------- reference SQL ---
# DuckDB statements of what the jobs return.

STAGING_TRUNCATE_RELOAD_SQL = """
WITH runs AS (
    SELECT CAST(unnest(generate_series(DATE '2024-02-01',
        greatest(date_trunc('month', (SELECT max(updated_at) FROM order_feed)) + INTERVAL 1 MONTH, DATE '2024-02-01'),
        INTERVAL 1 MONTH)) AS DATE) AS run_date
),
changes AS (
    SELECT order_id, updated_at, greatest(date_trunc('month', updated_at) + INTERVAL 1 MONTH, DATE '2024-02-01') AS run_date
    FROM order_feed WHERE updated_at > TIMESTAMP '2023-12-31'
)
SELECT r.run_date, count(c.updated_at) AS staged_rows, count(DISTINCT c.order_id) AS staged_orders,
       greatest(max(max(c.updated_at)) OVER (ORDER BY r.run_date), TIMESTAMP '2023-12-31') AS mark
FROM runs r LEFT JOIN changes c ON c.run_date = r.run_date GROUP BY 1
"""

ORDER_STAGING_GATE_SQL = """
WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, customer_id, product_id, sales_rep_id, quantity, price, currency, order_status,
                     ship_region, channel, created_at, updated_at, is_deleted, note ORDER BY ingested_at) AS copy
    FROM order_feed
),
judged AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_key' WHEN copy > 1 THEN 'duplicate'
                   WHEN price < 0 THEN 'negative_price' WHEN quantity <= 0 THEN 'non_positive_quantity'
                   ELSE 'accepted' END AS outcome
    FROM copies
),
placed AS (
    SELECT *, outcome = 'accepted' AND row_number() OVER (
        PARTITION BY order_id, outcome = 'accepted' ORDER BY updated_at DESC, ingested_at DESC) = 1 AS held
    FROM judged
)
SELECT CAST(ingested_at AS DATE) AS load_date, outcome, count(*) AS feed_rows, count(*) FILTER (WHERE held) AS fact_rows
FROM placed GROUP BY 1, 2
"""
