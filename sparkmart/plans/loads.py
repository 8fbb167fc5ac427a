"""Incremental order loads: extract changes after a stored mark, stage them
once, check them, upsert them into the order fact, advance the mark, and log
every step. Also backfills of a change-date range, newer-wins merges and
schema-drift appends.

Each run commits in a fixed order -- staged batch, new fact version, then
the state row with the new mark -- so a run that dies midway is simply
repeated, and a repeated run finds nothing newer than the mark and changes
nothing. The extract filters on the mark as a literal, so the predicate
reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import ntz
from sparkmart.sources.tables import ddl

from sparkmart.functions import line_amount, trimmed
from sparkmart.operators.changes import merge_newer, upsert
from sparkmart.operators.dedup import current_orders, latest, materialize, version_order
from sparkmart.sources import load
from sparkmart.sources.lake import key_ranges
from sparkmart.sources.state import (
    commit_state,
    read_state,
    read_version,
    seed_state,
    small_table,
    version_path,
    write_measured,
    write_version,
)
from sparkmart.session import new_run_dir

FACT_SCHEMA_DDL = (
    "order_id bigint, customer_id bigint, total_amount double, order_status string, "
    "updated_at timestamp_ntz, is_deleted bigint"
)
RUN_LOG_SCHEMA_DDL = (
    "pipeline_name string, run_id bigint, step_name string, status string, rows_processed bigint, "
    "start_time timestamp_ntz, end_time timestamp_ntz"
)
# Stored fact rows name the run that loaded them; the newest run wins.
STORED_FACT_DDL = f"{FACT_SCHEMA_DDL}, run_id bigint"
PIPELINE = "orders_incremental"
# Deltas kept before the fact is rewritten as a new base.
COMPACT_EVERY = 8
INITIAL_MARK = dt.datetime(2023, 12, 31)


def latest_change_per_order(rows: DataFrame) -> DataFrame:
    """One row per non-null order_id: latest updated_at, then latest
    ingested_at (remaining ties broken deterministically)."""
    return current_orders(rows, drop_deleted=False)


def extract_changes(feed: DataFrame, mark: dt.datetime, landed_before: dt.datetime | None = None) -> DataFrame:
    """Changes strictly after the mark (timestamp CDC), one per order."""
    rows = feed.where(F.col("updated_at") > ntz(mark))
    if landed_before is not None:
        rows = rows.where(F.col("ingested_at") < ntz(landed_before))
    return latest_change_per_order(rows)


def to_fact(changes: DataFrame) -> DataFrame:
    """Fact rows: exact total, trimmed status, NULL delete flag read as 0."""
    return changes.select(
        "order_id",
        "customer_id",
        line_amount("quantity", "price").cast("double").alias("total_amount"),
        trimmed("order_status").alias("order_status"),
        "updated_at",
        F.coalesce(F.col("is_deleted"), F.lit(0)).cast("bigint").alias("is_deleted"),
    )


def reload_changes(spark: SparkSession, fact: DataFrame, source: DataFrame, mark: dt.datetime, root: str) -> DataFrame:
    """Carry the source rows changed after `mark` into the fact, soft deletes
    included. `source` has one row per order.

    The extract is staged, then replaces its fact rows by order_id. Returns
    the written fact with `extracted` (this load carried the order) and
    `reported` (reports show it: it isn't deleted). No order leaves the fact."""
    changed = to_fact(source.where(F.col("updated_at") > ntz(mark)))
    staged = spark.read.parquet(write_version(changed, root, "staging", 2))
    merged = upsert(fact.withColumn("extracted", F.lit(False)), staged.withColumn("extracted", F.lit(True)), ["order_id"])
    written = spark.read.parquet(write_version(merged, root, "fact", 2))
    return written.withColumn("reported", F.col("is_deleted") == 0)


def stage_batch(batch: DataFrame, path: str, key: str = "order_id", ts: str = "updated_at") -> dict:
    """Write a batch to staging and check it on the way: its rows, NULL keys,
    keys that occur more than once, and newest change time."""
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    return write_measured(
        batch.withColumn("__copies", copies), path,
        rows=F.count(F.lit(1)), null_keys=F.count_if(F.col(key).isNull()),
        repeated_keys=F.count_if(F.col(key).isNotNull() & (F.col("__copies") > 1)), newest=F.max(ts),
    )


class RunLog:
    """Collects one row per step and appends them to the run log table."""

    def __init__(self, spark: SparkSession, root: str, pipeline: str, run_id: int):
        self.spark, self.root, self.pipeline, self.run_id = spark, root, pipeline, run_id
        self.rows: list[tuple] = []

    def step(self, name: str, started: dt.datetime, status: str, rows: int) -> None:
        self.rows.append((self.pipeline, self.run_id, name, status, rows, started, now()))

    def flush(self) -> None:
        if self.rows:
            small_table(self.spark, self.rows, ddl(RUN_LOG_SCHEMA_DDL)).write.mode("append").parquet(run_log_path(self.root))
            self.rows = []


def run_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_state/pipeline_log"


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ddl(RUN_LOG_SCHEMA_DDL)).parquet(run_log_path(root))


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def incremental_run(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    landed_before: dt.datetime | None = None,
    pipeline: str = PIPELINE,
    initial_mark: dt.datetime = INITIAL_MARK,
    state: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> dict:
    """One incremental run over the rows landed before `landed_before`.

    Steps: read the mark; extract the changes and stage them once, checking
    them for NULL and repeated keys on the way; upsert them into the fact by
    order_id; commit the new mark last. Every run logs its steps.

    The upsert is merge-on-read: the staged batch itself becomes the newest
    delta of the fact, so a run writes only its own batch. Reading the fact
    keeps the row of the newest run per order (see `read_fact`). Every
    `compact_every` deltas the fact is rewritten as a new base. Returns the
    state now in force, which a caller running several loads in a row may
    pass back in instead of reading it again.
    """
    if state is None:
        state = seed_state(spark, root, pipeline, initial_mark, now())
    run_id = int(state["run_id"]) + 1
    log = RunLog(spark, root, pipeline, run_id)
    mark = state["last_run_time"]

    started = now()
    staging = version_path(root, "staging", run_id)
    changes = to_fact(extract_changes(feed, mark, landed_before)).withColumn("run_id", F.lit(run_id).cast("bigint"))
    checks = stage_batch(changes, staging)
    log.step("extract", started, "success", checks["rows"])

    faults = checks["null_keys"] + checks["repeated_keys"]
    log.step("quality_check", started, "failed" if faults else "success", faults or checks["rows"])
    if faults:
        log.flush()
        raise ValueError(f"staged batch failed key checks: {checks}")
    if checks["rows"] == 0:
        log.step("upsert", now(), "skipped", 0)
        log.flush()
        return state

    started = now()
    base, deltas = state["table_path"], [*(state.get("delta_paths") or []), staging]
    if len(deltas) >= compact_every:
        base, deltas = compact(spark, root, run_id, base, deltas), []
    log.step("upsert", started, "success", checks["rows"])

    committed = now()
    new_mark = max(mark, checks["newest"])
    commit_state(spark, root, pipeline, run_id, new_mark, base, checks["rows"], committed, deltas)
    log.step("advance_mark", committed, "success", 1)
    log.flush()
    return {
        "pipeline_name": pipeline, "run_id": run_id, "last_run_time": new_mark, "table_path": base,
        "delta_paths": deltas, "rows_loaded": checks["rows"], "committed_at": committed,
    }


def stored_fact(spark: SparkSession, base: str | None, deltas: list[str]) -> DataFrame:
    """Per order, the row that the newest run loaded, over a base and deltas."""
    paths = [base, *deltas] if base else deltas
    schema = ddl(STORED_FACT_DDL)
    if not paths:
        return read_version(spark, None, schema)
    return latest(spark.read.schema(schema).parquet(*paths), ["order_id"], [F.col("run_id").desc()])


def compact(spark: SparkSession, root: str, run_id: int, base: str | None, deltas: list[str]) -> str:
    """Rewrite base and deltas as a new base; returns its folder."""
    return write_version(stored_fact(spark, base, deltas), root, "fact_orders", run_id)


def read_fact(spark: SparkSession, base: str | None, deltas: list[str]) -> DataFrame:
    """The fact as of a base version and its deltas, one row per order."""
    return stored_fact(spark, base, deltas).drop("run_id")


def current_fact(spark: SparkSession, root: str, pipeline: str = PIPELINE) -> DataFrame:
    state = read_state(spark, root, pipeline)
    if not state:
        return read_version(spark, None, ddl(FACT_SCHEMA_DDL))
    return read_fact(spark, state["table_path"], list(state.get("delta_paths") or []))


def replay_incremental(feed: DataFrame, cutoffs: DataFrame, initial_mark: dt.datetime = INITIAL_MARK) -> DataFrame:
    """The fact that a sequence of incremental runs ends with, computed in one
    set-based pass (to rebuild a lost fact, or to verify the loader).

    `cutoffs` has columns (run bigint, landed_before timestamp_ntz), one row
    per run. A row is first seen by the earliest run whose cutoff is after
    its arrival; the mark before run r is the greatest updated_at seen by
    earlier runs; a row loads if it is newer than that mark, and per order
    the row loaded by the latest run (newest within the run) is final.
    """
    keyed = feed.where(F.col("order_id").isNotNull())
    by_run = Window.orderBy("run")
    # A schedule has one row per run (bounded by the number of runs, not by
    # the data), so its cutoffs become one literal array. A row is first
    # seen by run 1 + (number of cutoffs at or before its arrival); rows
    # arriving after the last cutoff are seen by no run.
    cuts = [r["landed_before"] for r in cutoffs.orderBy("run").select("landed_before").collect()]
    ordered_runs = [r["run"] for r in cutoffs.orderBy("run").select("run").collect()]
    if ordered_runs != list(range(1, len(cuts) + 1)) or cuts != sorted(cuts):
        raise ValueError("runs must be numbered 1, 2, ... with increasing cutoffs")
    if not cuts:
        return to_fact(keyed.limit(0))
    cut_array = F.array(*[ntz(c) for c in cuts])
    position = F.size(F.filter(cut_array, lambda c: c <= F.col("ingested_at"))) + 1
    rows = keyed.withColumn("run", position.cast("bigint")).where(F.col("run") <= len(cuts))
    per_run = rows.groupBy("run").agg(F.max("updated_at").alias("__max"))
    earlier = F.max("__max").over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    marks = per_run.select("run", F.greatest(ntz(initial_mark), earlier).alias("__mark"))
    loaded = rows.join(F.broadcast(marks), "run").where(F.col("updated_at") > F.col("__mark"))
    best = latest(loaded, ["order_id"], [F.col("run").desc(), *version_order(loaded.columns)])
    return to_fact(best)


def backfill(target: DataFrame, feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Reprocess changes dated start..end (inclusive dates, half-open at
    end + 1 day) into the fact, whatever their arrival time. A candidate
    replaces the fact row when the fact lacks the order or holds an older
    updated_at; running the same backfill twice gives the same rows."""
    lo = ntz(start)
    hi = ntz(end + dt.timedelta(days=1))
    rows = feed.where((F.col("updated_at") >= lo) & (F.col("updated_at") < hi))
    candidates = to_fact(latest_change_per_order(rows))
    return merge_newer(target, candidates, ["order_id"], ["updated_at"])


def backfill_run(
    spark: SparkSession, feed: DataFrame, root: str, start: dt.date, end: dt.date, pipeline: str = PIPELINE,
    compact_every: int = COMPACT_EVERY,
) -> dict:
    """Backfill start..end into the fact; the extract mark is left unchanged.

    Only the candidates that win (the fact lacks the order or holds an
    older updated_at) are written, as one more delta of the fact, so the
    run reads the fact but rewrites nothing. Repeating the same backfill
    finds no winners and writes nothing.
    """
    state = read_state(spark, root, pipeline)
    if state is None:
        raise ValueError(f"pipeline {pipeline!r} has no committed state to backfill")
    run_id = int(state["run_id"]) + 1
    log = RunLog(spark, root, pipeline, run_id)
    started = now()
    base, deltas = state["table_path"], list(state.get("delta_paths") or [])
    fact = read_fact(spark, base, deltas).select("order_id", F.col("updated_at").alias("__current"))
    lo, hi = ntz(start), ntz(end + dt.timedelta(days=1))
    rows = feed.where((F.col("updated_at") >= lo) & (F.col("updated_at") < hi))
    candidates = to_fact(latest_change_per_order(rows)).withColumn("run_id", F.lit(run_id).cast("bigint"))
    winners = candidates.join(fact, "order_id", "left").where(
        F.col("__current").isNull() | (F.col("updated_at") > F.col("__current"))
    ).drop("__current")
    path = version_path(root, "backfill", run_id)
    written = write_measured(winners, path, rows=F.count(F.lit(1)))["rows"]
    log.step(f"backfill {start}..{end}", started, "success", written)
    if written:
        deltas.append(path)
        if len(deltas) >= compact_every:
            base, deltas = compact(spark, root, run_id, base, deltas), []
        commit_state(spark, root, pipeline, run_id, state["last_run_time"], base, written, now(), deltas)
    log.flush()
    return {"run_id": run_id if written else state["run_id"], "fact_path": base, "mark": state["last_run_time"], "rows": written}


def load_gaps(feed: DataFrame, fact: DataFrame, ranges: int = 1024) -> DataFrame:
    """Which change dates to backfill: per date, the orders that the fact lacks
    and those it holds in an older version than the feed.

    Feed and fact are first compared by ranges of order ids, with one checksum
    each. Only ranges that differ are then compared order by order, so a feed
    laid out by order id is mostly not read again. An order counts on the date
    of its newest change."""
    ids = key_ranges(feed, "order_id", ranges)
    source = feed.where(F.col("order_id").isNotNull()).select("order_id", "updated_at", ids.number("order_id").alias("range"))
    held = fact.select("order_id", "updated_at", ids.number("order_id").alias("range"))

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("range", "order_id").agg(F.max("updated_at").alias("updated_at"))

    def checksums(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("range").agg(F.bit_xor(F.xxhash64("order_id", "updated_at")).alias(name))

    sums = checksums(newest(source), "source").join(checksums(held, "held"), "range", "left")
    differing = F.broadcast(materialize(sums.where(~F.col("source").eqNullSafe(F.col("held"))).select("range")))
    loaded = held.join(differing, "range", "left_semi").select("order_id", F.col("updated_at").alias("loaded_at"))
    compared = newest(source.join(differing, "range", "left_semi")).join(loaded, "order_id", "left")
    missing, stale = F.col("loaded_at").isNull(), F.coalesce(F.col("loaded_at") < F.col("updated_at"), F.lit(False))
    return compared.where(missing | stale).groupBy(F.to_date("updated_at").alias("change_date")).agg(
        F.count_if(missing).alias("missing_orders"), F.count_if(stale).alias("stale_orders")
    )


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full load of the order feed followed by a repeated run (which finds
    nothing new); returns the run log of both runs."""
    root = new_run_dir(spark, "load_run_log")
    feed = load(spark, data_dir, "order_feed")
    state = incremental_run(spark, feed, root)
    incremental_run(spark, feed, root, state=state)
    return read_run_log(spark, root)
