"""Streaming upsert of order changes into a current-order table.

Order change files landing in a folder are read as a Structured Streaming
source with a declared schema. Each micro-batch is handled in
`foreachBatch`: rows without an order_id go to quarantine, the rest are
reduced to the newest change per order and merged into the target, where an
older row never replaces a newer stored one. The end state therefore does
not depend on how rows are cut into micro-batches or in what order they
arrive.

The target is an immutable base plus one immutable delta per micro-batch
(the batch reduced to one row per order), with an append-only commit log
keyed by batch id; reading it keeps the newest row per order. Each
micro-batch therefore writes only its own rows, and every few batches the
target is compacted into a new base. A micro-batch that Spark replays
after a failure finds its batch id already committed and is skipped;
progress through the source is kept in the stream's checkpoint, so a
stopped stream restarts where it left off.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.sources.tables import ddl

from sparkmart.functions import trimmed
from sparkmart.operators.dedup import latest
from sparkmart.sources.state import (
    STATE_SCHEMA_DDL,
    commit_state,
    read_state,
    read_version,
    state_path,
    write_version,
)

TARGET_SCHEMA_DDL = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, price double, currency string, "
    "order_status string, updated_at timestamp_ntz, is_deleted bigint, ingested_at timestamp_ntz"
)
# Newest change wins: latest updated_at, then latest ingested_at; the other
# columns only make exact ties independent of arrival order.
MERGE_ORDER = [
    "updated_at", "ingested_at", "order_status", "is_deleted", "customer_id", "product_id", "quantity", "price",
    "currency",
]
PIPELINE = "orders_stream"
# Deltas kept before the target is rewritten as a new base.
COMPACT_EVERY = 8


def to_target(rows: DataFrame) -> DataFrame:
    return rows.select(
        "order_id", "customer_id", "product_id", "quantity", "price", "currency",
        trimmed("order_status").alias("order_status"),
        "updated_at",
        F.coalesce(F.col("is_deleted"), F.lit(0)).cast("bigint").alias("is_deleted"),
        "ingested_at",
    )


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, pipeline: str = PIPELINE,
    compact_every: int = COMPACT_EVERY,
) -> bool:
    """Merge one micro-batch into the target; returns False when the batch
    was already committed (a replay) and nothing was changed."""
    state = read_state(spark, root, pipeline)
    last = int(state["run_id"]) if state else -1
    if batch_id <= last:
        return False
    rejected = write_version(batch.where(F.col("order_id").isNull()), root, "quarantine", batch_id)
    keyed = to_target(batch.where(F.col("order_id").isNotNull()))
    newest = latest(keyed, ["order_id"], [F.col(c).desc_nulls_last() for c in MERGE_ORDER])
    delta = f"{root.rstrip('/')}/deltas/batch={batch_id:08d}-{uuid.uuid4().hex[:8]}"
    newest.write.mode("errorifexists").parquet(delta)
    base = state["table_path"] if state else None
    deltas = [*((state or {}).get("delta_paths") or []), delta]
    if len(deltas) >= compact_every:
        base = write_version(read_target(spark, base, deltas), root, "orders_current", batch_id + 1)
        deltas = []
    mark = state["last_run_time"] if state else dt.datetime(1970, 1, 1)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    commit_state(spark, root, pipeline, batch_id, mark, base, 0, now, deltas, rejected)
    return True


def quarantined(spark: SparkSession, root: str, pipeline: str = PIPELINE) -> DataFrame | None:
    """Rows without an order_id, of committed micro-batches only; None before
    the first commit. The folder of a batch that failed and ran again isn't
    named by any commit, so no row appears twice."""
    if read_state(spark, root, pipeline) is None:
        return None
    commits = spark.read.schema(ddl(STATE_SCHEMA_DDL)).parquet(state_path(root))
    paths = commits.where((F.col("pipeline_name") == pipeline) & F.col("quarantine_path").isNotNull())
    return spark.read.parquet(*[r[0] for r in paths.select("quarantine_path").collect()])


def read_target(spark: SparkSession, base: str | None, deltas: list[str]) -> DataFrame:
    """Newest row per order across the base and the micro-batch deltas."""
    schema = ddl(TARGET_SCHEMA_DDL)
    merged = read_version(spark, base, schema)
    for path in deltas:
        merged = merged.unionByName(spark.read.schema(schema).parquet(path))
    return latest(merged, ["order_id"], [F.col(c).desc_nulls_last() for c in MERGE_ORDER])


def start_order_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    schema: StructType,
    files_per_batch: int = 1,
):
    """Start the stream over `landing` and process what is there now
    (`availableNow`); returns the StreamingQuery."""
    source = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    return (
        source.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_target(spark: SparkSession, root: str, pipeline: str = PIPELINE) -> DataFrame:
    state = read_state(spark, root, pipeline)
    if not state:
        return read_version(spark, None, ddl(TARGET_SCHEMA_DDL))
    return read_target(spark, state["table_path"], list(state.get("delta_paths") or []))
