"""Payment totals per order, kept up to date by a stream of payments.

Payments may be delivered again at any time, so the stream remembers the id of
every payment it has counted, in the state store of its checkpoint. That state
is spread by payment, never by order, and isn't given up after some time; a
large stream should keep it on disk (the RocksDB state store).

What is left of a micro-batch is added up per order and currency and stored as
one delta. Totals are sums of deltas, so a micro-batch writes only the orders
it touches and payments may come in any order. Every few batches the deltas
are added up into a new base. A micro-batch that Spark runs again after a
failure finds its number committed and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions import norm_key, upper_key
from sparkmart.session import new_run_dir
from sparkmart.sources import schema_of
from sparkmart.sources.state import commit_state, read_state, read_version, write_version
from sparkmart.sources.tables import ddl, table_path

PIPELINE = "payments_stream"
COMPACT_EVERY = 8
KEYS = ["order_id", "currency"]
COUNTS = {"captured_payments": "captured", "failed_payments": "failed", "refunded_payments": "refunded"}
DELTA_DDL = (
    "order_id bigint, currency string, captured_payments bigint, failed_payments bigint, refunded_payments bigint, "
    "captured decimal(38,8), last_captured_at timestamp_ntz"
)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Counts and captured amount per order and currency; the amount is exact."""
    status = norm_key("status")
    captured = status == "captured"
    return payments.groupBy("order_id", upper_key("currency").alias("currency")).agg(
        *[F.count_if(F.coalesce(status == value, F.lit(False))).alias(name) for name, value in COUNTS.items()],
        F.sum(F.when(captured, F.col("amount").cast("decimal(28,8)"))).alias("captured"),
        F.max(F.when(captured, F.col("paid_at"))).alias("last_captured_at"),
    )


def add_up(deltas: DataFrame) -> DataFrame:
    """One row per order and currency from any number of stored totals."""
    return deltas.groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        F.sum("captured").cast("decimal(38,8)").alias("captured"),
        F.max("last_captured_at").alias("last_captured_at"),
    )


def _stored(spark: SparkSession, state: dict | None) -> DataFrame:
    paths = [p for p in [state["table_path"], *(state["delta_paths"] or [])] if p] if state else []
    schema = ddl(DELTA_DDL)
    return add_up(spark.read.schema(schema).parquet(*paths) if paths else read_version(spark, None, schema))


def apply_payments(spark: SparkSession, payments: DataFrame, batch_id: int, root: str, compact_every: int = COMPACT_EVERY) -> bool:
    """Add a micro-batch of payments, none of them counted before, to the
    totals; returns False if that batch has been added already."""
    state = read_state(spark, root, PIPELINE)
    if state and batch_id <= state["run_id"]:
        return False
    delta = write_version(payment_totals(payments), root, "payment_deltas", batch_id)
    base, deltas = (state["table_path"], state["delta_paths"] or []) if state else (None, [])
    deltas = [*deltas, delta]
    if len(deltas) >= compact_every:
        totals = _stored(spark, {"table_path": base, "delta_paths": deltas})
        base, deltas = write_version(totals, root, "payment_totals", batch_id), []
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    commit_state(spark, root, PIPELINE, batch_id, now, base, 0, now, deltas)
    return True


def start_payment_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int = 100) -> StreamingQuery:
    """Process the payment files in `landing`, a folder or a pattern, that have
    come since the last start."""
    source = spark.readStream.schema(schema_of("payments")).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        source.dropDuplicates(["payment_id"])
        .writeStream.foreachBatch(lambda batch, number: apply_payments(spark, batch, number, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Every order with a payment: payments by status, and what was captured,
    rounded half up to 2 places once all of it is added up."""
    totals = _stored(spark, read_state(spark, root, PIPELINE))
    return totals.select(*KEYS, *COUNTS, F.round("captured", 2).cast("double").alias("captured_amount"), "last_captured_at")


def run_stream_order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed payments as a stream and return the totals."""
    root = new_run_dir(spark, "payment_stream")
    # As a pattern, the path may also name a single file.
    landing = table_path(data_dir, "payments")[:-1] + "[t]"
    start_payment_stream(spark, landing, root, f"{root}/checkpoint").awaitTermination()
    return payment_status(spark, root)


# Reference SQL (DuckDB) of the totals once all payments have been read.
STREAM_ORDER_PAYMENT_STATUS_SQL = """
WITH blanks AS (SELECT chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) AS ws),
once AS (
    SELECT *, lower(trim(status, ws)) AS state, upper(trim(currency, ws)) AS code
    FROM payments, blanks QUALIFY row_number() OVER (PARTITION BY payment_id) = 1
)
SELECT order_id, code AS currency, count(*) FILTER (WHERE state = 'captured') AS captured_payments,
       count(*) FILTER (WHERE state = 'failed') AS failed_payments,
       count(*) FILTER (WHERE state = 'refunded') AS refunded_payments,
       CAST(round(sum(CAST(amount AS DECIMAL(28,8))) FILTER (WHERE state = 'captured'), 2) AS DOUBLE) AS captured_amount,
       max(paid_at) FILTER (WHERE state = 'captured') AS last_captured_at
FROM once GROUP BY 1, 2
"""
