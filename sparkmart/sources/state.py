"""Pipeline state and versioned tables on plain Parquet.

Parquet tables cannot be updated in place, and overwriting a path that the
same plan reads destroys it. A changing table is therefore kept as an
immutable base folder plus a list of immutable delta folders (each written
once), and a small append-only state table records which base and deltas
are current together with the pipeline's high-water mark. A run writes its
data first and appends the state row last, so a run that dies midway leaves
the previous state in force and can simply be repeated. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.sources.tables import ddl

STATE_SCHEMA_DDL = (
    "pipeline_name string, run_id bigint, last_run_time timestamp_ntz, table_path string, "
    "delta_paths array<string>, rows_loaded bigint, committed_at timestamp_ntz, "
    "quarantine_path string"
)


def small_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType) -> DataFrame:
    """A few rows known to the driver, as one literal: unlike rows handed over
    as Python objects, they need no Python worker to be written."""
    named = [dict(zip(schema.names, row, strict=True)) for row in rows]
    text = json.dumps(named, default=dt.datetime.isoformat)
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<{schema.simpleString()}>")))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows, with the columns of `schema`."""
    return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def state_path(root: str) -> str:
    return f"{root.rstrip('/')}/_state/metadata_pipeline"


def version_path(root: str, table: str, version: int) -> str:
    """A fresh folder for a table version; the attempt suffix keeps a retry
    of a failed run from colliding with the half-written folder it left."""
    return f"{root.rstrip('/')}/{table}/v={version:08d}-{uuid.uuid4().hex[:8]}"


def read_state(spark: SparkSession, root: str, pipeline: str) -> dict | None:
    """The latest committed state row of `pipeline`, or None before its first run.

    The state table holds one row per committed run; only the newest row
    of this pipeline is brought to the driver.
    """
    try:
        rows = spark.read.schema(ddl(STATE_SCHEMA_DDL)).parquet(state_path(root))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    latest = rows.where(F.col("pipeline_name") == pipeline).orderBy(F.col("run_id").desc()).limit(1).collect()
    return latest[0].asDict() if latest else None


def commit_state(
    spark: SparkSession,
    root: str,
    pipeline: str,
    run_id: int,
    last_run_time: dt.datetime,
    table_path: str | None,
    rows_loaded: int,
    committed_at: dt.datetime,
    delta_paths: list[str] | None = None,
    quarantine_path: str | None = None,
) -> None:
    """Append one state row (the commit point of a run)."""
    deltas = list(delta_paths or [])
    row = [(pipeline, run_id, last_run_time, table_path, deltas, rows_loaded, committed_at, quarantine_path)]
    small_table(spark, row, ddl(STATE_SCHEMA_DDL)).write.mode("append").parquet(state_path(root))


def seed_state(spark: SparkSession, root: str, pipeline: str, mark: dt.datetime, as_of: dt.datetime) -> dict:
    """Initial state: the mark to extract after, and no table version yet."""
    state = read_state(spark, root, pipeline)
    if state is None:
        commit_state(spark, root, pipeline, 0, mark, None, 0, as_of)
        state = read_state(spark, root, pipeline)
    return state


def read_version(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """A committed table version; no path means the empty initial table."""
    if not path:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, root: str, table: str, version: int) -> str:
    """Write a new immutable version into a fresh folder and return its path."""
    path = version_path(root, table, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_measured(df: DataFrame, path: str, /, partition_by: Sequence[str] = (), **metrics: Column) -> dict:
    """Write `df` into a new folder and return the aggregates `metrics` over
    its rows, taken while they are written."""
    seen = Observation()
    measured = df.observe(seen, *[metric.alias(name) for name, metric in metrics.items()])
    measured.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return seen.get
