"""Intermediate tables, and columns by their exact names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkmart.session import new_run_dir

Batches = Iterator[pa.RecordBatch]
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Writes within this block remove their shuffle files when they end.

    Spark otherwise keeps them until the driver happens to collect its garbage,
    so a job of many steps would hold the shuffles of all of them on disk."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet under the session's shared checkpoint folder and
    read it from there. Later steps prune columns and survive the loss of
    executors without running the earlier steps again, so the shuffle files of
    the write are removed."""
    path = new_run_dir(df.sparkSession, job)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table of the corpus."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def named(column: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + column.replace("`", "``") + "`")


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: StructType) -> DataFrame:
    """`df.mapInArrow`, also for columns with dots in their names."""
    names = df.columns
    numbered = StructType([StructField(f"c{k}", field.dataType) for k, field in enumerate(schema)])

    def mapped(batches: Batches) -> Batches:
        for batch in function(b.rename_columns(names) for b in batches):
            yield batch.rename_columns(numbered.names)

    return df.toDF(*[f"c{k}" for k in range(len(names))]).mapInArrow(mapped, numbered).toDF(*schema.names)
