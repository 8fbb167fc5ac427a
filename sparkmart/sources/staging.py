"""Named tables that load runs empty and fill again.

The content of a table is one immutable folder, and the state table says which
one. Emptying a table commits an empty folder with the same columns, so a run
that stops before it has filled the table leaves it empty, never half full or
with rows of an earlier run. Folders of earlier contents stay where they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.sources.state import commit_state, empty_table, read_state, version_path, write_measured, write_version

NO_MARK = dt.datetime(1970, 1, 1)


class StagingTable:
    """The table `name` under `root`; `create` or `create_like` makes it."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark, self._root, self._name = spark, root, name
        self._state = read_state(spark, root, self._key)
        self._schema = spark.read.parquet(self._state["table_path"]).schema if self._state else None

    @property
    def _key(self) -> str:
        return f"table {self._name}"

    def _commit(self, path: str, rows: int) -> None:
        version = self._version + 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        commit_state(self._spark, self._root, self._key, version, NO_MARK, path, rows, now)
        self._state = {"run_id": version, "table_path": path, "rows_loaded": rows}

    @property
    def _version(self) -> int:
        return int(self._state["run_id"]) if self._state else 0

    def _commit_empty(self, schema: StructType) -> None:
        self._schema = schema
        self._commit(write_version(empty_table(self._spark, schema), self._root, self._name, self._version + 1), 0)

    def create(self, schema: StructType) -> StagingTable:
        """Make the table, empty. A table that exists keeps its rows, if its
        columns are the same ones."""
        if self._state is None:
            self._commit_empty(schema)
        elif _columns(self._schema) != _columns(schema):
            raise ValueError(f"{self._name} exists with other columns")
        return self

    def create_like(self, other: DataFrame) -> StagingTable:
        """Make the table with the columns of another one, and none of its rows."""
        return self.create(other.schema)

    def read(self) -> DataFrame:
        if self._state is None:
            raise ValueError(f"{self._name} has not been created")
        return self._spark.read.schema(self._schema).parquet(self._state["table_path"])

    def truncate(self) -> None:
        """Remove all rows; names, order and types of the columns stay."""
        self._commit_empty(self.read().schema)

    def fill(self, batch: DataFrame, /, **metrics: Column) -> dict:
        """Put `batch` into the empty table and return the aggregates `metrics`
        over its rows. Columns are matched by name and must be the table's own."""
        if self._state is None:
            raise ValueError(f"{self._name} has not been created")
        if self._state["rows_loaded"]:
            raise ValueError(f"{self._name} still holds rows of an earlier load")
        batch = batch.select(*self._schema.names)
        if _columns(batch.schema) != _columns(self._schema):
            raise ValueError(f"rows for {self._name} have other column types")
        path = version_path(self._root, self._name, self._version + 1)
        measured = write_measured(batch, path, __rows=F.count(F.lit(1)), **metrics)
        self._commit(path, measured.pop("__rows"))
        return measured


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name, f.dataType) for f in schema]
