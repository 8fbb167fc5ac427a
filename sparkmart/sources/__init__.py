"""Readers and writers: landed tables, Parquet, CSV, JSON, lake layers and
versioned tables on any Hadoop-compatible filesystem."""

from sparkmart.sources.tables import load, schema_of, table_path

__all__ = ["load", "schema_of", "table_path"]
