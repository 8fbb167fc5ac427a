"""Files on any Hadoop-compatible filesystem: Parquet and CSV sinks, lake
layers (bronze/silver/gold), file inventories and clustered layouts.

Layer datasets live at `<root>/<layer>/<name>`. Writers replace the dataset
they target (Spark's overwrite mode), so callers point them at a run root
that the job itself created; nothing outside that root is touched.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")

# CSV options shared by writer and reader so a round trip is exact: header
# row, comma, RFC 4180 quoting (a quote is escaped by doubling it), values
# written with their spaces and tabs, ISO dates and microsecond timestamps,
# and NULL as an empty unquoted field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def files_by_line_breaks(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """The CSV files under `path` with (True) and without (False) a line break
    inside a quoted field: a line that opens a quote and doesn't close it has an
    odd number of them."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit(CSV_OPTIONS["quote"])))
    lines = spark.read.text(path).select((quotes % 2 == 1).alias("open"), F.col("_metadata.file_path").alias("file"))
    files: dict[bool, list[str]] = {True: [], False: []}
    for file, is_open in lines.groupBy("file").agg(F.bool_or("open")).collect():
        files[is_open].append(unquote(file))
    return files


def read_csv(spark: SparkSession, path: str, schema: StructType, corrupt_column: str | None = None) -> DataFrame:
    """Read CSV with a declared schema (never inferred).

    With `corrupt_column`, lines that do not parse keep their raw text in
    that column (PERMISSIVE mode) instead of failing the job. Large files are
    read by many tasks, except those with line breaks inside fields: only one
    task can tell where their records begin.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", "")
    if corrupt_column:
        schema = StructType(schema.fields + [StructType.fromDDL(f"{corrupt_column} string").fields[0]])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    else:
        reader = reader.option("mode", "FAILFAST")
    reader = reader.schema(schema)
    files = files_by_line_breaks(spark, path)
    if not files[True]:
        return reader.csv(path)
    whole = reader.option("multiLine", "true").csv(files[True])
    return whole.unionAll(reader.option("multiLine", "false").csv(files[False])) if files[False] else whole


def write_layer(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write one dataset of a lake layer, replacing its previous content."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return write_parquet(df, layer_path(root, layer, name))


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, name))


def inventory(spark: SparkSession, root: str, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Data files under each layer with their size in KB.

    Uses the binary-file source but selects only path and length, so file
    contents are never read.
    """
    frames = []
    for layer in layers:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(f"{root.rstrip('/')}/{layer}")
            .select("path", "length")
        )
        frames.append(files.withColumn("layer", F.lit(layer)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    rel = F.regexp_replace(F.col("path"), r"^.*/" + r"(?=(bronze|silver|gold)/)", "")
    return out.select(
        "layer",
        rel.alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.round(F.col("length") / F.lit(1024.0), 2).alias("size_kb"),
    )


class KeyRanges(NamedTuple):
    """Whole-number keys from `low` to `high`, cut into ranges of `width`."""

    low: int
    high: int
    width: int

    def number(self, key: str) -> Column:
        """The range that a key lies in."""
        return F.call_function("div", F.col(key) - F.lit(self.low), F.lit(self.width))


def key_ranges(df: DataFrame, key: str, ranges: int | None = None) -> KeyRanges:
    """Cut the keys of `df` into `ranges` equal ranges, by default as many as
    spark.sql.shuffle.partitions."""
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    low, high = df.agg(F.min(key), F.max(key)).first()
    return KeyRanges(low, high, (high - low) // n + 1) if low is not None else KeyRanges(0, 0, 1)


def write_clustered(df: DataFrame, path: str, key: str, ranges: KeyRanges) -> str:
    """Write `df` in one folder per key range, sorted by `key`, so that a
    lookup opens only the folders whose range can hold its keys."""
    return write_partitioned(df.withColumn("key_range", ranges.number(key)), path, "key_range", within=[key])


def write_partitioned(df: DataFrame, path: str, column: str, within: Sequence[str] = ()) -> str:
    """Write `df` into a new folder partitioned by `column`.

    Rows are range-partitioned on (column, *within) over
    spark.sql.shuffle.partitions writer tasks: each task covers a narrow run
    of values, so it writes few files, and a very large value is split over
    several tasks instead of landing in one. Files are sorted the same way.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col(c) for c in (column, *within)]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged.write.mode("errorifexists").partitionBy(column).parquet(path)
    return path
