"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of
the text. A batch of documents is reduced to one entry per digest, entries
that the index already has are removed by an anti-join that reads the
buckets in place, and the rest is appended. A later batch is compared with
everything indexed so far without shuffling the index again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.tables import stored, table
from sparkmart.session import new_run_dir

BUCKETS = 64


def text_digest(text: str | Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.coalesce(column, F.lit("")).cast("binary"), 256)


class DigestIndex:
    """The index stored at `path`; opening a path without one creates it."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest STRING, keep_id {id_type}, group_size BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """`df` dealt out like the buckets, so that these are read in place."""
        return df.repartition(self.buckets, "digest")

    def unseen(self, df: DataFrame) -> DataFrame:
        """The rows of `df` whose digest the index does not have yet."""
        return self._dealt(df).join(self.entries().select("digest").hint("merge"), "digest", "left_anti")

    def known(self, digests: DataFrame) -> DataFrame:
        """The entries of those `digests` that the index has."""
        return self._dealt(digests).join(self.entries().hint("merge"), "digest")

    def append(self, entries: DataFrame) -> None:
        """Add entries (digest, keep_id, group_size) that `unseen` returned."""
        rows = entries.select("digest", "keep_id", "group_size").repartition(self.buckets, "digest")
        rows.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def text_digests(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """(id, digest, row) of every row, stored; row is a unique number."""
    digests = df.select(F.col(id_col).alias("id"), text_digest(text).alias("digest"), F.monotonically_increasing_id().alias("row"))
    return stored(digests, "exact-rows")


def _judged(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Index the new texts of a batch and judge each of its rows.

    What the index knew of the batch is stored before anything is appended:
    results of several batches may be read together later, when the index has
    grown."""
    groups = rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
    known = stored(index.known(groups.select("digest")), "exact-known")
    new = stored(index.unseen(groups).select("digest", F.col("last.id").alias("keep_id"), "group_size", F.col("last.row").alias("keep_row")), "exact-new")
    index.append(new)
    entries = new.unionByName(known.withColumn("keep_row", F.lit(None).cast("long")))
    return rows.join(entries, "digest").withColumn("kept", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)))


def deduplicate(df: DataFrame, index: DigestIndex, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `df`: id, text_sha256, keep_id, group_size, kept.

    Of equal texts within the batch the row with the largest id stays (a null
    id is the smallest; of rows equal in id and text exactly one stays). When
    the index already has the text, the indexed document stays and the whole
    batch group is dropped. group_size counts the rows of the text in the
    batch that brought it into the index. The new texts are indexed."""
    judged = _judged(text_digests(df, id_col, text), index)
    return judged.select(F.col("id").alias(id_col), F.col("digest").alias("text_sha256"), "keep_id", "group_size", "kept")


def deduplicate_table(df: DataFrame, index: DigestIndex, id_col: str = "doc_id", text: str = "text", batches: int = 3) -> DataFrame:
    """Like `deduplicate`, for a whole table that is indexed in batches of
    falling ids: later ones meet the index that earlier ones have filled, and
    the row with the largest id still stays. group_size counts the rows of the
    text in all batches."""
    rows = text_digests(df, id_col, text)
    cuts = rows.agg(F.percentile_approx("id", [k / batches for k in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    judged = None
    for high, low in zip(edges, edges[1:]):
        within = F.lit(True) if high is None else F.coalesce(F.col("id") <= high, F.lit(True))
        batch = _judged(rows.where(within if low is None else within & (F.col("id") > low)), index)
        judged = batch if judged is None else judged.unionByName(batch)
    sizes = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    return judged.drop("group_size").join(sizes, "digest").select(
        F.col("id").alias(id_col), F.col("digest").alias("text_sha256"), "keep_id", "group_size", "kept"
    )


def drop_copies(df: DataFrame, index: DigestIndex, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `df` that stay, with all their columns, by the same rule.

    Every map task forwards one row per text, so a text that makes up much of
    the batch is reduced before it crosses the network."""
    digest, place = f"__digest_{uuid.uuid4().hex[:8]}", f"__place_{uuid.uuid4().hex[:8]}"
    order = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    first = df.withColumn(digest, text_digest(text)).withColumn(place, F.row_number().over(order)).where(F.col(place) == 1)
    kept = stored(first.join(index.entries().select(F.col("digest").alias(digest)), digest, "left_anti").drop(place), "exact-kept")
    sizes = df.groupBy(text_digest(text).alias("digest")).agg(F.count(F.lit(1)).alias("group_size"))
    new = kept.select(F.col(digest).alias("digest"), F.col(id_col).alias("keep_id"))
    index.append(new.join(sizes, "digest"))
    return kept.drop(digest)


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the number of
    documents with that text, and whether it is the one that stays."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    result = deduplicate_table(table(spark, data_dir, "documents"), index)
    return result.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
