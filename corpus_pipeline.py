"""Documents to training sequences: drop poor texts, exact copies and near
copies, then pack what is left.

Every stage takes (spark, docs, data_dir) and works on all rows that the
stage before it kept. `run` writes each stage's result as Parquet to the
session's shared checkpoint folder and hands the next stage what it reads
back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.llm.exact import DigestIndex, drop_copies
from sparkmart.llm.jaccard import drop_similar
from sparkmart.llm.packing import pack_documents
from sparkmart.llm.quality import good_documents
from sparkmart.llm.tables import stored, table
from sparkmart.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, accepts."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs, DigestIndex(spark, new_run_dir(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_similar(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
