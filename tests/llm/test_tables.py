"""Intermediate tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from sparkmart.llm.tables import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    names = (files.apply(k).getName() for k in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    other = spark.range(500).groupBy((F.col("id") % 5).alias("k")).count()
    assert other.count() == 5
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    assert before
    groups = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    found = stored(groups.join(groups.withColumnRenamed("n", "m"), "k"), "test-shuffles")
    for _ in range(50):  # executors remove the files in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert found.agg(F.sum("n"), F.count("*")).first() == (1000, 7)
    assert other.count() == 5
