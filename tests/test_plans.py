"""Physical-plan checks: predicates reach the Parquet scan, wide columns
are pruned, no Python UDF runs in a query, per-key top-n is limited before
the shuffle, and global orderings are range-partitioned."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import customers, logistics, orders, quality, staff
from sparkmart.plans.lake import range_totals
from sparkmart.plans.loads import extract_changes
from sparkmart.session import new_run_dir
from sparkmart.sources import load
from sparkmart.sources.lake import write_partitioned


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "run",
    [
        orders.run_revenue_by_day, orders.run_top_orders_per_customer, orders.run_customer_largest_order,
        customers.run_orders_usd_amounts, customers.run_daily_order_totals, quality.run_order_null_counts,
        logistics.run_top_title_per_user, staff.run_department_sales_ranking,
    ],
)
def test_no_python_evaluation(spark, sf001, run):
    plan = plan_of(run(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_prunes_wide_text_and_pushes_filters(spark, sf001):
    plan = plan_of(orders.run_revenue_by_day(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("note" not in line for line in scan)
    assert "IsNotNull(order_id)" in plan


def test_incremental_extract_pushes_the_mark(spark, sf001):
    feed = load(spark, sf001, "order_feed")
    plan = plan_of(extract_changes(feed, dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)))
    assert "GreaterThan(updated_at," in plan and "LessThan(ingested_at," in plan


def test_top_n_per_customer_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(orders.run_top_orders_per_customer(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _single_partition_only_under_broadcast(plan: str) -> bool:
    """Every single-partition exchange sits inside a broadcast subtree (the
    per-partition carry table), never on the path of the rows themselves."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        owners = [
            prev for prev in lines[:i]
            if "BroadcastExchange" in prev and len(prev) - len(prev.lstrip(" :+-")) < depth
        ]
        if not owners:
            return False
    return True


@pytest.mark.parametrize("job", [orders.order_global_sequence, orders.monthly_running_revenue])
def test_ordered_scans_never_funnel_rows_into_one_task(spark, sf001, job):
    df = job(orders.snapshot_of(spark, sf001))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan and _single_partition_only_under_broadcast(plan)


def test_date_range_scan_prunes_partitions(spark, sf0001):
    feed = load(spark, sf0001, "order_feed").withColumn("change_date", F.to_date("updated_at"))
    path = write_partitioned(feed, f"{new_run_dir(spark, 'test_plans')}/by_date", "change_date")
    plan = plan_of(range_totals(spark, path, dt.date(2025, 6, 1), dt.date(2025, 6, 30)))
    assert "PartitionFilters: [isnotnull(change_date" in plan and "2025-06-01" in plan


def test_point_lookup_reads_only_folders_of_its_keys(spark):
    from sparkmart.plans.lake import lookup
    from sparkmart.sources.lake import key_ranges, write_clustered

    rows = spark.range(10_000).select(F.when(F.col("id") > 0, F.col("id") + 70_000).alias("k"), F.col("id").alias("v"))
    ranges = key_ranges(rows, "k", 10)
    path = write_clustered(rows, f"{new_run_dir(spark, 'test_lookup')}/by_key", "k", ranges)
    keys = spark.range(73_100, 74_600).select(F.col("id").alias("k")).union(spark.sql("SELECT -1L UNION ALL SELECT NULL"))
    found = lookup(spark, path, "k", keys, ranges)
    assert "key_range#" in plan_of(found).split("PartitionFilters: ")[1].split("\n")[0]
    assert sorted(r.v for r in found.collect()) == list(range(3_100, 4_600))
    folders = {ranges.low + ranges.width * n for n in (3, 4)}
    lost = spark.read.parquet(path).where(F.col("key_range").isin(3, 4)).agg(F.min("k"), F.max("k")).first()
    assert lost[0] == min(folders) and lost[1] == max(folders) + ranges.width - 1


def test_orders_are_not_shuffled_on_currency(spark, sf0001):
    from sparkmart.plans.customers import orders_usd_amounts

    plan = plan_of(orders_usd_amounts(load(spark, sf0001, "order_feed"), load(spark, sf0001, "fx_rates")))
    assert "BroadcastHashJoin" in plan and "hashpartitioning(currency" not in plan
