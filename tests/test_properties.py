"""Property tests on generated inputs: upserts are idempotent, the
distributed scans agree with plain windows, and reports do not depend on how
the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmart.operators.changes import merge_newer, upsert
from sparkmart.operators.scan import sequence_scan
from sparkmart.plans import orders
from sparkmart.sources import load

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.integers(0, 12), st.sampled_from(["a", "b", None]), st.integers(0, 50)), min_size=0, max_size=40
)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(target=rows_strategy, changes=rows_strategy)
def test_upsert_idempotent_and_last_writer_wins(spark, target, changes):
    schema = "k long, v string, ts long"
    t = spark.createDataFrame(list({r[0]: r for r in target}.values()), schema)
    c = spark.createDataFrame(list({r[0]: r for r in changes}.values()), schema)
    once = upsert(t, c, ["k"])
    assert _sorted(upsert(once, c, ["k"])) == _sorted(once)
    merged = merge_newer(t, c, ["k"], ["ts"])
    assert _sorted(merge_newer(merged, c, ["k"], ["ts"])) == _sorted(merged)
    best = {}
    for k, v, ts in list({r[0]: r for r in target}.values()):
        best[k] = (k, v, ts)
    for k, v, ts in list({r[0]: r for r in changes}.values()):
        if k not in best or ts > best[k][2]:
            best[k] = (k, v, ts)
    assert _sorted(merged) == sorted(best.values())


@SETTINGS
@given(
    data=st.lists(st.tuples(st.sampled_from(["x", "y", "z", None]), st.integers(0, 9)), min_size=1, max_size=60),
    parts=st.integers(1, 6),
)
def test_scan_agrees_with_windows(spark, data, parts):
    df = spark.createDataFrame([(i, s, k, float(k)) for i, (s, k) in enumerate(data)], "id long, s string, k long, v double")
    got = sequence_scan(df, ["s"], ["k", "id"], running="v", lag_of="v", lags=2, partitions=parts)
    w = Window.partitionBy("s").orderBy("k", "id")
    want = df.select(
        "id", F.row_number().over(w).alias("seq"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.lag("v", 1).over(w), F.lag("v", 2).over(w),
    )
    assert _sorted(got.select("id", "seq", "running", "lag1", "lag2")) == _sorted(want)


def test_reports_ignore_input_partitioning(spark, sf0001):
    feed = load(spark, sf0001, "order_feed")
    for report in (orders.revenue_by_day, orders.top_orders_per_customer, orders.monthly_running_revenue):
        base = _sorted(report(orders.order_snapshot(feed)))
        for n in (1, 7):
            assert _sorted(report(orders.order_snapshot(feed.repartition(n)))) == base
