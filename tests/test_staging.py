"""Staging tables, the monthly reload and the gate before the order fact."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.dates import month_starts
from sparkmart.operators.gate import judge
from sparkmart.plans import loads, staging
from sparkmart.session import new_run_dir
from sparkmart.sources.staging import StagingTable
from tests.compare import compare

T = dt.datetime
ORDERS = "order_id long, quantity long, price double, note string, updated_at timestamp_ntz, ingested_at timestamp_ntz"


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def change(key, day, quantity=1, price=2.5, landed=None, note=None):
    return (key, quantity, price, note, T(2024, *day), T(2024, *(landed or day)))


def test_a_table_is_emptied_and_filled_again(spark):
    root = new_run_dir(spark, "test_staging_table")
    rows = orders(spark, [change(1, (3, 1)), change(None, (3, 2))])
    table = StagingTable(spark, root, "landing").create_like(rows)
    assert table.read().schema == rows.schema and table.read().count() == 0
    assert table.fill(rows.select(*reversed(rows.columns)), orders=F.count("order_id")) == {"orders": 1}
    with pytest.raises(ValueError, match="still holds rows"):
        table.fill(rows)
    reopened = StagingTable(spark, root, "landing").create_like(rows)
    assert sorted(map(str, reopened.read().collect())) == sorted(map(str, rows.collect()))
    reopened.truncate()
    assert reopened.read().schema == rows.schema and reopened.read().count() == 0
    with pytest.raises(ValueError, match="other column types"):
        reopened.fill(rows.withColumn("quantity", F.col("quantity").cast("string")))
    with pytest.raises(ValueError, match="other columns"):
        reopened.create_like(rows.drop("note"))
    with pytest.raises(ValueError, match="not been created"):
        StagingTable(spark, root, "other").fill(rows)


def test_a_reload_that_stops_after_emptying_is_repeated(spark, monkeypatch):
    # Made-up changes: two in January, none in February, a repeated one in March.
    feed = orders(spark, [change(1, (1, 5)), change(2, (1, 6)), change(2, (3, 3)), change(2, (3, 3))])
    root = new_run_dir(spark, "test_reload")
    dates = month_starts(dt.date(2024, 2, 1), T(2024, 3, 3))
    assert dates == [dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    first = staging.reload_staging(spark, feed, root, dates[:1]).collect()

    def stop(*_, **__):
        raise RuntimeError("stopped before filling")

    with monkeypatch.context() as broken:
        broken.setattr(StagingTable, "fill", stop)
        with pytest.raises(RuntimeError, match="before filling"):
            staging.reload_staging(spark, feed, root, dates[1:])
    table = StagingTable(spark, root, "staging_orders")
    assert table.read().count() == 0 and table.read().columns == feed.columns
    rest = staging.reload_staging(spark, feed, root, dates[1:]).collect()
    assert [tuple(r) for r in first + rest] == [
        (dates[0], 2, 2, T(2024, 1, 6)), (dates[1], 0, 0, T(2024, 1, 6)), (dates[2], 2, 1, T(2024, 3, 3)),
    ]


def test_reload_matches_reference(spark, odd):
    assert not compare(staging.run_staging_truncate_reload(spark, odd), staging.STAGING_TRUNCATE_RELOAD_SQL, odd)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gate_matches_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert not compare(staging.run_order_staging_gate(spark, data_dir), staging.ORDER_STAGING_GATE_SQL, data_dir)


def test_first_outcome_that_applies(spark):
    # Made-up rows: each breaks one rule or several; the copy of order 1 landed later.
    rows = [
        change(None, (1, 1), price=-1.0), change(1, (1, 1), price=-1.0), change(1, (1, 1), price=-1.0, landed=(1, 2)),
        change(2, (1, 1), quantity=0, price=-1.0), change(3, (1, 1), quantity=0), change(4, (1, 1), price=None),
        change(4, (1, 1), price=None), change(5, (1, 1), note="a"), change(5, (1, 1), note="b"),
    ]
    judged = judge(orders(spark, rows), "order_id", "ingested_at", staging.ORDER_RULES).collect()
    assert sorted((r.order_id or 0, r.ingested_at.day, r.outcome) for r in judged) == [
        (0, 1, "null_key"), (1, 1, "negative_price"), (1, 2, "duplicate"), (2, 1, "negative_price"), (3, 1, "non_positive_quantity"),
        (4, 1, "accepted"), (4, 1, "duplicate"), (5, 1, "accepted"), (5, 1, "accepted"),
    ]


def test_later_loads_through_the_gate_keep_newer_orders(spark):
    # Made-up rows: the second load brings an older change of 1 and a newer one of 2.
    root = new_run_dir(spark, "test_gate")
    first = staging.gated_load(spark, orders(spark, [change(1, (2, 1)), change(2, (2, 1)), change(None, (2, 1))]), root)
    assert sorted(map(tuple, first.collect())) == [(dt.date(2024, 2, 1), "accepted", 2, 2), (dt.date(2024, 2, 1), "null_key", 1, 0)]
    second = staging.gated_load(spark, orders(spark, [change(1, (1, 1), landed=(3, 1)), change(2, (3, 1))]), root)
    assert [tuple(r) for r in second.collect()] == [(dt.date(2024, 3, 1), "accepted", 2, 1)]
    log = loads.read_run_log(spark, root).where("run_id = 1 AND rows_processed > 0")
    assert {(r.step_name, r.rows_processed) for r in log.collect()} == {("gate accepted", 2), ("gate null_key", 1), ("load_fact", 2)}
