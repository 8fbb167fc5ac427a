"""Dimensions, loads and lake jobs: hand-worked histories and properties on
the landed tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sparkmart.plans import countries, lake, loads, quality, warehouse
from sparkmart.session import new_run_dir
from sparkmart.sources import load, schema_of
from sparkmart.sources.lake import write_csv
from sparkmart.streaming import order_stream

T = dt.datetime


def _customers(spark, rows):
    return spark.createDataFrame(
        rows, "customer_id long, name string, email string, city string, segment string, signup_date date, "
        "updated_at timestamp_ntz",
    )


def test_scd2_moves(spark):
    # Made-up customers: 71 changes twice and once re-sends its city with other
    # spacing, 72 never changes, 73 has two rows at one time (the greater city wins).
    D = dt.date
    since = D(2022, 6, 30)

    def row(key, city, day):
        return (key, f"Customer {key}", None, city, "trade", since, T(day.year, day.month, day.day))

    days = [D(2022, 7, 4), D(2022, 9, 9), D(2023, 1, 20), D(2023, 11, 2)]
    feed = _customers(spark, [
        row(71, "Oslo", days[0]), row(71, "Oslo ", days[1]), row(71, "Turin", days[2]), row(71, "Oslo", days[3]),
        row(72, "Quito", days[1]), row(73, "Lagos", days[2]), row(73, "Malmo", days[2]),
    ])
    dim = warehouse.customer_scd2(feed)
    got = sorted((r.customer_id, r.start_date, r.end_date, r.city, r.is_current) for r in dim.where("customer_id <> 72").collect() if r.end_date)
    assert got == [(71, days[0], days[2], "Oslo", 0), (71, days[2], days[3], "Turin", 0)]
    current = {r.customer_id: (r.city, r.start_date) for r in dim.where("is_current = 1").collect()}
    assert current == {71: ("Oslo", days[3]), 72: ("Quito", days[1]), 73: ("Malmo", days[2])}
    assert sorted(r.surrogate_key for r in dim.collect()) == [1, 2, 3, 4, 5]
    again = warehouse.customer_scd2(feed, dim)
    assert sorted(map(str, again.collect())) == sorted(map(str, dim.collect()))
    moved = warehouse.customer_scd2(_customers(spark, [row(72, "Perth", D(2024, 2, 2))]), dim)
    rows = {r.city: r for r in moved.where("customer_id = 72").collect()}
    assert (rows["Quito"].is_current, rows["Quito"].end_date) == (0, D(2024, 2, 2))
    assert (rows["Perth"].is_current, rows["Perth"].surrogate_key) == (1, 6)


def test_warehouse_second_load(spark, monkeypatch):
    # Made-up customers and orders: 5 moves after the first load, order 1 is
    # refunded, 2 stays as it is, 3 is deleted and 4 is new.
    def customer(key, city, day):
        return (key, f"Customer {key}", None, city, None, None, T(2024, 3, day))

    def order(key, customer_id, price, status, day, deleted=0):
        return (key, customer_id, 1, price, status, T(2024, 3, day), T(2024, 3, day), deleted)

    def orders(rows):
        return spark.createDataFrame(
            rows, "order_id long, customer_id long, quantity long, price double, order_status string, "
            "updated_at timestamp_ntz, ingested_at timestamp_ntz, is_deleted long",
        )

    def load_once(people, rows):
        report = warehouse.warehouse_run(spark, _customers(spark, people), orders(rows), root)
        return {r.city: (r.revenue, r.orders) for r in report.collect()}

    root = new_run_dir(spark, "test_warehouse")
    people = [customer(5, "Bergen", 1), customer(6, "Porto", 1)]
    rows = [order(1, 5, 10.0, "completed", 2), order(2, 5, 7.5, "completed", 2), order(3, 6, 4.0, "completed", 2)]
    assert load_once(people, rows) == {"bergen": (17.5, 2), "porto": (4.0, 1)}
    people.append(customer(5, "Graz", 5))
    rows += [order(1, 5, 10.0, "refund", 6), order(3, 6, 4.0, "completed", 6, 1), order(4, 5, 3.0, "completed", 6)]

    def stop(*_):
        raise RuntimeError("stopped before the mark")

    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "commit_state", stop)
        with pytest.raises(RuntimeError, match="before the mark"):
            load_once(people, rows)
    expected = {"bergen": (7.5, 1), "graz": (3.0, 1)}
    assert load_once(people, rows) == expected
    assert load_once(people, rows) == expected


def test_late_customer_changes_in_any_order(spark):
    # Made-up changes, loaded in three parts; 8 moves away and back, 9 re-sends
    # unchanged rows, and late rows fall before, between and after them.
    def row(key, city, day):
        return (key, "A name", None, city, None, None, T(2024, 5, day))

    rows = [
        row(8, "Lima", 1), row(8, "Lima", 3), row(8, "Oslo", 5), row(8, "Lima", 9), row(8, "Oslo", 11),
        row(9, "Cork", 2), row(9, "Cork", 4), row(9, "Cork", 8), row(9, "Bonn", 6), row(7, "Rome", 7),
    ]
    columns = ["customer_id", "city", "start_date", "end_date", "is_current", "opened_at"]
    at_once = sorted(map(str, warehouse.customer_scd2(_customers(spark, rows)).select(*columns).collect()))
    for parts in ([0, 2, 0, 1, 1, 0, 0, 0, 1, 2], [2, 1, 0, 0, 1, 1, 2, 0, 1, 0], [1, 1, 0, 1, 2, 2, 1, 0, 2, 1]):
        dim, seen = None, _customers(spark, [])
        for number in range(3):
            part = _customers(spark, [r for r, p in zip(rows, parts, strict=True) if p == number])
            before = {} if dim is None else {(r.customer_id, r.opened_at): r.surrogate_key for r in dim.collect()}
            dim, seen = warehouse.customer_scd2(part, dim, seen).checkpoint(), seen.unionByName(part)
            after = {(r.customer_id, r.opened_at): r.surrogate_key for r in dim.collect()}
            assert sorted(after.values()) == list(range(1, len(after) + 1)) and set(before.values()) <= set(after.values())
            assert all(after.get(version, key) == key for version, key in before.items())
        assert sorted(map(str, dim.select(*columns).collect())) == at_once

    # A late row with the change time of a known one replaces it if its city is greater.
    first, late = _customers(spark, [row(8, "Oslo", 5), row(8, "Lima", 9)]), _customers(spark, [row(8, "Oslo", 9)])
    dim = warehouse.customer_scd2(late, warehouse.customer_scd2(first), first)
    assert [(r.surrogate_key, r.city, r.is_current) for r in dim.collect()] == [(1, "Oslo", 1)]


def test_warehouse_loads_write_only_changed_customers(spark, sf0001):
    customers, feed = load(spark, sf0001, "customer_feed"), load(spark, sf0001, "order_feed")
    root = new_run_dir(spark, "test_monthly")
    for month in (3, 6, 7):
        day = dt.date(2024, month, 1)
        versions, facts = warehouse.warehouse_load(spark, customers, feed, root, day, seen_before=day)
    seen = customers.where(F.col("updated_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    dim = warehouse.stored_dimension(spark, versions)
    assert sorted(map(str, dim.collect())) == sorted(map(str, warehouse.customer_scd2(seen).select(*dim.columns).collect()))
    june = seen.where(F.col("updated_at") >= F.lit("2024-06-01").cast("timestamp_ntz")).select("customer_id")
    assert spark.read.parquet(versions[-1]).join(june, "customer_id", "left_anti").count() == 0
    assert warehouse.warehouse_load(spark, customers, feed, root, day, seen_before=day) == (versions, facts)


def test_warehouse_load_compares_only_changed_customers(spark, monkeypatch):
    # Made-up customers: of three, only 8 changes after the first load.
    rows = [(k, "A name", None, "Lima", None, None, T(2024, 1, k)) for k in (7, 8, 9)]
    rows.append((8, "A name", None, "Oslo", None, None, T(2024, 2, 3)))
    customers, feed = _customers(spark, rows), spark.createDataFrame([], schema_of("order_feed"))
    compared, changes = [], warehouse.scd2_changes

    def noted(dim, *args, **options):
        compared.append([r.customer_id for r in dim.collect()])
        return changes(dim, *args, **options)

    monkeypatch.setattr(warehouse, "scd2_changes", noted)
    root = new_run_dir(spark, "test_changed_customers")
    for month in (2, 3):
        versions, _ = warehouse.warehouse_load(spark, customers, feed, root, dt.date(2024, month, 1), seen_before=dt.date(2024, month, 1))
    assert compared == [[], [8]]
    current = warehouse.stored_dimension(spark, versions).where("is_current = 1").select("customer_id", "surrogate_key")
    keys = sorted(map(tuple, warehouse.current_keys(spark, versions).collect()))
    assert keys == sorted(map(tuple, current.collect())) == [(7, 1), (8, 4), (9, 3)]


def test_scd2_properties_on_feed(spark, sf001):
    dim = warehouse.customer_scd2(load(spark, sf001, "customer_feed")).cache()
    per_key = dim.groupBy("customer_id").agg(F.sum("is_current").alias("cur"))
    assert per_key.where(F.col("cur") != 1).count() == 0
    keys = dim.select("surrogate_key").agg(F.min("surrogate_key"), F.max("surrogate_key"), F.count("*")).first()
    assert keys[0] == 1 and keys[1] == keys[2]
    a, b = dim.alias("a"), dim.alias("b")
    overlap = a.join(
        b,
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a.surrogate_key") < F.col("b.surrogate_key"))
        & (F.col("a.start_date") < F.coalesce(F.col("b.end_date"), F.lit(dt.date(9999, 1, 1))))
        & (F.col("b.start_date") < F.coalesce(F.col("a.end_date"), F.lit(dt.date(9999, 1, 1)))),
    )
    assert overlap.count() == 0
    assert warehouse.customer_scd2(load(spark, sf001, "customer_feed"), dim).count() == dim.count()


def test_scd1_reapply_is_noop(spark, sf001):
    feed = load(spark, sf001, "customer_feed")
    snap = warehouse.customer_scd1_snapshot(feed)
    again = warehouse.customer_scd1_snapshot(feed, snap)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snap.collect()))


def test_surrogate_keys_dense(spark, sf001):
    keys = warehouse.customer_surrogate_keys(load(spark, sf001, "customer_feed"))
    row = keys.agg(F.min("surrogate_key"), F.max("surrogate_key"), F.count("*"), F.countDistinct("customer_id")).first()
    assert row[0] == 1 and row[1] == row[2] == row[3]
    old_max = keys.where(~F.col("is_new")).agg(F.max("surrogate_key")).first()[0]
    assert keys.where(F.col("is_new")).agg(F.min("surrogate_key")).first()[0] == old_max + 1


def test_incremental_runs(spark):
    # Made-up order changes in three landings, with a late row and a soft delete.
    cols = ("order_id long, customer_id long, product_id long, sales_rep_id long, quantity long, price double, "
            "currency string, order_status string, ship_region string, channel string, created_at timestamp_ntz, "
            "updated_at timestamp_ntz, is_deleted long, ingested_at timestamp_ntz, note string")

    def row(oid, status, upd, ing, deleted=None, price=100.0):
        return (oid, 1, 5, 7, 2, price, "USD", status, "North", "web", T(2025, 3, 1), upd, deleted, ing, None)

    feed = spark.createDataFrame([
        row(101, "Completed", T(2025, 3, 2), T(2025, 3, 2)),
        row(102, "Completed", T(2025, 3, 3), T(2025, 3, 3)),
        row(102, "Refund ", T(2025, 3, 4), T(2025, 3, 10)),
        row(103, "Pending", T(2025, 3, 1, 12), T(2025, 3, 11)),
        row(101, "Completed", T(2025, 3, 12), T(2025, 3, 12), deleted=1),
    ], cols)
    root = new_run_dir(spark, "test_incremental")
    mark = T(2025, 3, 1)
    s1 = loads.incremental_run(spark, feed, root, landed_before=T(2025, 3, 5), initial_mark=mark)
    assert s1["last_run_time"] == T(2025, 3, 3)
    s2 = loads.incremental_run(spark, feed, root, landed_before=T(2025, 3, 12), state=s1)
    assert s2["last_run_time"] == T(2025, 3, 4)
    s3 = loads.incremental_run(spark, feed, root, landed_before=T(2025, 3, 13), state=s2)
    s4 = loads.incremental_run(spark, feed, root, landed_before=T(2025, 3, 13), state=s3)
    assert s4 == s3
    fact = {r.order_id: r for r in loads.current_fact(spark, root).collect()}
    assert set(fact) == {101, 102}
    assert fact[102].order_status == "Refund" and fact[102].total_amount == 200.0
    assert fact[101].is_deleted == 1
    log = loads.read_run_log(spark, root)
    assert log.where(F.col("status") == "success").count() >= 9
    back = loads.backfill_run(spark, feed, root, dt.date(2025, 3, 1), dt.date(2025, 3, 1))
    assert back["mark"] == s3["last_run_time"]
    assert {r.order_id for r in loads.current_fact(spark, root).collect()} == {101, 102, 103}


def test_gaps_of_a_load_are_closed_by_backfills(spark, sf0001):
    feed = load(spark, sf0001, "order_feed")
    root = new_run_dir(spark, "test_gaps")
    state = None
    for cut in (T(2024, 9, 1), T(2025, 4, 1), T(2026, 3, 1)):
        state = loads.incremental_run(spark, feed, root, landed_before=cut, state=state)
    fact = {r.order_id: r.updated_at for r in loads.current_fact(spark, root).collect()}
    newest = feed.where("order_id IS NOT NULL").groupBy("order_id").agg(F.max("updated_at")).collect()
    expected: dict = {}
    for key, changed in newest:
        if fact.get(key) != changed:
            counts = expected.setdefault(changed.date(), [0, 0])
            counts[key in fact] += 1
    gaps = {r.change_date: [r.missing_orders, r.stale_orders] for r in loads.load_gaps(feed, loads.current_fact(spark, root), ranges=50).collect()}
    assert gaps == expected and gaps
    loads.backfill_run(spark, feed, root, min(gaps), max(gaps))
    assert loads.load_gaps(feed, loads.current_fact(spark, root)).count() == 0


def test_load_run_log(spark, sf0001):
    log = loads.load_run_log(spark, sf0001)
    steps = {(r.run_id, r.step_name, r.status) for r in log.collect()}
    assert (1, "upsert", "success") in steps and (2, "upsert", "skipped") in steps


def test_csv_ingest_quarantines_bad_lines(spark, sf0001):
    feed = load(spark, sf0001, "order_feed")
    root = new_run_dir(spark, "test_csv")
    bad_price = F.when(F.col("price") < 0, F.lit("bad")).otherwise(F.col("price").cast("string"))
    path = write_csv(feed.withColumn("price", bad_price), f"{root}/landing")
    good, quarantined, counts = lake.ingest_csv(spark, path, schema_of("order_feed"), f"{root}/out")
    negatives = feed.where(F.col("price") < 0).count()
    assert counts.get("quarantined", 0) == negatives == quarantined.count()
    assert counts["loaded"] + counts.get("quarantined", 0) == feed.count()
    assert good.exceptAll(feed.where(F.col("price").isNull() | (F.col("price") >= 0))).count() == 0


def test_medallion_rerun_and_inventory(spark, sf0001):
    feed = load(spark, sf0001, "order_feed")
    root = new_run_dir(spark, "test_lake")
    first = sorted(map(tuple, lake.medallion_job(spark, feed, root).collect()))
    second = sorted(map(tuple, lake.medallion_job(spark, feed, root).collect()))
    assert first == second
    silver = spark.read.parquet(f"{root}/silver/orders")
    assert "processed_at" in silver.columns
    inv = lake.inventory(spark, root).collect()
    assert {r.layer for r in inv} == {"bronze", "silver", "gold"} and all(r.size_kb > 0 for r in inv)


def test_country_ingest_counts_rejects(spark, odd):
    responses = load(spark, odd, "country_responses")
    root = new_run_dir(spark, "test_countries")
    counts = countries.ingest_countries_job(responses, root)
    distinct = responses.dropDuplicates(["response_id"]).count()
    assert counts["accepted"] + counts["rejected"] == distinct and counts["rejected"] >= 1


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = {r.pct: r.value for r in quality.run_order_value_quartiles_approx(spark, sf001).collect()}
    con = duckdb.connect()
    values = sorted(
        v for (v,) in con.execute(
            f"SELECT quantity * price FROM read_parquet('{os.path.join(sf001, 'order_feed.parquet')}') "
            "WHERE price IS NOT NULL"
        ).fetchall()
    )
    n = len(values)
    for pct, value in got.items():
        lo = sum(1 for v in values if v < value)
        hi = sum(1 for v in values if v <= value)
        assert value in values
        assert lo - 0.001 * n <= pct * n <= hi + 0.001 * n


def test_stream_restart_and_replay(spark, sf0001):
    from sparkmart.streaming.order_stream import apply_batch, current_target, start_order_stream

    feed = load(spark, sf0001, "order_feed")
    root = new_run_dir(spark, "test_stream")
    early = feed.where(F.col("ingested_at") < F.lit(T(2025, 1, 1)))
    late = feed.where(~(F.col("ingested_at") < F.lit(T(2025, 1, 1))))
    early.write.parquet(f"{root}/landing/a")
    q = start_order_stream(spark, f"{root}/landing", f"{root}/target", f"{root}/ckpt", schema_of("order_feed"), 4)
    q.awaitTermination()
    late.write.parquet(f"{root}/landing/b")
    q = start_order_stream(spark, f"{root}/landing", f"{root}/target", f"{root}/ckpt", schema_of("order_feed"), 4)
    q.awaitTermination()
    before = sorted(map(tuple, current_target(spark, f"{root}/target").collect()))
    assert apply_batch(spark, early, 0, f"{root}/target") is False
    after = sorted(map(tuple, current_target(spark, f"{root}/target").collect()))
    assert before == after
    keyed = feed.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    assert len(after) == keyed
    assert order_stream.quarantined(spark, f"{root}/target").count() == feed.where(F.col("order_id").isNull()).count()


def test_incremental_runs_write_only_their_batch(spark, sf0001):
    feed = load(spark, sf0001, "order_feed")
    root = new_run_dir(spark, "test_merge_on_read")
    cuts = [T(2024, 1, 1) + dt.timedelta(days=60 * r) for r in range(1, 5)]
    state = None
    bases = []
    for cut in cuts:
        state = loads.incremental_run(spark, feed, root, landed_before=cut, state=state, compact_every=3)
        bases.append((state["table_path"], len(state["delta_paths"])))
    assert bases[0] == (None, 1) and bases[1] == (None, 2)
    assert bases[2][0] is not None and bases[2][1] == 0
    assert bases[3] == (bases[2][0], 1)


def test_stream_batch_stopped_before_commit_quarantines_once(spark, sf0001, monkeypatch):
    root = new_run_dir(spark, "test_stream_quarantine")
    batch = load(spark, sf0001, "order_feed")

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as broken:
        broken.setattr(order_stream, "commit_state", stop)
        with pytest.raises(RuntimeError, match="before the commit"):
            order_stream.apply_batch(spark, batch, 0, root)
    assert order_stream.quarantined(spark, root) is None
    assert order_stream.apply_batch(spark, batch, 0, root)
    assert not order_stream.apply_batch(spark, batch, 0, root)
    assert order_stream.quarantined(spark, root).count() == batch.where(F.col("order_id").isNull()).count()
