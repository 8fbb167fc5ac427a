"""Operators on small frames built here, with odd rows (NULLs, ties, blank
text, a hot key), checked against plain Spark windows or hand-worked values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmart.functions import bucket_label, field_or, first_key_or, first_or, line_amount, norm_key, trimmed
from sparkmart.operators.asof import daily_calendar
from sparkmart.operators.changes import conform, merge_newer, upsert
from sparkmart.operators.dedup import current_orders
from sparkmart.operators.relational import ties_at_extreme, top_k
from sparkmart.operators.scan import ntile_from_row_number, ranked_scan, sequence_scan
from sparkmart.session import new_run_dir
from sparkmart.sources.lake import read_csv, write_csv


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        seg = "hot" if i % 3 else f"s{rng.randint(0, 20)}"
        rows.append((i, seg, rng.randint(0, 40), rng.choice([None, 1.5, 2.25, 3.0, -1.0])))
    return spark.createDataFrame(rows, "id long, seg string, k long, v double").withColumn(
        "v", F.coalesce("v", F.lit(0.0))
    )


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_sequence_scan_matches_windows(skewed, parts):
    got = sequence_scan(skewed, ["seg"], ["k", "id"], running="v", lag_of="v", lags=2, partitions=parts)
    w = Window.partitionBy("seg").orderBy("k", "id")
    want = skewed.select(
        "id", F.row_number().over(w).alias("seq"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.lag("v", 1).over(w).alias("lag1"), F.lag("v", 2).over(w).alias("lag2"),
    )
    assert _rows(got, "id", "seq", "running", "lag1", "lag2") == _rows(want, "id", "seq", "running", "lag1", "lag2")


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_global_sequence_scan(skewed, parts):
    got = sequence_scan(skewed, [], ["k", "id"], lag_of="id", partitions=parts)
    w = Window.orderBy("k", "id")
    want = skewed.select("id", F.row_number().over(w).alias("seq"), F.lag("id").over(w).alias("lag1"))
    assert _rows(got, "id", "seq", "lag1") == _rows(want, "id", "seq", "lag1")


@pytest.mark.parametrize("parts", [1, 5])
@pytest.mark.parametrize("segment", [[], ["seg"]])
def test_ranked_scan_matches_windows(skewed, parts, segment):
    got = ranked_scan(skewed, segment, "k", descending=True, tiebreak=["id"], partitions=parts)
    base = Window.partitionBy(*segment) if segment else Window
    w = base.orderBy(F.col("k").desc())
    wr = base.orderBy(F.col("k").desc(), F.col("id"))
    want = skewed.select(
        "id", F.row_number().over(wr).alias("row_number"), F.rank().over(w).alias("rank"),
        F.dense_rank().over(w).alias("dense_rank"),
    )
    cols = ("id", "row_number", "rank", "dense_rank")
    assert _rows(got, *cols) == _rows(want, *cols)


@pytest.mark.parametrize("n", [1, 3, 4, 7, 10])
def test_ntile_sizes(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("rn"))
    tiles = df.select(ntile_from_row_number(F.col("rn"), F.lit(n), 4).alias("t"))
    want = spark.range(1, n + 1).select(F.ntile(4).over(Window.orderBy("id")).alias("t"))
    assert sorted(tiles.collect()) == sorted(want.collect())


def test_line_amount_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(1, 0.125), (1, 1.005), (1, -0.125), (3, None), (None, 2.0), (2, 2.675)], "quantity long, price double"
    )
    got = [r[0] for r in df.select(line_amount().cast("double")).collect()]
    assert got == [0.13, 1.01, -0.13, None, None, 5.35]


def test_text_keys(spark):
    df = spark.createDataFrame([(" Completed\t",), ("COMPLETED",), ("\t pending ",), (None,)], "s string")
    assert [r[0] for r in df.select(norm_key("s")).collect()] == ["completed", "completed", "pending", None]
    assert [r[0] for r in df.select(trimmed("s")).collect()] == ["Completed", "COMPLETED", "pending", None]


def test_nested_defaults(spark):
    schema = "r struct<name: struct<common: string>, tz: array<string>, cur: map<string, string>, pop: long>"
    df = spark.createDataFrame(
        [({"name": {"common": "A"}, "tz": ["x", "y"], "cur": {"EUR": "e", "USD": "u"}, "pop": 100_000_000},),
         ({"name": None, "tz": [], "cur": {}, "pop": None},),
         ({"name": {"common": None}, "tz": None, "cur": None, "pop": 10_000_000},)],
        schema,
    )
    out = df.select(
        field_or("r", "name.common", "Unknown").alias("n"), first_or(F.col("r.tz"), "Unknown").alias("t"),
        first_key_or(F.col("r.cur"), "Unknown").alias("c"),
        bucket_label(F.col("r.pop"), [(100_000_000, "Large"), (10_000_000, "Medium")], "Small").alias("b"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("A", "x", "EUR", "Large"), ("Unknown", "Unknown", "Unknown", "Small"), ("Unknown", "Unknown", "Unknown", "Medium"),
    ]


def test_current_orders_picks_latest_version(spark):
    # Made-up change rows: order 1 has a late replay and a conflict on updated_at.
    t = dt.datetime
    rows = [
        (1, 10, "Pending", t(2024, 1, 1), t(2024, 1, 1, 1), None),
        (1, 10, "Shipped", t(2024, 1, 2), t(2024, 1, 2, 1), None),
        (1, 10, "Shipped", t(2024, 1, 2), t(2024, 2, 1), None),
        (1, 10, "Completed", t(2024, 1, 2), t(2024, 1, 3), None),
        (2, 11, "Pending", t(2024, 1, 5), t(2024, 1, 5), 1),
        (None, 12, "Pending", t(2024, 1, 6), t(2024, 1, 6), None),
    ]
    df = spark.createDataFrame(
        rows, "order_id long, customer_id long, order_status string, updated_at timestamp_ntz, "
        "ingested_at timestamp_ntz, is_deleted long",
    )
    live = current_orders(df)
    assert _rows(live, "order_id", "order_status", "ingested_at") == [(1, "Shipped", t(2024, 2, 1))]
    everything = current_orders(df, drop_deleted=False)
    assert [r[0] for r in _rows(everything, "order_id")] == [1, 2]


def test_upsert_and_merge_newer(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 5)], "k long, v string, ts long")
    changes = spark.createDataFrame([(2, "B", 6), (3, "c", 1)], "k long, v string, ts long")
    once = upsert(target, changes, ["k"])
    assert _rows(once, "k", "v", "ts") == [(1, "a", 5), (2, "B", 6), (3, "c", 1)]
    assert _rows(upsert(once, changes, ["k"]), "k", "v", "ts") == _rows(once, "k", "v", "ts")
    older = spark.createDataFrame([(1, "old", 4), (2, "tie", 5)], "k long, v string, ts long")
    assert _rows(merge_newer(target, older, ["k"], ["ts"]), "k", "v", "ts") == [(1, "a", 5), (2, "b", 5)]


def test_conform_by_name(spark):
    target = spark.createDataFrame([], "a long, b string, flag long").schema
    batch = spark.createDataFrame([("x", 7, "extra")], "b string, a int, junk string")
    out = conform(batch, target, {"flag": 0})
    assert out.columns == ["a", "b", "flag"] and [tuple(r) for r in out.collect()] == [(7, "x", 0)]
    bad = spark.createDataFrame([({"z": 1},)], "a map<string,int>")
    with pytest.raises(Exception):
        conform(bad, target).collect()


def test_rate_calendar_carries_forward(spark):
    d = dt.date
    rates = spark.createDataFrame(
        [("EUR", d(2024, 1, 5), 0.9), ("EUR", d(2024, 1, 8), 0.8), ("GBP", d(2024, 1, 8), 0.7)],
        "currency string, rate_date date, units_per_usd double",
    )
    cal = daily_calendar(rates, "currency", "rate_date", "units_per_usd", until=F.lit(d(2024, 1, 10)))
    got = {(r.currency, r.day): (r.rate_date, r.units_per_usd) for r in cal.collect()}
    assert got[("EUR", d(2024, 1, 6))] == (d(2024, 1, 5), 0.9)
    assert got[("EUR", d(2024, 1, 9))] == (d(2024, 1, 8), 0.8)
    assert got[("GBP", d(2024, 1, 10))] == (d(2024, 1, 8), 0.7)
    assert ("GBP", d(2024, 1, 7)) not in got


def test_ties_and_top_k(spark):
    df = spark.createDataFrame(
        [("x", 1, 5), ("x", 2, 5), ("x", 3, 1), (None, 4, 2), (None, 5, None)], "g string, id long, v long"
    )
    best = ties_at_extreme(df, "v", ["g"], largest=True)
    assert _rows(best, "id") == [(1,), (2,), (4,)]
    low = ties_at_extreme(df, "v", largest=False)
    assert _rows(low, "id") == [(3,)]
    top = top_k(df.where(F.col("v").isNotNull()), [F.col("v").desc(), F.col("id").asc()], 2)
    assert _rows(top, "position", "id") == [(1, 1), (2, 2)]


def test_wall_clock_literals_and_gaps_ignore_zones(spark):
    from sparkmart.functions.dates import ntz, ntz_micros

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # Wall-clock times around a daylight-saving change in that zone.
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30, 0, 500000))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(
            ((ntz_micros("b") - ntz_micros("a")) / 1_000_000).alias("gap"),
            (F.col("a") < ntz(dt.datetime(2024, 3, 10, 2, 0))).alias("before"),
        ).first()
        assert row.gap == 7200.5 and row.before is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_large_csv_files_are_read_by_several_tasks(spark):
    # Made-up rows: quotes, commas and blanks in fields; one file also has line breaks.
    plain = spark.range(20000).selectExpr("id", """concat('a "quoted", text ', id) AS note""").coalesce(1)
    root = new_run_dir(spark, "test_csv_split")
    write_csv(plain, f"{root}/plain")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = read_csv(spark, f"{root}/plain", plain.schema)
        assert found.rdd.getNumPartitions() > 4 and found.exceptAll(plain).count() == 0 and found.count() == 20000
        broken = plain.limit(2000).selectExpr("id", "concat(note, '\\nnext ', id) AS note").coalesce(1)
        write_csv(broken, f"{root}/plain", mode="append")
        both = read_csv(spark, f"{root}/plain", plain.schema)
        assert both.rdd.getNumPartitions() > 4 and both.exceptAll(plain.unionAll(broken)).count() == 0 and both.count() == 22000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
