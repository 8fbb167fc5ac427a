"""Small cases with answers worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.functions import mean_half_up, ratio_half_up
from sparkmart.plans import logistics, quality, staff

DAY = dt.date(2021, 8, 16)


@pytest.mark.parametrize(
    ("num", "den", "expected"),
    [("70968", "866.15", "81.93"), ("1", "8", "0.13"), ("-1", "8", "-0.13"), ("0.00499995", "1", "0.00"), ("5", "0", None), (None, "2", None), ("0", "-3", "0.00")],
)
def test_ratios_are_rounded_once(spark, num, den, expected):
    ratio = ratio_half_up(F.lit(num).cast("decimal(20,9)"), F.lit(den).cast("decimal(20,2)"))
    found = spark.range(1).select(ratio.cast("string").alias("r")).first().r
    assert found == expected


def test_mean_just_under_a_half_cent_goes_down(spark):
    # A million rows of 0.00 and some of 0.01 whose mean is 0.004999995.
    values = spark.range(1_000_001).select(F.when(F.col("id") < 500_000, 0.01).otherwise(0.0).alias("v"))
    assert values.select(mean_half_up("v").alias("m")).first().m == 0.0


def test_driver_with_the_lowest_mean_by_a_hair(spark):
    rows = [(k, "slow", DAY, int(k == 0)) for k in range(2001)] + [(5000 + k, "fast", DAY, int(k == 0)) for k in range(2002)]
    rows.append((9999, "late", DAY, 90))
    deliveries = spark.createDataFrame(rows, "delivery_id long, driver_id string, delivery_date date, delivery_time_minutes long")
    assert [r.driver_id.lower() for r in logistics.fastest_driver(deliveries).collect()] == ["fast"]


def test_column_without_values_is_described(spark):
    table = spark.createDataFrame([(4.0, None), (8.0, None), (None, None)], "a double, b double")
    found = {r.column_name: r for r in quality.describe_numeric(table, ["a", "b"]).collect()}
    assert (found["a"]["count"], found["a"].mean, found["a"].p50) == (2, 6.0, 6.0)
    assert (found["b"]["count"], found["b"].mean, found["b"].p50) == (0, None, None)


def test_rides_of_one_city_under_several_spellings(spark):
    now = dt.datetime(2021, 8, 16, 7)
    rides = [(k, f"R{k % 2}", city, 11 * k, now) for k, city in enumerate([" porto", "Porto", "PORTO ", "Graz", "graz", None], 1)]
    rides = spark.createDataFrame([*rides, rides[0]], "ride_id long, driver_id string, city string, ride_fare long, ride_at timestamp_ntz")
    assert [(r.city, r.rides) for r in logistics.top_ride_city(rides).collect()] == [("porto", 3)]
    assert {r.city: r.avg_fare for r in logistics.city_mean_fare(rides).collect() if r.city} == {"porto": 22.0, "graz": 49.5}


def test_equal_salaries_share_a_rank(spark):
    salaries = {31: 410, 32: 520, 33: 520, 34: 300, 35: 610}
    people = spark.createDataFrame([(k, f"P{k}", "ops" if k % 2 else "lab", v) for k, v in salaries.items()], "emp_id long, name string, department string, salary long")
    ranks = {r.emp_id: (r.salary_rank, r.salary_dense_rank) for r in staff.salary_ranks_global(people).collect()}
    assert ranks == {35: (1, 1), 32: (2, 2), 33: (2, 2), 31: (4, 3), 34: (5, 4)}
    assert {r.emp_id for r in staff.lowest_paid_per_department(people).collect()} == {31, 34}
