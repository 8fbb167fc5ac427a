"""Payment totals kept by a stream that stops, restarts and repeats batches."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkmart.session import new_run_dir
from sparkmart.sources import load, schema_of
from sparkmart.streaming import payment_stream
from sparkmart.streaming.payment_stream import apply_payments, payment_status, start_payment_stream
from tests.compare import compare, diff_rows

T = dt.datetime


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = payment_stream.run_stream_order_payment_status(spark, data_dir)
    assert not compare(found, payment_stream.STREAM_ORDER_PAYMENT_STATUS_SQL, data_dir)


def test_restarts_and_repeated_payments(spark, monkeypatch):
    # Made-up payments: 1 lands three times, in three files; 0.005 + 0.01 is rounded only as a sum.
    def paid(key, amount, status, day, order=7, currency="usd "):
        return (key, order, T(2025, 1, day), amount, currency, "card", status)

    files = [
        [paid(1, 0.005, "Captured", 2), paid(2, None, "captured", 3), paid(3, 5.0, "failed", 4)],
        [paid(1, 0.005, "Captured", 2), paid(4, 0.01, " CAPTURED", 1), paid(5, 9.0, "refunded", 5, order=8)],
        [paid(1, 0.005, "Captured", 2), paid(6, 1.0, "pending", 6, order=8, currency="EUR"), paid(7, None, "captured", 1, order=9)],
    ]
    root = new_run_dir(spark, "test_payments")

    def land_and_run(number):
        spark.createDataFrame(files[number], schema_of("payments")).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        query = start_payment_stream(spark, f"{root}/landing", root, f"{root}/checkpoint", files_per_batch=1)
        query.awaitTermination()

    land_and_run(0)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as broken:
        broken.setattr(payment_stream, "commit_state", stop)
        with pytest.raises(Exception, match="before the commit"):
            land_and_run(1)
    land_and_run(2)
    expected = [
        (7, "USD", 3, 1, 0, 0.02, T(2025, 1, 3)), (8, "EUR", 0, 0, 0, None, None), (8, "USD", 0, 0, 1, None, None),
        (9, "USD", 1, 0, 0, None, T(2025, 1, 1)),
    ]
    assert sorted(map(tuple, payment_status(spark, root).collect())) == expected
    assert not apply_payments(spark, spark.createDataFrame(files[0], schema_of("payments")), 0, root)
    assert sorted(map(tuple, payment_status(spark, root).collect())) == expected


def test_deltas_are_added_up_into_a_base(spark, sf0001):
    payments = load(spark, sf0001, "payments").dropDuplicates(["payment_id"])
    whole, parts = new_run_dir(spark, "test_payments"), new_run_dir(spark, "test_payments")
    apply_payments(spark, payments, 0, whole)
    for number in range(3):
        assert apply_payments(spark, payments.where(f"payment_id % 3 = {number}"), number, parts, compact_every=2)
    assert not diff_rows(payment_status(spark, whole).collect(), payment_status(spark, parts).collect())
