"""Defaults of omitted columns."""

import datetime as dt

from fixtures import frame

from medledger.operators.loading import fill_defaults_orders


def test_orders_get_the_batch_time_and_keep_copies_and_nulls(spark):
    batch = [(1, 9.5, 7, 2), (1, 9.5, 7, 2), (2, None, None, None)]
    out = fill_defaults_orders(frame(spark, "order_intake", batch), "2026-03-01T10:00:00+00:00")
    assert out.columns == ["seq", "order_date", "total_amount", "customer_id", "quantity"]
    at = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()
    got = out.selectExpr("seq", "unix_timestamp(order_date)", "total_amount", "customer_id", "quantity").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, at, 9.5, 7, 2), (1, at, 9.5, 7, 2), (2, at, None, None, None)]
