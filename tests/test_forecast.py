"""Demand forecasts compared with what was ordered afterwards."""

import datetime as dt
from decimal import Decimal as D

from conftest import data
from fixtures import edge, frame, rows

from medledger.operators import forecast
from medledger.plans import report_jobs
from medledger.schema import ORDER_LINES
from medledger.sources.versioned import VersionStore


def test_forecast_beats_repeating_the_last_period(spark, out):
    for folder in ("sf0.01", "sf0.1"):
        expected = report_jobs.demand_forecast(spark, data(folder), out_root=out, run_id=folder)
        assert expected.where("expected_quantity is null or expected_quantity < 0").count() == 0
        a = VersionStore(spark, out).read(f"demand_forecast-{folder}", "accuracy").first()
        assert a.squared_error <= 0.8 * a.squared_error_of_repeating
        assert abs(a.expected_quantity - a.sold_quantity) <= 0.2 * a.sold_quantity


def test_means_cover_known_months_only(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    orders = [(1, day(0), D("1.00"), 1, 1), (2, day(40), D("1.00"), 1, 1), (3, day(61), D("1.00"), 1, 1), (4, None, D("1.00"), 1, 1)]
    lines = [(1, 1, 1, 10, D("1.00")), (2, 2, 2, 20, D("1.00")), (3, 2, 3, -5, D("1.00")), (4, 3, 1, 999, D("1.00")), (5, 4, 1, 7, D("1.00"))]
    db = {**edge(spark), "purchase_orders": frame(spark, "purchase_orders", orders), "order_lines": spark.createDataFrame(lines, ORDER_LINES.schema)}
    as_of = int(day(60).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert rows(forecast.expected_demand(db, as_of)) == [(1, 15.0), (2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0)]
    empty = {**db, "purchase_orders": db["purchase_orders"].limit(0)}
    assert {e for _, e in rows(forecast.expected_demand(empty, None))} == {0.0}
