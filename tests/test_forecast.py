"""Demand forecasts: small cases by hand, and accuracy on a held-out fortnight."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roastery import reports
from roastery.operators.forecast import store_demand
from tests.conftest import data_dir

LAST = dt.date(2024, 6, 16)  # a Sunday


def test_usual_weekday_bulk_orders_new_and_silent_stores(spark):
    rows = [(1, LAST - dt.timedelta(days=7 * w), 10 if w else 500) for w in range(8)]
    rows += [(2, LAST, 4), (2, LAST - dt.timedelta(days=1), 6), (3, dt.date(2024, 1, 1), 9), (4, LAST, -5)]
    rows += [(1, LAST + dt.timedelta(days=1), 1000), (5, LAST + dt.timedelta(days=1), 1000)]
    lines = spark.createDataFrame([(s, dt.datetime.combine(d, dt.time(9)), q) for s, d, q in rows],
                                  "store_id long, transaction_date timestamp, transaction_qty long")
    found = {(r.store_id, (r.day - LAST).days): r.forecast_units for r in store_demand(lines, LAST).collect()}
    assert len(found) == 4 * 14 and {s for s, _ in found} == {1, 2, 3, 4}
    assert (found[1, 7], found[1, 14], found[1, 1]) == (10, 10, 0)
    assert (found[2, 7], found[2, 6], found[2, 1]) == (4, 6, 5)
    assert found[3, 1] == found[4, 7] == 0


@pytest.mark.parametrize("last", ["2024-05-19", "2024-06-16"])
def test_better_than_repeating_the_last_week(spark, last):
    root, end = data_dir("sf0.01"), dt.date.fromisoformat(last)
    sold = {(r[0], r[1]): r[2] for r in reports.sales_point_in_time(spark, root).groupBy(
        "store_id", F.to_date("transaction_date")).agg(F.sum("transaction_qty")).collect()}
    ahead = reports.store_demand_forecast(spark, root, last).collect()
    ours = theirs = 0.0
    for r in ahead:
        before = r.day - dt.timedelta(days=7 if (r.day - end).days <= 7 else 14)
        real = sold.get((r.store_id, r.day), 0)
        ours += abs(r.forecast_units - real)
        theirs += abs(sold.get((r.store_id, before), 0) - real)
    assert ahead and ours < 0.9 * theirs
