"""A named warehouse kept current from the command line, and safe replacement of days."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from roastery.functions.times import parse_time
from roastery.operators import history, marts, models, quality, ratings, sales
from roastery.plans import runs, validate
from roastery.plans.layout import Warehouse
from roastery.sources import tables
from roastery.sources.csv import write_csv
from tests.conftest import data_dir

MENU = "product_id long, product_category string, product_type string, product_detail string, unit_price decimal(18,2), created_at string"
SALES = "transaction_id long, transaction_date string, store_id long, product_id long, transaction_qty long, landed_at timestamp"


def test_lost_row_counts_do_not_empty_days(spark, scratch_dir, monkeypatch):
    day = dt.date(2024, 3, 5)
    rows = spark.createDataFrame([(1, dt.datetime(2024, 3, 5, 8))], "id long, t timestamp")
    path = f"{scratch_dir}/t"
    tables.write_partitioned(rows, path, "t")
    monkeypatch.setattr(tables, "observed_metrics", lambda obs: None)
    with pytest.raises(tables.LostMetricsError):
        tables.write_partitioned(rows, path, "t", "replace_days", [day])
    assert spark.read.parquet(path).count() == 1
    tables.write_partitioned(rows.where("id > 1"), path, "t", "replace_days", [day])
    assert spark.read.schema("id long, t timestamp").parquet(path).count() == 0


@pytest.fixture
def shop(spark):
    menu = spark.createDataFrame([
        (1, "a", "b", "c", Decimal("2.00"), "01-01-2024 00:00:00"), (1, "a", "b", "c", Decimal("2.00"), "01-01-2024 00:00:00"),
        (1, "a", "b", "c", Decimal("3.00"), "10-02-2024 00:00:00"), (2, "a", "b", "d", Decimal("5.00"), "01-01-2024 00:00:00")], MENU)
    lines = spark.createDataFrame([
        (1, "09-02-2024 10:00:00", 1, 1, 4, dt.datetime(2024, 2, 9)), (2, "10-02-2024 10:00:00", 1, 1, 6, dt.datetime(2024, 2, 9)),
        (3, "11-02-2024 10:00:00", 1, 1, -1, dt.datetime(2024, 2, 9)), (4, "11-02-2024 10:00:00", 1, 9, 1, dt.datetime(2024, 2, 9))], SALES)
    outlets = spark.createDataFrame([(1, "Old Town", "01-01-2024 00:00:00"), (1, "Harbour", "10-02-2024 12:00:00")],
                                    "store_id long, store_location string, created_at string")
    return lines, menu, outlets


def test_repriced_products_count_units_really_sold(shop):
    lines, menu, _ = shop
    [r] = sales.price_change_impact(models.clean_sales(lines), history.price_history(menu)).collect()
    assert (r.product_id, r.prev_price, r.unit_price, r.units_before, r.units_after) == (1, Decimal("2.00"), Decimal("3.00"), 4, 5)


def test_lines_are_priced_and_placed_once_at_the_time_of_sale(shop):
    lines, menu, outlets = shop
    found = history.sales_point_in_time(models.clean_sales(lines), menu, outlets)
    assert sorted((r.transaction_id, r.store_location, r.revenue) for r in found.collect()) == [
        (1, "Old Town", Decimal("8.00")), (2, "Old Town", Decimal("18.00")), (3, "Harbour", Decimal("-3.00"))]
    [r] = sales.refund_rate_by_store(found).collect()
    assert (r.lines, r.refund_lines, r.refunded_revenue) == (3, 1, Decimal("-3.00"))
    payments = found.sparkSession.createDataFrame(
        [(1, Decimal("8.00")), (2, Decimal("10.00")), (2, Decimal("7.00")), (8, None)], "transaction_id long, amount decimal(18,2)")
    assert sorted((r.transaction_id, r.status, r.difference) for r in sales.payment_reconciliation(found, payments).collect()) == [
        (2, "differs", Decimal("-1.00")), (3, "no_payment", None), (8, "no_sale", None)]


def test_only_documented_time_spellings_parse(spark):
    texts = ["5/3/2024", "5-3-2024 8:05", "5/3/2024 8:05:00", "2024-03-05 08:05:00Z", "5-3-2024", "5/3/2024 8:05"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [False] * 4 + [True] * 2


def test_quarantine_counts_are_stored(shop, spark, scratch_dir):
    lines, menu, _ = shop
    wh = Warehouse(scratch_dir)
    validate.quarantine_sales(spark, wh, lines, menu)
    counts = spark.read.parquet(wh.table("receipts_quarantine_counts")).collect()
    assert {r.reason: r.rows for r in counts} == {"unknown_product": 1, "bad_qty": 1}


def test_repeat_reviewers_count_resent_reviews_once(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "Ana", 4.0, t), (1, "Ana", 4.0, t), (1, "Ana", 2.5, t), (1, "ana", 5.0, t), (2, "Bo", 3.0, None),
            (2, "Bo", 3.0, None), (None, "Cy", 1.0, t), (None, "Cy", 2.0, t)]
    table = spark.createDataFrame(rows, "store_id long, first_name string, rating double, created_at timestamp")
    assert [tuple(r) for r in ratings.repeat_reviewers(table).collect()] == [(1, "Ana", 2, 2.5, 4.0, 1.5)]


def test_drop_gaps_list_opening_hours_without_a_landing(spark):
    hours = spark.createDataFrame([(1, 7, 10, None), (2, 8, 9, dt.date(2024, 1, 2)), (3, 22, 24, None)],
                                  "store_id long, opens_hour long, closes_hour long, closed_from date")
    landed = [(1, dt.datetime(2024, 1, 1, 8, 5)), (1, dt.datetime(2024, 1, 1, 10)), (1, dt.datetime(2024, 1, 1, 10, 59)),
              (3, dt.datetime(2024, 1, 2, 0, 30)), (None, dt.datetime(2024, 1, 1, 9))]
    receipts = spark.createDataFrame(landed, "store_id long, landed_at timestamp")
    found = quality.store_drop_gaps(hours, receipts, "2024-01-01", "2024-01-02").collect()
    assert sorted((r.store_id, r.day.day, r.open_hours, r.missing_hours) for r in found) == [
        (1, 1, 3, [8]), (1, 2, 3, [7, 8, 9]), (2, 1, 1, [8]), (3, 1, 2, [22]), (3, 2, 2, [22, 23])]


def test_marts_add_up_before_they_join_stores(spark):
    raw = runs.raw_sources(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, stores = models.fact_sales(raw["receipts"], raw["menu"]), models.dim_store(raw["outlets"])
        for mart in (marts.revenue_by_store(fact, stores), marts.revenue_by_store_month(fact, stores),
                     marts.rating_by_store(models.dim_rating(raw["reviews"]), stores)):
            plan = mart._jdf.queryExecution().optimizedPlan().toString()
            join = next(i for i, line in enumerate(plan.splitlines()) if "Join Inner" in line and "store_id" in line)
            assert "Aggregate [store_id" in plan.splitlines()[join + 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
