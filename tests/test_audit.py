"""Load audit against counts made by hand, row counts that get lost, and what scans read."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from roastery import reports
from roastery.functions.scope import Scope
from roastery.operators import marts, models, quality
from roastery.plans import audit
from roastery.sources import csv, tables
from tests.conftest import data_dir

OUTLETS = "store_id long, store_location string, created_at string"
MENU = "product_id long, product_category string, product_type string, product_detail string, unit_price decimal(18,2), created_at string"
SALES = "transaction_id long, transaction_date string, store_id long, product_id long, transaction_qty long, landed_at timestamp"
REVIEWS = "store_id long, first_name string, rating double, created_at string, landed_at timestamp"
LANDED = dt.datetime(2024, 3, 9)


def sources(spark):
    on, off = "05-03-2024 10:00:00", "06-03-2024 00:00:00"
    return {
        "outlets": spark.createDataFrame([(1, "Harbour", on), (None, "Old Town", off), (2, "N/A", on), (3, None, "?")], OUTLETS),
        "menu": spark.createDataFrame([
            (1, "a", "b", "c", Decimal("2.00"), on), (1, "a", "b", "c", Decimal("3.00"), on), (2, "a", "b", "c", None, on)], MENU),
        "reviews": spark.createDataFrame([
            (1, "Ada", 4.0, on, LANDED), (1, "Ada", float("nan"), on, LANDED), (9, "null", 4.0, on, LANDED),
            (1, "Bo", 0.0, off, LANDED), (1, "Cy", 5.0, None, LANDED)], REVIEWS),
        "receipts": spark.createDataFrame([
            (1, on, 1, 1, 1, LANDED), (2, on, 1, 2, 1, LANDED), (3, on, 1, 9, 1, LANDED), (None, on, 1, 1, 1, LANDED),
            (5, "yesterday", 1, 1, 1, LANDED), (6, off, 1, 1, -1, LANDED)], SALES),
    }


def test_audit_counts(spark):
    def counts(scope):
        return {r.table_name: tuple(r)[1:] for r in audit.load_audit(sources(spark), scope).collect()}

    # rows read, in scope, rejected, kept
    assert counts(Scope.full()) == {
        "outlets": (4, 4, 2, 2), "menu": (3, 3, 1, 2), "reviews": (5, 5, 2, 3), "receipts": (6, 6, 3, 3)}
    assert counts(Scope.day("2024-03-05")) == {
        "outlets": (4, 2, 1, 1), "menu": (3, 3, 1, 2), "reviews": (5, 3, 2, 1), "receipts": (6, 4, 2, 2)}


def test_orphans_by_hand(spark):
    s = sources(spark)
    found = quality.orphan_references(s["receipts"], s["reviews"], s["outlets"], s["menu"]).collect()
    assert {tuple(r) for r in found} == {("receipts.store_id", 0, 0), ("receipts.product_id", 1, 1), ("reviews.store_id", 1, 1)}
    empty = quality.orphan_references(*(df.limit(0) for df in (s["receipts"], s["reviews"], s["outlets"], s["menu"])))
    assert {(r.orphan_rows, r.orphan_ids) for r in empty.collect()} == {(0, 0)}


def test_lost_row_counts_are_counted_again(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "observed_metrics", lambda obs: None)
    rows = spark.createDataFrame([(1, LANDED), (2, None)], "id long, t timestamp")
    assert tables.write_replace(rows, f"{scratch_dir}/a") == 2
    assert tables.write_unless_empty(rows, f"{scratch_dir}/a", "append") == 2
    assert tables.write_partitioned(rows, f"{scratch_dir}/b", "t") == 2
    assert csv.write_csv(rows, f"{scratch_dir}/c") == 2


def scans(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return df._jdf.queryExecution().executedPlan().toString(), plan


def test_reports_read_only_what_they_use(spark):
    raw = reports.RawTables(spark, data_dir("sf0.001"))
    ratings, stores = models.dim_rating(raw.reviews), models.dim_store(raw.outlets)
    for report in (marts.rating_by_store(ratings, stores), marts.rating_by_store_month(ratings, stores)):
        plan, _ = scans(report)
        [scan] = [line for line in plan.splitlines() if "reviews.parquet" in line]
        assert "created_at" not in scan.split("ReadSchema")[1]
    # Units are added up by product before they meet the names.
    _, plan = scans(marts.top_products(models.fact_sales(raw.receipts, raw.menu), models.dim_product(raw.menu)))
    lines = plan.splitlines()
    names = next(i for i, line in enumerate(lines) if "Join Inner, (product_id" in line)
    assert "Aggregate [product_id" in lines[names + 1] + lines[names + 2]
