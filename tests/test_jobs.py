"""Stage jobs: reruns, day repairs, interval loads, file hops and plan shapes."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from roastery import reports
from roastery.functions.scope import Scope
from roastery.operators import marts, models
from roastery.plans import ingest
from roastery.plans.layout import OperationalStore, Warehouse
from roastery.plans.runs import raw_sources, refresh
from roastery.schemas import EVENT_DATE, RECEIPTS, STAR_TABLES
from roastery.sources.tables import read_partitioned, write_partitioned

from tests.compare import rows_equal
from tests.conftest import data_dir

ROOT = "sf0.001"


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT)


def test_interval_ingest_adjacent_hours(spark, root, scratch_dir):
    sources = raw_sources(spark, root)
    store = OperationalStore(Warehouse(scratch_dir))
    hours = [dt.datetime(2024, 3, 5, h) for h in range(7, 11)]
    total = 0
    for a, b in zip(hours, hours[1:]):
        out = ingest.ingest(spark, {"receipts": sources["receipts"]}, store, Scope.interval(a, b))
        total += out.first().rows_in_scope
    stored = spark.read.parquet(os.path.join(scratch_dir, "operational", "receipts"))
    wide = reports.filter_interval(spark, root, "2024-03-05 07:00:00", "2024-03-05 10:00:00")
    assert stored.count() == total == wide.count()


def test_file_hops_equal_in_memory(spark, root, scratch_dir):
    wh = Warehouse(scratch_dir)
    stored = refresh(spark, raw_sources(spark, root), wh)
    ok, msg = rows_equal(stored.collect(), reports.revenue_by_store_month(spark, root).collect())
    assert ok, msg
    for name, build in marts.MART_TABLES.items():
        in_memory = build(reports.star(reports.RawTables(spark, root)))
        ok, msg = rows_equal(spark.read.parquet(wh.mart(name)).collect(), in_memory.collect())
        assert ok, f"{name}: {msg}"


def test_results_do_not_depend_on_partitions(spark, root):
    want = reports.revenue_by_store_month(spark, root).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = reports.revenue_by_store_month(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = reports.revenue_by_store_month(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert want == one == many


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, root):
    s = reports.star(reports.RawTables(spark, root))
    plans = {name: plan_of(build(s)) for name, build in marts.MART_TABLES.items()}
    plans["basket_stats_by_store"] = plan_of(reports.basket_stats_by_store(spark, root))
    for name, plan in plans.items():
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan, name
        assert "ArrowEvalPython" not in plan, name
    assert "TakeOrderedAndProject" in plans["top_selling_products"]


def test_day_scope_pushes_time_bounds_to_scan(spark, root, scratch_dir):
    wh = Warehouse(scratch_dir)
    store = OperationalStore(wh)
    ingest.ingest(spark, raw_sources(spark, root), store, Scope.full())
    df = store.read(spark, RECEIPTS, Scope.previous_day("2024-03-06"))
    plan = plan_of(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(transaction_date" in plan


def test_daily_refresh_extends_a_full_refresh(spark, root, scratch_dir):
    raw = raw_sources(spark, root)
    cut, nxt = F.lit(dt.datetime(2024, 3, 5)), F.lit(dt.datetime(2024, 3, 6))

    def t(name, df):
        return models.event_time(df, "transaction_date" if name == "receipts" else "created_at")

    def before(name):
        return raw[name].where(t(name, raw[name]) < cut)

    def on_day(name):
        return raw[name].where((t(name, raw[name]) >= cut) & (t(name, raw[name]) < nxt))

    wh = Warehouse(scratch_dir)
    refresh(spark, {n: before(n) for n in raw}, wh)  # the warehouse as of the 4th
    for _ in range(2):  # then the 5th; repeating it changes nothing
        refresh(spark, raw, wh, full_load=False, as_of="2024-03-06")
    stored = read_partitioned(spark, wh.star("fact_sales"), STAR_TABLES["fact_sales"])
    # Earlier days keep the prices known then; the new day is priced by the menu so far.
    menu_then = before("menu")
    menu_now = menu_then.unionByName(on_day("menu"))
    want = models.fact_sales(before("receipts"), menu_then).unionByName(
        models.fact_sales(on_day("receipts"), menu_now))
    assert bag(stored.drop(EVENT_DATE)) == bag(want)
    stores = models.dim_store(before("outlets").unionByName(on_day("outlets")))
    ok, msg = rows_equal(spark.read.parquet(wh.mart("revenue_perbulan")).collect(),
                         marts.revenue_by_store_month(want, stores).collect())
    assert ok, msg


def test_refresh_through_a_database_equals_parquet_store(spark, root, scratch_dir):
    url = f"jdbc:derby:memory:ops{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    wh_db = Warehouse(os.path.join(scratch_dir, "db"))
    store = OperationalStore(wh_db, url=url, properties=props,
                             split_column={"receipts": "transaction_id"}, num_partitions=4)
    via_db = refresh(spark, raw_sources(spark, root), wh_db, store=store)
    via_files = refresh(spark, raw_sources(spark, root), Warehouse(os.path.join(scratch_dir, "f")))
    ok, msg = rows_equal(via_db.collect(), via_files.collect())
    assert ok, msg


def test_sales_scan_is_pruned_and_menu_join_is_size_checked(spark, root, capsys):
    raw = reports.RawTables(spark, root)
    fact = models.fact_sales(raw.receipts, raw.menu)
    df = marts.revenue_by_store_month(fact, models.dim_store(raw.outlets))
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    scan = plan[plan.index("receipts.parquet"):]
    scan = scan[:scan.index("ReadSchema")] + scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "landed_at" not in scan
    assert "IsNotNull(transaction_id)" in scan and "IsNotNull(store_id)" in scan
    # No hint forces it: the small menu and store sides pass Spark's size check.
    assert "BroadcastHashJoin" in plan
    assert "broadcast" not in df._jdf.queryExecution().analyzed().toString().lower()
