"""Streaming jobs: exactly-once pickup across restarts, late rows, running aggregates."""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from roastery.operators import models
from roastery.schemas import MENU, RECEIPTS, REVIEWS
from roastery.streaming import jobs

D = decimal.Decimal


def _receipt(i, when, store=1, product=10, qty=1, landed=None):
    landed = landed or dt.datetime(2024, 3, 10)
    return (i, when, store, product, qty, landed)


def _drop(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).repartition(1).write.mode("overwrite").parquet(folder)


def _menu(spark):
    rows = [(10, "Drink", "Hot", "Alpha", D("2.50"), "01-01-2024 00:00:00"),
            (11, "Drink", "Hot", "Beta", None, "01-01-2024 00:00:00"),
            (10, "Drink", "Hot", "Alpha", D("2.50"), "01-01-2024 00:00:00")]  # listed twice
    return spark.createDataFrame(rows, MENU.schema)


# Invented sales lines: two drops, the second with a line 20 days late and a repeat.
FIRST = [_receipt(1, "05-03-2024 08:10:00"), _receipt(2, "05-03-2024 08:50:00", qty=2),
         _receipt(3, "junk"), _receipt(4, "05-03-2024 09:05:00", product=11)]
SECOND = [_receipt(5, "14-02-2024 08:30:00", store=2), _receipt(1, "05-03-2024 08:10:00"),
          _receipt(6, "05-03-2024 08:20:00", product=99)]


def test_ingest_stream_exactly_once_across_restarts(spark, scratch_dir):
    landing, sink, cp = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "cp"))
    _drop(spark, FIRST, f"{landing}/drop-1", RECEIPTS.schema)
    jobs.ingest_stream(spark, f"{landing}/*", sink, cp)
    assert spark.read.parquet(sink).count() == 4
    _drop(spark, SECOND, f"{landing}/drop-2", RECEIPTS.schema)
    jobs.ingest_stream(spark, f"{landing}/*", sink, cp)
    jobs.ingest_stream(spark, f"{landing}/*", sink, cp)  # nothing new: adds nothing
    out = spark.read.parquet(sink)
    assert out.count() == 7
    assert out.where(F.col("transaction_ts").isNull()).count() == 1


def test_fact_stream_equals_batch_fact(spark, scratch_dir):
    landing, sink, cp = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "cp"))
    menu = _menu(spark)
    _drop(spark, FIRST, f"{landing}/drop-1", RECEIPTS.schema)
    jobs.fact_stream(spark, f"{landing}/*", menu, sink, cp)
    _drop(spark, SECOND, f"{landing}/drop-2", RECEIPTS.schema)
    jobs.fact_stream(spark, f"{landing}/*", menu, sink, cp)
    got = spark.read.parquet(sink)
    batch = models.fact_sales(spark.createDataFrame(FIRST + SECOND, RECEIPTS.schema), menu)
    assert sorted(map(tuple, got.select(*batch.columns).collect()), key=repr) == sorted(
        map(tuple, batch.collect()), key=repr)
    late_day = got.where(F.col("event_date") == dt.date(2024, 2, 14)).count()
    assert late_day == 2  # the late line, doubled by the repeated menu row


def test_aggregate_streams_update_late_windows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    menu = _menu(spark)
    _drop(spark, FIRST, f"{landing}/drop-1", RECEIPTS.schema)
    log, cp = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cp")
    jobs.revenue_by_hour_stream(spark, f"{landing}/*", menu, log, cp)
    _drop(spark, SECOND, f"{landing}/drop-2", RECEIPTS.schema)
    jobs.revenue_by_hour_stream(spark, f"{landing}/*", menu, log, cp)
    jobs.revenue_by_hour_stream(spark, f"{landing}/*", menu, log, cp)
    got = {(r.store_id, r.window_start): (r.lines, r.revenue)
           for r in jobs.latest_by_key(spark, log, ["store_id", "window_start"],
                                       ["lines", "revenue"]).collect()}
    assert got == {
        (1, dt.datetime(2024, 3, 5, 8)): (6, D("20.00")),
        (1, dt.datetime(2024, 3, 5, 9)): (1, None),
        (2, dt.datetime(2024, 2, 14, 8)): (2, D("5.00")),
    }


def test_rating_stream_restart_does_not_double_count(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    landed = dt.datetime(2024, 3, 10)
    # Invented reviews; one NaN score and one token name are cleaned away.
    first = [(1, "Ana", 4.0, "05-03-2024 10:00:00", landed), (1, "Bo", 5.0, None, landed),
             (None, "Cy", 3.0, "05-03-2024 11:00:00", landed)]
    second = [(1, "Di", float("nan"), "06-03-2024 10:00:00", landed),
              (1, "NA", 1.0, "06-03-2024 10:00:00", landed), (1, "Ed", 2.0, "junk", landed)]
    log, cp = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cp")
    _drop(spark, first, f"{landing}/drop-1", REVIEWS.schema)
    jobs.rating_by_store_stream(spark, f"{landing}/*", log, cp)
    _drop(spark, second, f"{landing}/drop-2", REVIEWS.schema)
    jobs.rating_by_store_stream(spark, f"{landing}/*", log, cp)
    jobs.rating_by_store_stream(spark, f"{landing}/*", log, cp)
    got = {r.store_id: (r.ratings, r.avg_rating)
           for r in jobs.latest_by_key(spark, log, ["store_id"], ["ratings", "avg_rating"]).collect()}
    assert got == {1: (3, 11.0 / 3), None: (1, 3.0)}


def test_compacted_changelog_gives_the_same_latest_values(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    menu = _menu(spark)
    log, cp = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cp")
    snap = os.path.join(scratch_dir, "snapshot")
    keys, values = ["product_id"], ["units", "lines"]
    _drop(spark, FIRST, f"{landing}/drop-1", RECEIPTS.schema)
    jobs.units_by_product_stream(spark, f"{landing}/*", menu, log, cp)
    jobs.compact_changelog(spark, log, snap, keys, values)
    _drop(spark, SECOND, f"{landing}/drop-2", RECEIPTS.schema)
    jobs.units_by_product_stream(spark, f"{landing}/*", menu, log, cp)
    full = sorted(map(tuple, jobs.latest_by_key(spark, log, keys, values).collect()), key=repr)
    fast = sorted(map(tuple, jobs.latest_by_key(spark, log, keys, values, snap).collect()),
                  key=repr)
    assert full == fast
    jobs.compact_changelog(spark, log, snap, keys, values)  # compacting twice is safe
    again = jobs.latest_by_key(spark, log, keys, values, snap).collect()
    assert sorted(map(tuple, again), key=repr) == full


def test_lines_seen_are_kept_on_disk(spark, scratch_dir):
    """They may be more than fit into memory; other streams of the session keep its settings."""
    _drop(spark, [_receipt(1, "05-03-2024 10:00:00"), _receipt(2, "05-03-2024 10:00:00")], f"{scratch_dir}/in/a", RECEIPTS.schema)
    before = {key: spark.conf.get(key, None) for key in jobs.ON_DISK}
    args = (spark, f"{scratch_dir}/in/*", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint")
    query = jobs.resent_lines_stream(*args)
    state = query.lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert {key: spark.conf.get(key, None) for key in jobs.ON_DISK} == before
    # The first line is sent again after a restart, with a new one.
    _drop(spark, [_receipt(1, "05-03-2024 10:00:00", landed=dt.datetime(2024, 3, 11)), _receipt(3, "05-03-2024 10:00:00")],
          f"{scratch_dir}/in/b", RECEIPTS.schema)
    jobs.resent_lines_stream(*args)
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch_dir}/sink").select("transaction_id").collect()) == [1, 2, 3]
