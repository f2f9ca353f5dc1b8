"""CSV and JDBC round trips, empty batches and partitioned write modes."""

import datetime as dt
import decimal
import glob
import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roastery.functions.scope import Scope
from roastery.schemas import EVENT_DATE, FACT_SALES, MENU, RECEIPTS
from roastery.session import use_utc
from roastery.sources import jdbc
from roastery.sources.csv import infer_csv_schema, read_csv, write_csv
from roastery.sources.tables import (
    read_partitioned,
    write_partitioned,
    write_unless_empty,
)

D = decimal.Decimal
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

# Invented menu rows with awkward text: trailing space, quotes, commas, Unicode, NULLs.
MENU_ROWS = [
    (1, "Tea ", 'a"b,c', "Crème Brûlée — Lg", D("2.50"), "05-03-2024 10:00:00"),
    (2, None, "", "x y", D("0.00"), None),
    (3, "Pastry", "Danish", "O'Brien & Co", None, "2024-03-05 01:02:03.123456"),
    (3, "Pastry", "Danish", "O'Brien & Co", None, "2024-03-05 01:02:03.123456"),
]


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch_dir):
    df = spark.createDataFrame(MENU_ROWS, MENU.schema)
    path = os.path.join(scratch_dir, "menu.csv")
    assert write_csv(df, path) == 4
    back = sorted(map(tuple, read_csv(spark, path, MENU).collect()), key=repr)
    want = [tuple(None if v == "" else v for v in r) for r in MENU_ROWS]
    assert back == sorted(want, key=repr)


def test_csv_reads_by_header_name_and_keeps_microseconds(spark, scratch_dir):
    landed = dt.datetime(2024, 3, 5, 10, 0, 0, 123456)
    # Made-up sales lines for the test, one with every value missing.
    rows = [(7, "05-03-2024 09:00:00", 1, 2, 3, landed), (None, None, None, None, None, landed)]
    df = spark.createDataFrame(rows, RECEIPTS.schema)
    path = os.path.join(scratch_dir, "receipts.csv")
    write_csv(df.select(*reversed(df.columns)).withColumn("extra", F.lit("z")), path)
    back = read_csv(spark, path, RECEIPTS)
    assert back.columns == RECEIPTS.names
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_empty_csv_has_header_and_declared_types(spark, scratch_dir):
    df = spark.createDataFrame([], RECEIPTS.schema)
    path = os.path.join(scratch_dir, "empty.csv")
    assert write_csv(df, path) == 0
    back = read_csv(spark, path, RECEIPTS)
    assert back.count() == 0 and back.schema == RECEIPTS.schema


def test_csv_infer_widens_integers(spark, scratch_dir):
    # Made-up reviews for the test; one score is NaN.
    rows = [(1, "Ana", float("nan"), "05-03-2024 10:00:00", dt.datetime(2024, 3, 5, 11)),
            (2, "Bo", 4.5, "2-3-2024", dt.datetime(2024, 3, 5, 12))]
    df = spark.createDataFrame(rows, "store_id long, first_name string, rating double, "
                                     "created_at string, landed_at timestamp")
    path = os.path.join(scratch_dir, "reviews.csv")
    write_csv(df, path)
    types = [(f.name, f.dataType.simpleString()) for f in infer_csv_schema(spark, path).fields]
    assert types == [("store_id", "bigint"), ("first_name", "string"), ("rating", "double"),
                     ("created_at", "string"), ("landed_at", "timestamp")]


def test_jdbc_replace_and_parallel_ranges(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    # Made-up sales lines for the test; every seventh has no id.
    rows = [(i if i % 7 else None, f"{i:02d}-03-2024 10:00:00", i % 3, i, 1,
             dt.datetime(2024, 3, 1) + dt.timedelta(hours=i)) for i in range(1, 29)]
    rows.append(rows[0])  # a repeated row stays repeated
    df = spark.createDataFrame(rows, RECEIPTS.schema)
    jdbc.write_replace(df.limit(3), url, "R", DERBY)
    jdbc.write_replace(df, url, "R", DERBY)  # replaces, does not add
    for parts in (1, 3, 8):
        back = jdbc.read_table(spark, url, "R", "transaction_id", parts, DERBY)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_jdbc_day_filter_reaches_database(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    times = [dt.datetime(2024, 3, 4, 23, 59, 59), dt.datetime(2024, 3, 5),
             dt.datetime(2024, 3, 5, 23, 59, 59), dt.datetime(2024, 3, 6), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, ts timestamp")
    jdbc.write_replace(df, url, "T", DERBY)
    day = jdbc.read_day(spark, url, "T", "ts", "2024-03-05", properties=DERBY)
    assert sorted(r.id for r in day.collect()) == [1, 2]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual" in plan and "LessThan" in plan


def test_empty_batch_keeps_old_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.createDataFrame([(1,)], "a long").write.parquet(path)
    assert write_unless_empty(spark.createDataFrame([], "a long"), path) == 0
    assert [r.a for r in spark.read.parquet(path).collect()] == [1]


def _fact_rows(days):
    out = []
    for i, d in enumerate(days):
        t = dt.datetime.combine(d, dt.time(12))
        out.append((i, t, 1, 1, D("1.00"), 2, D("2.00")))
    return out


def test_partition_modes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    d = [dt.date(2024, 3, n) for n in (1, 2, 3)]
    df = spark.createDataFrame(_fact_rows(d), FACT_SALES.schema)
    assert write_partitioned(df, path, "transaction_date", "replace") == 3

    def days():
        stored = read_partitioned(spark, path, FACT_SALES).select(EVENT_DATE)
        return sorted(r[0] for r in stored.collect())

    assert days() == d
    # Replace day 2 with two rows and clear day 3, keeping day 1.
    new = spark.createDataFrame(_fact_rows([d[1], d[1]]), FACT_SALES.schema)
    scope = Scope.days_between(d[1], d[2])
    write_partitioned(new, path, "transaction_date", "replace_days", scope.days)
    assert days() == [d[0], d[1], d[1]]
    write_partitioned(new, path, "transaction_date", "replace_days", scope.days)
    assert days() == [d[0], d[1], d[1]]  # repeating it changes nothing
    write_partitioned(new, path, "transaction_date", "append")
    assert len(days()) == 5
    write_partitioned(new, path, "transaction_date", "replace")
    assert days() == [d[1], d[1]]


def test_stored_times_have_minima_by_which_scans_skip_rows(spark, scratch_dir):
    use_utc(spark)
    path = f"{scratch_dir}/times"
    spark.sql("select timestamp'2024-03-05 08:00:00' as t").coalesce(1).write.parquet(path)
    (file,) = glob.glob(f"{path}/*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).statistics.has_min_max
