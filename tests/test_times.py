import datetime as dt

import pytest
from pyspark.sql import functions as F

from roastery.functions.nulls import NULL_TOKENS, is_missing_text, null_if_token
from roastery.functions.scope import Scope
from roastery.functions.times import is_unparseable, parse_time

CASES = [
    ("03-04-2021 01:02:03", dt.datetime(2021, 4, 3, 1, 2, 3)),
    ("05-03-2024 10:45:57", dt.datetime(2024, 3, 5, 10, 45, 57)),
    ("3-4-2021", dt.datetime(2021, 4, 3)),
    ("28-10-2021", dt.datetime(2021, 10, 28)),
    ("3/4/2021 7:05", dt.datetime(2021, 4, 3, 7, 5)),
    ("31/5/2024 18:31", dt.datetime(2024, 5, 31, 18, 31)),
    ("2021-04-03 01:02:03+07:00", dt.datetime(2021, 4, 2, 18, 2, 3)),
    ("2024-06-28 10:58:48.265432", dt.datetime(2024, 6, 28, 10, 58, 48, 265432)),
    ("2024-01-01 14:28:19", dt.datetime(2024, 1, 1, 14, 28, 19)),
    ("31-02-2021 00:00:00", None),
    ("00-00-0000 00:00:00", None),
    ("2024-13-01 08:00:00", None),
    ("2024-03-05", None),
    ("junk", None),
    ("yesterday", None),
    ("??", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def test_parse_time_day_first(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [want for _, want in CASES]


def test_unparseable_excludes_tokens_and_nulls(spark):
    df = spark.createDataFrame([("junk",), ("N/A",), (None,), ("05-03-2024",), ("31-02-2024",)],
                               "s string")
    got = [r[0] for r in df.select(is_unparseable("s")).collect()]
    assert got == [True, False, False, False, True]


def test_null_tokens_exact_match_only(spark):
    values = list(NULL_TOKENS) + ["null ", " NA", "Zoë", "nan x"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(null_if_token("s"), is_missing_text("s")).collect()
    for v, (kept, missing) in zip(values, rows):
        if v in NULL_TOKENS:
            assert kept is None and missing
        else:
            assert kept == v and not missing


def test_adjacent_intervals_partition_time(spark):
    times = [f"05-03-2024 {h:02d}:{m:02d}:00" for h in range(7, 11) for m in (0, 30, 59)]
    df = spark.createDataFrame([(t,) for t in times], "s string").select(parse_time("s").alias("t"))
    a = Scope.interval("2024-03-05 08:00:00", "2024-03-05 09:00:00")
    b = Scope.interval("2024-03-05 09:00:00", "2024-03-05 10:00:00")
    both = Scope.interval("2024-03-05 08:00:00", "2024-03-05 10:00:00")
    n_a = df.where(a.predicate("t")).count()
    n_b = df.where(b.predicate("t")).count()
    n_ab = df.where(a.predicate("t") & b.predicate("t")).count()
    assert n_ab == 0
    assert n_a + n_b == df.where(both.predicate("t")).count() == 6


def test_previous_day_scope_bounds():
    s = Scope.previous_day("2024-03-06")
    assert s.start == dt.datetime(2024, 3, 5) and s.end == dt.datetime(2024, 3, 6)
    assert s.days == [dt.date(2024, 3, 5)]
    r = Scope.days_between("2024-03-01", "2024-03-07")
    assert len(r.days) == 7 and r.end == dt.datetime(2024, 3, 8)
    with pytest.raises(ValueError):
        Scope.interval("2024-03-05 09:00:00", "2024-03-05 08:00:00")


def test_midnight_edges(spark):
    df = spark.createDataFrame(
        [("05-03-2024 00:00:00",), ("05-03-2024 23:59:59",), ("06-03-2024 00:00:00",),
         ("04-03-2024 23:59:59",)], "s string")
    day = Scope.previous_day("2024-03-06")
    got = df.where(day.predicate(parse_time("s"))).select(F.col("s")).collect()
    assert sorted(r[0] for r in got) == ["05-03-2024 00:00:00", "05-03-2024 23:59:59"]
