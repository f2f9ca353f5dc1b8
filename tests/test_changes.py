"""Files whose columns change, copies that differ, misspelt labels and what drives revenue."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.operators import quality
from roastery.operators.drivers import revenue_drivers
from roastery.operators.labels import clean_locations
from roastery.plans import compare
from roastery.schemas import RECEIPTS, STAR_TABLES
from roastery.sources.csv import write_csv
from roastery.sources.tables import write_partitioned


def test_differing_rows_of_two_copies(spark, scratch_dir):
    spec = STAR_TABLES["dim_rating"]
    day, other = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6)
    one = [(1, "a", 4.0, day), (1, "a", 4.0, day), (2, None, None, day), (3, "c", 1.0, other), (4, "d", 1.0, None)]
    two = [(1, "a", 4.0, day), (2, None, None, day), (3, "c", 1.0, other), (4, "e", 1.0, None)]
    for name, rows in (("one", one), ("two", two)):
        write_partitioned(spark.createDataFrame(rows, spec.schema), f"{scratch_dir}/{name}", spec.time_col)
    found = compare.differing_rows(spark, f"{scratch_dir}/one", f"{scratch_dir}/two", spec)
    assert set(map(tuple, found.collect())) == {(1, "a", 4.0, day, 2, 1), (4, "d", 1.0, None, 1, 0), (4, "e", 1.0, None, 0, 1)}
    tables = [compare.read_partitioned(spark, f"{scratch_dir}/{n}", spec) for n in ("one", "two")]
    assert set(compare.differing_days(*tables, spec.names)) == {day.date(), None}
    assert compare.differing_rows(spark, f"{scratch_dir}/one", f"{scratch_dir}/one", spec).count() == 0


def near(a, b):
    """Whether two spellings match, by comparing them character by character."""
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"]:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_labels_match_all_pairs(spark):
    rng = random.Random(6)
    labels = ["Astoria", "astoria ", "Astorio", "Axstoria", "Pier 1 North", "Pier 2 North", "Pier 1 Norht", "abcd", "abce", "ÉCole", "école", "ecole"]
    labels += ["".join(rng.choices("ab1", k=rng.randint(4, 7))) for _ in range(150)] + ["Old  Town", "old town", "Old Town"] * 2
    found = {r.store_location: (r.occurrences, r.clean_location) for r in clean_locations(
        spark.createDataFrame([(x,) for x in [*labels, None]], "store_location string")).collect()}
    n, distinct = Counter(labels), sorted(set(labels))
    plain = {x: " ".join(w for w in x.lower().split(" ") if w) for x in distinct}
    group = {x: {x} for x in distinct}
    for a in distinct:
        for b in distinct:
            if group[a] is not group[b] and near(plain[a], plain[b]):
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    assert found == {x: (n[x], min(group[x], key=lambda y: (-n[y], y))) for x in distinct}


def test_revenue_drivers_by_hand(spark):
    jan, feb, apr = (dt.datetime(2024, m, 10) for m in (1, 2, 4))
    rows = [  # store, product, time, units, revenue
        (1, 1, jan, 10, "20.00"), (1, 1, feb, 15, "33.00"), (1, 2, jan, 2, "10.00"), (1, 2, feb, 1, "5.00"), (1, 3, jan, 1, "7.00"),
        (1, 4, feb, 3, "9.00"), (1, 5, jan, 1, "1.00"), (1, 5, feb, -1, "-1.00"), (1, 1, apr, 1, "2.00"),
        (2, 1, jan, 3, "6.00"), (2, 1, feb, 7, "14.00"), (3, 1, jan, 1, "2.00"), (3, 2, feb, 1, "3.00"), (3, 9, feb, 1, None)]
    sales = spark.createDataFrame([(s, p, t, u, r and Decimal(r)) for s, p, t, u, r in rows],
                                  "store_id long, product_id long, transaction_date timestamp, transaction_qty long, revenue decimal(38,2)")
    found = {(r.store_id, r.year_month): tuple(r)[2:] for r in revenue_drivers(sales).collect()}
    assert set(found) == {(1, "2024-02"), (2, "2024-02"), (3, "2024-02")}
    money = [Decimal(x) for x in ("46.00", "38.00", "8.00", "8.00")]
    assert list(found[1, "2024-02"][:4]) == money
    assert found[1, "2024-02"][4:] == pytest.approx((35 / 30, 38 / 35), abs=1e-12)
    assert found[2, "2024-02"][2:] == (0, 0, pytest.approx(14 / 6), 1.0)
    assert found[3, "2024-02"] == (Decimal("3.00"), Decimal("2.00"), Decimal("3.00"), Decimal("2.00"), None, None)
    assert revenue_drivers(sales.where(F.lit(False))).count() == 0


def test_lines_are_shuffled_before_they_are_grouped(spark):
    """Grouping a whole file split first would hold nearly all its lines in memory."""
    landed = dt.datetime(2024, 3, 5, 11)
    lines = quality.dedupe_receipts(
        spark.createDataFrame([(1, "05-03-2024 10:00:00", 1, 10, None, landed)] * 2, RECEIPTS.schema))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")  # the input comes last
    assert [tuple(r) for r in lines.collect()] == [(1, "05-03-2024 10:00:00", 1, 10, None, landed, 2)]
