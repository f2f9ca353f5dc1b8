"""Approximate answers, samples and basket mining checked against brute force."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roastery import reports
from roastery.operators import baskets, models, sketches

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fact_pd(spark):
    root = data_dir("sf0.01")
    return reports._fact(spark, root).toPandas(), root


def test_approx_distinct_receipts(spark, fact_pd):
    pdf, root = fact_pd
    got = {(r.store_id, r.year_month): r.receipts_est
           for r in reports.approx_distinct_receipts(spark, root).collect()}
    pdf = pdf.assign(ym=pdf.transaction_date.dt.strftime("%Y-%m"))
    exact = pdf.groupby(["store_id", "ym"]).transaction_id.nunique()
    assert set(got) == set(exact.index)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_products(spark, fact_pd):
    pdf, root = fact_pd
    got = {r.product_id: r.lines_est for r in reports.approx_heavy_products(spark, root).collect()}
    n = len(pdf)
    counts = pdf.groupby("product_id").size()
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert pid not in got


def test_receipt_value_quantiles(spark, fact_pd):
    pdf, root = fact_pd
    got = {r.store_id: r for r in reports.approx_receipt_value_quantiles(spark, root).collect()}
    values = pdf.dropna(subset=["revenue"]).groupby(["store_id", "transaction_id"]).revenue.sum()
    for store, v in values.groupby(level=0):
        s = sorted(float(x) for x in v)
        n = len(s)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[store], name)
            lo = sum(x < value for x in s)
            hi = sum(x <= value for x in s)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_receipts_whole_and_seeded(spark, fact_pd):
    pdf, root = fact_pd
    a = reports.sample_receipts(spark, root, 0.01, 7)
    b = reports.sample_receipts(spark, root, 0.01, 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = {(r.store_id, r.transaction_id) for r in a.select("store_id", "transaction_id").collect()}
    lines = pdf[[k in kept for k in zip(pdf.store_id, pdf.transaction_id)]]
    assert len(lines) == a.count()  # every line of a kept receipt is returned
    receipts = pdf.groupby("store_id").transaction_id.nunique()
    kept_per_store = Counter(s for s, _ in kept)
    for store, n in receipts.items():
        if n >= 10_000:
            sd = (n * 0.01 * 0.99) ** 0.5
            assert abs(kept_per_store[store] - 0.01 * n) <= 4 * sd


def test_product_pairs_brute_force(spark, fact_pd):
    pdf, root = fact_pd
    got = {(r.product_a, r.product_b): r.receipts for r in reports.product_pairs(spark, root).collect()}
    want = Counter()
    for _, items in pdf.groupby("transaction_id").product_id:
        for a, b in itertools.combinations(sorted(set(items)), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_frequent_itemsets_brute_force(spark, fact_pd):
    pdf, root = fact_pd
    got = {tuple(r["items"]): (r["size"], r["receipts"])
           for r in reports.frequent_itemsets(spark, root).collect()}
    basket_sets = [frozenset(v) for _, v in pdf.groupby("transaction_id").product_id]
    r = len(basket_sets)
    want = {}
    level = {frozenset([p]) for b in basket_sets for p in b}
    k = 1
    while level:
        counts = Counter()
        for b in basket_sets:
            for cand in level:
                if cand <= b:
                    counts[cand] += 1
        frequent = {c: n for c, n in counts.items() if n * 500 >= r}
        for c, n in frequent.items():
            want[tuple(sorted(c))] = (k, n)
        k += 1
        keys = list(frequent)
        level = {a | b for a in keys for b in keys if len(a | b) == k}
    assert got == want


def test_frequent_itemsets_threshold_is_exact(spark):
    # Invented baskets: 500 receipts, product 1 in exactly 1 of them (= 0.2%).
    rows = [(t, 1 if t == 0 else 2, 1) for t in range(500)]
    df = spark.createDataFrame(rows, "transaction_id long, product_id long, transaction_qty long")
    got = {tuple(r["items"]) for r in baskets.frequent_itemsets(df, 0.002).collect()}
    assert (1,) in got and (2,) in got


def test_sample_does_not_shuffle(spark, fact_pd):
    _, root = fact_pd
    fact = models.MODELS["fact_sales"]({n: spark.read.parquet(f"{root}/{n}.parquet")
                                        for n in ("receipts", "menu")})
    plan = sketches.sample_receipts(fact.where(F.lit(True))).select("store_id")
    assert "PythonUDF" not in plan._jdf.queryExecution().executedPlan().toString()
