import pytest

from roastery.functions.scope import Scope
from roastery.operators import marts, models

from tests.golden import golden_tables

DAY = Scope.previous_day("2024-02-06")


@pytest.fixture(scope="module")
def raw(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def star(raw):
    return {name: build(raw) for name, build in models.MODELS.items()}


def first_col(df):
    return sorted(r[0] for r in df.collect())


@pytest.mark.parametrize("name,full,day", [
    ("dim_store", [1, 2, 3, 5], [2]),
    ("dim_product", [10, 11], [11]),
    ("dim_rating", [1, 1, 2, 3, 9], [1, 9]),
])
def test_dimensions(raw, name, full, day):
    assert first_col(models.MODELS[name](raw)) == full
    assert first_col(models.MODELS[name](raw, DAY)) == day


def test_fact_sales(raw):
    fact = models.fact_sales(raw["receipts"], raw["menu"])
    assert first_col(fact) == [1, 2, 3, 4, 5]
    assert first_col(models.fact_sales(raw["receipts"], raw["menu"], DAY)) == [2, 3, 5]
    revenue = {r.transaction_id: r.revenue for r in fact.collect()}
    assert revenue[4] is None and float(revenue[1]) == 5.0


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_marts(star):
    assert rows(marts.revenue_by_store(star["fact_sales"], star["dim_store"])) == [
        ("North", 16.65), ("South", None)]
    assert rows(marts.top_products(star["fact_sales"], star["dim_product"])) == [
        ("Alpha", 3), ("Beta", 3)]
    assert rows(marts.rating_by_store(star["dim_rating"], star["dim_store"])) == [
        ("North", 4.33), ("South", 2.0)]
    assert rows(marts.price_by_category(star["dim_product"])) == [("Drink", 2.53)]
    assert rows(marts.revenue_by_store_month(star["fact_sales"], star["dim_store"])) == [
        ("North", "2024-01", 5.0), ("North", "2024-02", 11.65), ("South", "2024-02", None)]
    assert rows(marts.rating_by_store_month(star["dim_rating"], star["dim_store"])) == [
        ("North", "2024-01", 4.5), ("South", "2024-01", 2.0), ("North", "2024-02", 4.0)]
    assert rows(marts.rating_by_store_month(star["dim_rating"], star["dim_store"], "rating")) == [
        ("North", "2024-02", 5.0), ("South", "2024-02", 2.0), ("North", "2024-03", 4.0)]
