"""The six report tables (marts) and the rating-by-review-month variant.

Marts group by labels, not ids, so two stores that share a location label
merge and a store with two dimension rows counts under each. Measures are
rounded to two places, halves away from zero, after aggregating.
Sales and reviews are first added up per store or product id, and month where
one is asked for; only these totals meet the dimension rows, so no raw row is
shuffled for a join, however many stores there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.rounding import round_mean_half_away
from roastery.functions.times import year_month


# Report orders: measure descending (NULLs last), then label ascending; or month then label.
def by_measure(measure: str) -> list:
    return [F.desc_nulls_last(measure), F.asc("store")]


def by_units() -> list:
    return [F.desc_nulls_last("total_quantity_sold"), F.asc("product")]


def by_price() -> list:
    return [F.desc_nulls_last("avg_unit_price"), F.asc("category")]


def by_month() -> list:
    return [F.asc_nulls_first("year_month"), F.asc_nulls_first("store")]


def _stores(dim_store: DataFrame, with_month: bool = False) -> DataFrame:
    cols = [F.col("store_id"), F.col("store_location").alias("store")]
    if with_month:
        cols.append(year_month("created_at").alias("store_month"))
    return dim_store.select(*cols)


def sales_with_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Fact rows with the location label of every store row of their store id.

    Inner join on ``store_id``: unknown and NULL ids drop, and a store listed
    twice yields each fact row twice.
    """
    return fact.join(_stores(dim_store), "store_id")


def sales_with_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows with the name of every product-dimension row of their product id."""
    names = dim_product.select("product_id", F.col("product_detail").alias("product"))
    return fact.join(names, "product_id")


def _revenue(fact: DataFrame, *keys: str | F.Column) -> DataFrame:
    return fact.groupBy("store_id", *keys).agg(F.sum("revenue").alias("revenue"))


def ratings_with_store(dim_rating: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Ratings with the location label and creation month of every row of their store."""
    ratings = dim_rating.select(
        "store_id", "first_name", "rating", year_month("created_at").alias("rating_month")
    )
    return ratings.join(_stores(dim_store, with_month=True), "store_id")


def revenue_by_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Total revenue per store location label, highest first (table total_revenue)."""
    joined = sales_with_store(_revenue(fact), dim_store)
    out = joined.groupBy("store").agg(
        F.round(F.sum("revenue"), 2).cast("double").alias("total_revenue")
    )
    return out.orderBy(*by_measure("total_revenue"))


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the most units sold (table top_selling_products)."""
    sold = fact.groupBy("product_id").agg(F.sum("transaction_qty").alias("transaction_qty"))
    out = sales_with_product(sold, dim_product).groupBy("product").agg(
        F.sum("transaction_qty").cast("long").alias("total_quantity_sold")
    )
    return out.orderBy(*by_units()).limit(k)


def rating_by_store(dim_rating: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Mean rating per store location label, highest first (table rating_perstore)."""
    scores = dim_rating.groupBy("store_id").agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
    out = scores.join(_stores(dim_store), "store_id").groupBy("store").agg(
        F.round(F.sum("total") / F.sum("n"), 2).cast("double").alias("average_rating")
    )
    return out.orderBy(*by_measure("average_rating"))


def price_by_category(dim_product: DataFrame) -> DataFrame:
    """Mean list price per category, unweighted by sales, highest first (table avg_price)."""
    out = dim_product.groupBy(F.col("product_category").alias("category")).agg(
        round_mean_half_away(F.sum("unit_price"), F.count("unit_price")).alias("avg_unit_price")
    )
    return out.orderBy(*by_price())


def revenue_by_store_month(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue per store location and UTC month of sale (table revenue_perbulan)."""
    joined = sales_with_store(_revenue(fact, year_month("transaction_date").alias("year_month")), dim_store)
    out = joined.groupBy("store", "year_month").agg(
        F.round(F.sum("revenue"), 2).cast("double").alias("total_revenue")
    )
    return out.select("store", "year_month", "total_revenue").orderBy(*by_month())


def rating_by_store_month(
    dim_rating: DataFrame, dim_store: DataFrame, month_of: str = "store"
) -> DataFrame:
    """Mean rating per store location and month (table rating_perbulan).

    ``month_of="store"`` (the mart's established definition) takes the month the
    store record was created; ``month_of="rating"`` takes the month of the review.
    """
    if month_of not in ("store", "rating"):
        raise ValueError("month_of must be 'store' or 'rating'")
    by_review = [year_month("created_at").alias("rating_month")] if month_of == "rating" else []
    scores = dim_rating.groupBy("store_id", *by_review).agg(
        F.sum("rating").alias("total"), F.count("rating").alias("n"))
    joined = scores.join(_stores(dim_store, with_month=True), "store_id")
    out = joined.groupBy("store", F.col(f"{month_of}_month").alias("year_month")).agg(
        F.round(F.sum("total") / F.sum("n"), 2).cast("double").alias("avg_rating")
    )
    return out.select("store", "year_month", "avg_rating").orderBy(*by_month())


# Mart table name → builder of its rows over the star tables.
MART_TABLES = {
    "total_revenue": lambda s: revenue_by_store(s["fact_sales"], s["dim_store"]),
    "top_selling_products": lambda s: top_products(s["fact_sales"], s["dim_product"]),
    "rating_perstore": lambda s: rating_by_store(s["dim_rating"], s["dim_store"]),
    "avg_price": lambda s: price_by_category(s["dim_product"]),
    "revenue_perbulan": lambda s: revenue_by_store_month(s["fact_sales"], s["dim_store"]),
    "rating_perbulan": lambda s: rating_by_store_month(s["dim_rating"], s["dim_store"]),
}
