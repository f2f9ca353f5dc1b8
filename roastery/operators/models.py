"""The warehouse models: store, product and rating dimensions and the sales fact.

Each model applies a load scope to its parsed time column and drops rows
missing a required column. None de-duplicates, trims or checks keys:
repeated rows stay repeated, and the sales fact joins every staged menu row
of its product, so a product listed twice doubles its sales and an unknown
product drops the sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.nulls import null_if_token
from roastery.functions.scope import Scope
from roastery.functions.times import parse_time
from roastery.schemas import MONEY, PRICE

FULL = Scope.full()


def event_time(df: DataFrame, column: str) -> Column:
    """The parsed time of ``column``: raw text is parsed, a stored timestamp is kept."""
    if df.schema[column].dataType.simpleString() == "string":
        return parse_time(column)
    return F.col(column).cast("timestamp")


def evaluated_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Select ``cols`` so that later filters reuse their values instead of recomputing them.

    The optimizer pushes a filter below the projection that defines the
    column it tests and inlines the column's expression there, so a filter on
    a parsed time would parse every value twice (once to filter, once to
    output). Producing the row through ``inline`` of a one-element array
    makes it a generator output, which filters are never pushed below: each
    value is parsed exactly once. One output row per input row.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def typed_rows(df: DataFrame, time_column: str, *cols: Column, by_time: bool = True) -> DataFrame:
    """Project ``cols``; when the time column is raw text and rows are filtered ``by_time``, parse it only once.

    Stored (already typed) inputs keep a plain projection, so day filters on
    their timestamp still reach the Parquet scan. So do rows that no time
    filter follows: if nothing uses their time, it is neither read nor parsed.
    """
    if by_time and df.schema[time_column].dataType.simpleString() == "string":
        return evaluated_once(df, *cols)
    return df.select(*cols)


def all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def store_rows(outlets: DataFrame, by_time: bool = True) -> DataFrame:
    """Every outlets row typed: location after null tokens, creation time parsed."""
    return typed_rows(
        outlets,
        "created_at",
        F.col("store_id").cast("long").alias("store_id"),
        null_if_token("store_location").alias("store_location"),
        event_time(outlets, "created_at").alias("created_at"),
        by_time=by_time,
    )


def product_rows(menu: DataFrame, by_time: bool = True) -> DataFrame:
    """Every menu row typed: text after null tokens, creation time parsed."""
    return typed_rows(
        menu,
        "created_at",
        F.col("product_id").cast("long").alias("product_id"),
        null_if_token("product_category").alias("product_category"),
        null_if_token("product_type").alias("product_type"),
        null_if_token("product_detail").alias("product_detail"),
        F.col("unit_price").cast(PRICE).alias("unit_price"),
        event_time(menu, "created_at").alias("created_at"),
        by_time=by_time,
    )


def rating_rows(reviews: DataFrame, by_time: bool = True) -> DataFrame:
    """Every review typed: name after null tokens, NaN score as NULL, time parsed."""
    return typed_rows(
        reviews,
        "created_at",
        F.col("store_id").cast("long").alias("store_id"),
        null_if_token("first_name").alias("first_name"),
        F.when(~F.isnan("rating"), F.col("rating")).cast("double").alias("rating"),
        event_time(reviews, "created_at").alias("created_at"),
        by_time=by_time,
    )


def sales_rows(receipts: DataFrame) -> DataFrame:
    """Every sale line typed, with its time parsed."""
    return typed_rows(
        receipts,
        "transaction_date",
        F.col("transaction_id").cast("long").alias("transaction_id"),
        event_time(receipts, "transaction_date").alias("transaction_date"),
        F.col("store_id").cast("long").alias("store_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("transaction_qty").cast("long").alias("transaction_qty"),
    )


# Columns each model requires to be present, by model.
REQUIRED = {
    "dim_store": ("store_location",),
    "dim_product": ("product_category", "product_type", "product_detail", "unit_price"),
    "dim_rating": ("first_name", "rating"),
    "fact_sales": ("transaction_id", "transaction_date", "store_id", "product_id",
                   "transaction_qty"),
}


def dim_store(outlets: DataFrame, scope: Scope = FULL) -> DataFrame:
    """Stores that have a location; ``store_id`` is not checked."""
    return store_rows(outlets, by_time=not scope.is_full).where(
        scope.predicate("created_at") & all_present(*REQUIRED["dim_store"])
    )


def dim_product(menu: DataFrame, scope: Scope = FULL) -> DataFrame:
    """Products with a category, type, name and price; ``product_id`` is not checked."""
    return product_rows(menu, by_time=not scope.is_full).where(
        scope.predicate("created_at") & all_present(*REQUIRED["dim_product"])
    )


def dim_rating(reviews: DataFrame, scope: Scope = FULL) -> DataFrame:
    """Ratings with a reviewer name and a score; store and score range unchecked."""
    return rating_rows(reviews, by_time=not scope.is_full).where(
        scope.predicate("created_at") & all_present(*REQUIRED["dim_rating"])
    )


def clean_sales(receipts: DataFrame, scope: Scope = FULL) -> DataFrame:
    """Sale lines with all five source columns present and the time parsed.

    The id and quantity checks are applied to the raw columns first, so they
    reach the Parquet scan as pushed filters.
    """
    ids = ("transaction_id", "store_id", "product_id", "transaction_qty")
    return sales_rows(receipts.where(all_present(*ids))).where(
        scope.predicate("transaction_date") & all_present(*REQUIRED["fact_sales"])
    )


def staged_prices(menu: DataFrame) -> DataFrame:
    """Every staged menu row's (product_id, unit_price), uncleaned and unscoped."""
    return menu.select(
        F.col("product_id").cast("long").alias("product_id"),
        F.col("unit_price").cast(PRICE).alias("unit_price"),
    )


def price_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Join clean sale lines to every staged price of their product and add revenue.

    The menu side is small and fixed by the product list, so Spark's size
    check (``autoBroadcastJoinThreshold``, re-checked at run time by adaptive
    execution) broadcasts it; past that size the join falls back to a
    sort-merge join whose skewed product keys adaptive execution splits.
    """
    priced = sales.join(staged_prices(menu), "product_id", "inner")
    return priced.select(
        "transaction_id",
        "transaction_date",
        "store_id",
        "product_id",
        "unit_price",
        "transaction_qty",
        (F.col("unit_price") * F.col("transaction_qty")).cast(MONEY).alias("revenue"),
    )


def fact_sales(receipts: DataFrame, menu: DataFrame, scope: Scope = FULL) -> DataFrame:
    """Priced sale lines. The scope filters sales only; every menu row prices them."""
    return price_sales(clean_sales(receipts, scope), menu)


MODELS = {
    "dim_store": lambda raw, scope=FULL: dim_store(raw["outlets"], scope),
    "dim_product": lambda raw, scope=FULL: dim_product(raw["menu"], scope),
    "dim_rating": lambda raw, scope=FULL: dim_rating(raw["reviews"], scope),
    "fact_sales": lambda raw, scope=FULL: fact_sales(raw["receipts"], raw["menu"], scope),
}
