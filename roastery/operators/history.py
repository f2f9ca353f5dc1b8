"""Versioned and current-state tables: store history (SCD type 2), latest menu, price history.

Merges are expressed as set operations: the existing table and the new
records are unioned, reduced to distinct versions and re-derived, so merging
the same input again produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.nulls import null_if_token
from roastery.functions.times import parse_time
from roastery.schemas import MONEY, PRICE


def store_versions(outlets: DataFrame) -> DataFrame:
    """Distinct (store_id, valid_from, store_location) records from raw outlets rows."""
    rows = outlets.select(
        F.col("store_id").cast("long"),
        parse_time("created_at").alias("valid_from"),
        null_if_token("store_location").alias("store_location"),
    )
    return rows.where(F.col("store_id").isNotNull() & F.col("valid_from").isNotNull())


def store_history(versions: DataFrame) -> DataFrame:
    """Validity intervals for distinct store versions, ordered by time then label."""
    distinct = versions.select("store_id", "valid_from", "store_location").distinct()
    w = Window.partitionBy("store_id").orderBy(
        F.asc("valid_from"), F.asc_nulls_first("store_location")
    )
    out = distinct.withColumn("valid_to", F.lead("valid_from").over(w))
    # valid_from is never NULL, so only the last version has no successor.
    return out.select(
        "store_id",
        "store_location",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_store_history(current: DataFrame | None, outlets: DataFrame) -> DataFrame:
    """Upsert raw outlets records into a versioned store table; a rerun is a no-op."""
    incoming = store_versions(outlets)
    if current is not None:
        incoming = current.select("store_id", "valid_from", "store_location").unionByName(incoming)
    return store_history(incoming)


def menu_records(menu: DataFrame) -> DataFrame:
    """Menu rows with an id and a parseable time, text after null tokens."""
    rows = menu.select(
        F.col("product_id").cast("long"),
        null_if_token("product_category").alias("product_category"),
        null_if_token("product_type").alias("product_type"),
        null_if_token("product_detail").alias("product_detail"),
        F.col("unit_price").cast(PRICE),
        parse_time("created_at").alias("created_at"),
    )
    return rows.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())


def latest_per_product(records: DataFrame) -> DataFrame:
    """The most recent record of each product id.

    Ties on time go to the largest price (NULL lowest), then the smallest
    name, category and type (NULL first). The choice is a ``min`` over one
    ordered struct, a partial aggregate, so a product with many records is
    reduced inside each task rather than gathered into one.
    """
    key = F.struct(
        (-F.unix_micros("created_at")).alias("k_time"),
        F.col("unit_price").isNull().alias("k_price_null"),
        (-F.col("unit_price")).alias("k_price"),
        F.col("product_detail").alias("k_detail"),
        F.col("product_category").alias("k_category"),
        F.col("product_type").alias("k_type"),
        F.col("unit_price").alias("unit_price"),
        F.col("created_at").alias("created_at"),
    )
    best = records.groupBy("product_id").agg(F.min(key).alias("b"))
    return best.select(
        "product_id",
        F.col("b.k_category").alias("product_category"),
        F.col("b.k_type").alias("product_type"),
        F.col("b.k_detail").alias("product_detail"),
        F.col("b.unit_price").alias("unit_price"),
        F.col("b.created_at").alias("created_at"),
    )


def merge_menu(current: DataFrame | None, menu: DataFrame) -> DataFrame:
    """Upsert raw menu rows into the current product table by product id."""
    incoming = menu_records(menu)
    if current is not None:
        incoming = current.select(*incoming.columns).unionByName(incoming)
    return latest_per_product(incoming)


def price_history(menu: DataFrame) -> DataFrame:
    """Each price change of a product with the interval it was in force."""
    rows = menu_records(menu).where(F.col("unit_price").isNotNull())
    points = rows.select("product_id", "created_at", "unit_price").distinct()
    w = Window.partitionBy("product_id").orderBy("created_at", "unit_price")
    changed = F.coalesce(F.lag("unit_price").over(w) != F.col("unit_price"), F.lit(True))
    starts = points.withColumn("_starts", changed).where("_starts")
    return starts.select(
        "product_id",
        "unit_price",
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(w).alias("valid_to"),
    )


def in_force(versions: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per key with all its versions, oldest first, to look values up at a time."""
    return versions.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("valid_from", value))).alias(name))


def value_at(versions: str, value: str, time: str) -> F.Column:
    """The value in force at ``time``; before the first version, that of the first one."""
    begun = F.filter(versions, lambda v: v["valid_from"] <= F.col(time))
    return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(versions, F.lit(1)))[value]


def sales_point_in_time(sales: DataFrame, menu: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each sale line once, with the price and the store location in force at the time of sale.

    ``sales`` are clean lines. Lines of products that are not on the menu
    drop; one without any dated price has none. Versions join as one row per
    product and store, so re-priced or relocated records never multiply a line.
    """
    listed = menu.select(F.col("product_id").cast("long")).where("product_id is not null").distinct()
    prices = listed.join(in_force(price_history(menu), "product_id", "unit_price", "prices"), "product_id", "left")
    stores = in_force(merge_store_history(None, outlets), "store_id", "store_location", "places")
    rows = sales.join(prices, "product_id").join(stores, "store_id", "left")
    price = value_at("prices", "unit_price", "transaction_date")
    return rows.select(
        "transaction_id", "transaction_date", "store_id",
        value_at("places", "store_location", "transaction_date").alias("store_location"),
        "product_id", price.alias("unit_price"), "transaction_qty",
        (price * F.col("transaction_qty")).cast(MONEY).alias("revenue"))
