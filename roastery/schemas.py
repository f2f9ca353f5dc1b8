"""Table specifications of the raw inputs and of the warehouse tables.

A ``TableSpec`` names a table, its typed columns, the column that carries
its event time, and the columns the warehouse model requires to be present.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 2)
MONEY = DecimalType(38, 2)


@dataclass(frozen=True)
class TableSpec:
    """One table: its name, typed columns, time column and required columns."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    time_col: str | None = None
    required: tuple[str, ...] = field(default=())
    text_cols: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, column: str) -> DataType:
        return dict(self.columns)[column]


# Raw tables as the loading jobs receive them. Time columns arrive as text.
OUTLETS = TableSpec(
    "outlets",
    (("store_id", LongType()), ("store_location", StringType()), ("created_at", StringType())),
    time_col="created_at",
    required=("store_location",),
    text_cols=("store_location",),
)
MENU = TableSpec(
    "menu",
    (
        ("product_id", LongType()),
        ("product_category", StringType()),
        ("product_type", StringType()),
        ("product_detail", StringType()),
        ("unit_price", PRICE),
        ("created_at", StringType()),
    ),
    time_col="created_at",
    required=("product_category", "product_type", "product_detail", "unit_price"),
    text_cols=("product_category", "product_type", "product_detail"),
)
RECEIPTS = TableSpec(
    "receipts",
    (
        ("transaction_id", LongType()),
        ("transaction_date", StringType()),
        ("store_id", LongType()),
        ("product_id", LongType()),
        ("transaction_qty", LongType()),
        ("landed_at", TimestampType()),
    ),
    time_col="transaction_date",
    required=("transaction_id", "transaction_date", "store_id", "product_id", "transaction_qty"),
)
REVIEWS = TableSpec(
    "reviews",
    (
        ("store_id", LongType()),
        ("first_name", StringType()),
        ("rating", DoubleType()),
        ("created_at", StringType()),
        ("landed_at", TimestampType()),
    ),
    time_col="created_at",
    required=("first_name", "rating"),
    text_cols=("first_name",),
)

RAW_TABLES: dict[str, TableSpec] = {s.name: s for s in (OUTLETS, MENU, RECEIPTS, REVIEWS)}

# Warehouse tables: each is stored partitioned by the UTC day of its time column.
DIM_STORE = TableSpec(
    "dim_store",
    (("store_id", LongType()), ("store_location", StringType()), ("created_at", TimestampType())),
    time_col="created_at",
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        ("product_id", LongType()),
        ("product_category", StringType()),
        ("product_type", StringType()),
        ("product_detail", StringType()),
        ("unit_price", PRICE),
        ("created_at", TimestampType()),
    ),
    time_col="created_at",
)
DIM_RATING = TableSpec(
    "dim_rating",
    (
        ("store_id", LongType()),
        ("first_name", StringType()),
        ("rating", DoubleType()),
        ("created_at", TimestampType()),
    ),
    time_col="created_at",
)
FACT_SALES = TableSpec(
    "fact_sales",
    (
        ("transaction_id", LongType()),
        ("transaction_date", TimestampType()),
        ("store_id", LongType()),
        ("product_id", LongType()),
        ("unit_price", PRICE),
        ("transaction_qty", LongType()),
        ("revenue", MONEY),
    ),
    time_col="transaction_date",
)

STAR_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (DIM_STORE, DIM_PRODUCT, DIM_RATING, FACT_SALES)
}

# Which raw table feeds which warehouse table.
MODEL_SOURCE = {
    "dim_store": "outlets",
    "dim_product": "menu",
    "dim_rating": "reviews",
    "fact_sales": "receipts",
}

# Lists of stores and products: few rows, created on many days.
LISTS = ("outlets", "menu", "dim_store", "dim_product")

# Name of the day column added to every day-partitioned table.
EVENT_DATE = "event_date"
