"""Runnable reports and models over a folder of raw tables.

Each function takes a ``SparkSession`` and ``root``, the folder holding the
raw ``outlets``, ``menu``, ``receipts`` and ``reviews`` Parquet tables, and
returns the result as a DataFrame. Models and marts, which the warehouse
stores, are written to a fresh folder under the session's shared checkpoint
folder and read back, so the result is the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.functions.scope import Scope
from roastery.functions.times import as_date
from roastery.operators import baskets, drivers, forecast, history, marts, models, quality, ratings, sales, sketches
from roastery.schemas import EVENT_DATE, STAR_TABLES
from roastery.session import run_folder
from roastery.sources.raw import RawTables
from roastery.sources.tables import read_partitioned, write_partitioned, write_replace

# Default run date of the previous-day reports; pass ``as_of`` to choose another.
DEFAULT_AS_OF = "2024-03-06"


def publish_mart(spark: SparkSession, table: str, df: DataFrame,
                 order: list | None = None) -> DataFrame:
    """Replace mart ``table`` (in a fresh run folder) with ``df``; return it read back.

    The stored rows are returned in the report's order.
    """
    path = f"{run_folder(spark, table)}/{table}"
    write_replace(df, path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*order) if order else stored


def star(raw: RawTables, scope: Scope = models.FULL) -> dict[str, DataFrame]:
    """The four warehouse models over the raw tables, as lazy DataFrames."""
    return {name: build(raw, scope) for name, build in models.MODELS.items()}


def _stored_model(spark: SparkSession, root: str, name: str, scope: Scope) -> DataFrame:
    raw = RawTables(spark, root)
    spec = STAR_TABLES[name]
    path = f"{run_folder(spark, name)}/{name}"
    mode = "replace" if scope.is_full else "replace_days"
    days = None if scope.is_full else scope.days
    write_partitioned(models.MODELS[name](raw, scope), path, spec.time_col, mode, days)
    return read_partitioned(spark, path, spec).drop(EVENT_DATE)


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension, full load, stored partitioned by creation day."""
    return _stored_model(spark, root, "dim_store", Scope.full())


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension, full load, stored partitioned by creation day."""
    return _stored_model(spark, root, "dim_product", Scope.full())


def dim_rating(spark: SparkSession, root: str) -> DataFrame:
    """Rating table, full load, stored partitioned by review day."""
    return _stored_model(spark, root, "dim_rating", Scope.full())


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact, full load, stored partitioned by sale day."""
    return _stored_model(spark, root, "fact_sales", Scope.full())


def dim_store_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stores created on the day before ``as_of``."""
    return _stored_model(spark, root, "dim_store", Scope.previous_day(as_of))


def dim_product_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Products created on the day before ``as_of``."""
    return _stored_model(spark, root, "dim_product", Scope.previous_day(as_of))


def dim_rating_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ratings written on the day before ``as_of``."""
    return _stored_model(spark, root, "dim_rating", Scope.previous_day(as_of))


def fact_sales_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales of the day before ``as_of``, priced from the whole menu."""
    return _stored_model(spark, root, "fact_sales", Scope.previous_day(as_of))


def revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue per store location label, highest first."""
    s = star(RawTables(spark, root))
    df = marts.revenue_by_store(s["fact_sales"], s["dim_store"])
    return publish_mart(spark, "total_revenue", df, marts.by_measure("total_revenue"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five product names with the most units sold."""
    s = star(RawTables(spark, root))
    df = marts.top_products(s["fact_sales"], s["dim_product"])
    return publish_mart(spark, "top_selling_products", df, marts.by_units())


def rating_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per store location label, highest first."""
    s = star(RawTables(spark, root))
    df = marts.rating_by_store(s["dim_rating"], s["dim_store"])
    return publish_mart(spark, "rating_perstore", df, marts.by_measure("average_rating"))


def price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean list price per product category, highest first."""
    s = star(RawTables(spark, root))
    df = marts.price_by_category(s["dim_product"])
    return publish_mart(spark, "avg_price", df, marts.by_price())


def revenue_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store location label and UTC month of sale."""
    s = star(RawTables(spark, root))
    df = marts.revenue_by_store_month(s["fact_sales"], s["dim_store"])
    return publish_mart(spark, "revenue_perbulan", df, marts.by_month())


def rating_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per store location and the month the store record was created."""
    s = star(RawTables(spark, root))
    df = marts.rating_by_store_month(s["dim_rating"], s["dim_store"], month_of="store")
    return publish_mart(spark, "rating_perbulan", df, marts.by_month())


def rating_by_review_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per store location and the month the review was written."""
    s = star(RawTables(spark, root))
    return marts.rating_by_store_month(s["dim_rating"], s["dim_store"], month_of="rating")


# --- sales analyses -------------------------------------------------------------------------

def _fact(spark: SparkSession, root: str) -> DataFrame:
    return models.MODELS["fact_sales"](RawTables(spark, root))


def basket_stats_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, lines, units and mean receipt value per store."""
    return sales.basket_stats_by_store(_fact(spark, root))


def daily_revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per store and UTC sale day."""
    return sales.daily_revenue_by_store(_fact(spark, root))


def running_revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue of each store by sale day."""
    return sales.running_revenue_by_store(sales.daily_revenue_by_store(_fact(spark, root)))


def sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Store days more than three standard deviations from the store's mean day."""
    return sales.sales_anomalies(sales.daily_revenue_by_store(_fact(spark, root)))


def revenue_by_store_id_month(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per store id and month."""
    return sales.revenue_by_store_id_month(_fact(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, units and revenue per store and hour of day."""
    return sales.hourly_sales_profile(_fact(spark, root))


def weekday_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per weekday across the chain."""
    return sales.weekday_revenue(_fact(spark, root))


def store_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last sale and trading days per store."""
    return sales.store_activity_span(_fact(spark, root))


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per product category and month."""
    s = star(RawTables(spark, root))
    return sales.revenue_by_category_month(s["fact_sales"], s["dim_product"])


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Category × month revenue with category subtotals and a grand total."""
    s = star(RawTables(spark, root))
    return sales.revenue_rollup(s["fact_sales"], s["dim_product"])


def weighted_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Unit-weighted average price paid per category."""
    s = star(RawTables(spark, root))
    return sales.weighted_price_by_category(s["fact_sales"], s["dim_product"])


def category_mix_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of a store's revenue."""
    s = star(RawTables(spark, root))
    return sales.category_mix_by_store(s["fact_sales"], s["dim_product"])


def top_products_by_store(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling product names at each store location."""
    s = star(RawTables(spark, root))
    return sales.top_products_by_store(s["fact_sales"], s["dim_store"], s["dim_product"])


def store_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store locations ranked by revenue within each month."""
    return sales.store_rank_by_month(revenue_by_store_month(spark, root))


def revenue_growth_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change per store location."""
    return sales.revenue_growth_by_store(revenue_by_store_month(spark, root))


def rating_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and mean rating side by side per store location."""
    return sales.rating_vs_revenue(
        revenue_by_store_month(spark, root), rating_by_review_month(spark, root)
    )


def inactive_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores of the store dimension with no sale at all."""
    s = star(RawTables(spark, root))
    return sales.inactive_stores(s["dim_store"], s["fact_sales"])


def shared_labels(spark: SparkSession, root: str) -> DataFrame:
    """Location labels used by more than one store id."""
    return sales.shared_labels(star(RawTables(spark, root))["dim_store"])


# --- ratings --------------------------------------------------------------------------------

def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of each star value per store and their share."""
    return ratings.rating_distribution(star(RawTables(spark, root))["dim_rating"])


def rating_trend_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean rating per store id with the change from the month before."""
    return ratings.rating_trend_by_store(star(RawTables(spark, root))["dim_rating"])


# --- baskets, sketches and samples ----------------------------------------------------------

def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Receipts containing each pair of products."""
    return baskets.product_pairs(_fact(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets in at least 0.2% of receipts."""
    return baskets.frequent_itemsets(_fact(spark, root), 0.002)


def approx_distinct_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct receipts per store and month."""
    return sketches.approx_distinct_receipts(_fact(spark, root))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of all sale lines."""
    return sketches.heavy_products(_fact(spark, root), 0.01)


def approx_receipt_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 receipt value per store."""
    return sketches.approx_receipt_value_quantiles(_fact(spark, root))


def sample_receipts(spark: SparkSession, root: str, fraction: float = 0.01,
                    seed: int = 42) -> DataFrame:
    """About 1% of each store's receipts, all their lines kept."""
    return sketches.sample_receipts(_fact(spark, root), fraction, seed)


# --- data quality ---------------------------------------------------------------------------

def filter_interval(spark: SparkSession, root: str, start: str = "2024-03-05 08:00:00",
                    end: str = "2024-03-05 09:00:00") -> DataFrame:
    """Raw sales lines whose time lies in [start, end)."""
    return quality.filter_interval(RawTables(spark, root).receipts, start, end)


def filter_previous_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw sales lines dated the day before ``as_of``."""
    return quality.filter_previous_day(RawTables(spark, root).receipts, as_of)


def require_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines with every required column present."""
    return quality.require_not_null(RawTables(spark, root).receipts)


def parse_day_first(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale time text and its parsed UTC timestamp."""
    return quality.parsed_times(RawTables(spark, root).receipts)


def dedupe_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One row per identical sale line, the earliest landed copy."""
    return quality.dedupe_receipts(RawTables(spark, root).receipts)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unparseable values per column of every raw table."""
    raw = RawTables(spark, root)
    return quality.null_profile({n: raw[n] for n in ("outlets", "menu", "receipts", "reviews")})


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Sales and reviews pointing at unknown stores or products."""
    raw = RawTables(spark, root)
    return quality.orphan_references(raw.receipts, raw.reviews, raw.outlets, raw.menu)


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving rows per table and event day."""
    raw = RawTables(spark, root)
    return quality.late_rows_report(raw.receipts, raw.reviews)


def landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows received per hourly file drop and table."""
    raw = RawTables(spark, root)
    return quality.landing_volume(raw.receipts, raw.reviews)


# --- history --------------------------------------------------------------------------------

def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product price change with the interval it was in force."""
    return history.price_history(RawTables(spark, root).menu)


def basket_lift(spark: SparkSession, root: str) -> DataFrame:
    """Support, confidence and lift of product pairs bought together."""
    return baskets.basket_lift(_fact(spark, root))


def refund_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Refund lines, share and refunded revenue per store and month."""
    raw = RawTables(spark, root)
    lines = history.sales_point_in_time(models.clean_sales(raw.receipts), raw.menu, raw.outlets)
    return sales.refund_rate_by_store(lines)


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Units sold in the 14 days before and after each product price change."""
    raw = RawTables(spark, root)
    return sales.price_change_impact(models.clean_sales(raw.receipts), history.price_history(raw.menu), 14)


def sales_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale line once, with the price and location in force at the time of sale."""
    raw = RawTables(spark, root)
    lines = models.clean_sales(quality.dedupe_receipts(raw.receipts))
    return history.sales_point_in_time(lines, raw.menu, raw.outlets)


def revenue_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Why each store's revenue changed from month to month: prices, quantities, products added or dropped."""
    return drivers.revenue_drivers(sales_point_in_time(spark, root))


def store_demand_forecast(spark: SparkSession, root: str, last_day: str = "2024-06-16") -> DataFrame:
    """Units each store is expected to sell on each of the 14 days after ``last_day``."""
    return forecast.store_demand(sales_point_in_time(spark, root), as_date(last_day))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Receipts whose payments differ from the value of their lines, or that lack one of the two."""
    payments = spark.read.parquet(f"{root.rstrip('/')}/payments.parquet")
    return sales.payment_reconciliation(sales_point_in_time(spark, root), payments)


def repeat_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers of a store with more than one review, and the spread of their scores."""
    return ratings.repeat_reviewers(models.dim_rating(RawTables(spark, root).reviews))


def join_sales_store(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact rows with the location label of their store (every matching store row)."""
    s = star(RawTables(spark, root))
    return marts.sales_with_store(s["fact_sales"], s["dim_store"])


def join_sales_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact rows with the name of their product (every matching product row)."""
    s = star(RawTables(spark, root))
    return marts.sales_with_product(s["fact_sales"], s["dim_product"])


def join_rating_store(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with the location label and creation month of their store."""
    s = star(RawTables(spark, root))
    return marts.ratings_with_store(s["dim_rating"], s["dim_store"])


def store_drop_gaps(spark: SparkSession, root: str, first: str = "2024-01-01", last: str = "2024-06-30") -> DataFrame:
    """Opening hours of each store and day for which no file drop brought a sales line."""
    hours = spark.read.parquet(f"{root.rstrip('/')}/store_hours.parquet")
    return quality.store_drop_gaps(hours, RawTables(spark, root).receipts, first, last)
