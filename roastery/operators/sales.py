"""Sales analyses over the fact table: per store, day, hour, month and category.

Every aggregation is a partial (map-side) plus final hash aggregate keyed by
store, day, product or category, so a store that holds a large share of all
lines is combined inside each task before anything is shuffled. Windows run
only over already-aggregated rows (a store's days or months, a month's
stores, a store's products), whose size is bounded by the calendar or the
product list, never by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.rounding import round_mean_half_away
from roastery.functions.times import year_month
from roastery.schemas import MONEY


def _exact_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def basket_stats_by_store(fact: DataFrame) -> DataFrame:
    """Receipts, lines, units and mean receipt value per store id."""
    out = fact.groupBy("store_id").agg(
        F.countDistinct("transaction_id").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("transaction_qty").cast("long").alias("units"),
        F.sum("revenue").alias("revenue_total"),
    )
    return out.select(
        "store_id",
        "receipts",
        "lines",
        "units",
        (F.col("lines") / F.col("receipts")).cast("double").alias("lines_per_receipt"),
        (F.col("revenue_total").cast("double") / F.col("receipts")).alias("avg_receipt_value"),
    )


def daily_revenue_by_store(fact: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per store id and UTC sale day."""
    return fact.groupBy("store_id", F.to_date("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("transaction_qty").cast("long").alias("units"),
        _exact_sum("revenue").alias("revenue"),
    )


def running_revenue_by_store(daily: DataFrame) -> DataFrame:
    """Each store's cumulative revenue by sale day (NULL days skipped)."""
    w = (
        Window.partitionBy("store_id")
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "store_id",
        "sale_date",
        F.col("revenue").alias("day_revenue"),
        F.sum("revenue").over(w).cast(MONEY).alias("running_revenue"),
    )


def revenue_by_store_id_month(fact: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per store id and UTC month (no label merge)."""
    return fact.groupBy("store_id", year_month("transaction_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("transaction_qty").cast("long").alias("units"),
        _exact_sum("revenue").alias("revenue"),
    )


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    """Receipts, units and revenue per store id and UTC hour of day."""
    return fact.groupBy("store_id", F.hour("transaction_date").alias("hour_of_day")).agg(
        F.countDistinct("transaction_id").alias("receipts"),
        F.sum("transaction_qty").cast("long").alias("units"),
        _exact_sum("revenue").alias("revenue"),
    )


def weekday_revenue(fact: DataFrame) -> DataFrame:
    """Units and revenue per weekday of the UTC sale date, 1 = Monday … 7 = Sunday."""
    return fact.groupBy((F.weekday("transaction_date") + 1).alias("weekday")).agg(
        F.sum("transaction_qty").cast("long").alias("units"),
        _exact_sum("revenue").alias("revenue"),
    )


def store_activity_span(fact: DataFrame) -> DataFrame:
    """First and last sale and number of distinct trading days per store id."""
    return fact.groupBy("store_id").agg(
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        F.countDistinct(F.to_date("transaction_date")).alias("trading_days"),
    )


def with_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows joined to every product-dimension row of their product."""
    cats = dim_product.select("product_id", F.col("product_category").alias("category"))
    return fact.join(cats, "product_id")


def revenue_by_category_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units and rounded revenue per product category and UTC month."""
    joined = with_category(fact, dim_product)
    return joined.groupBy("category", year_month("transaction_date").alias("year_month")).agg(
        F.sum("transaction_qty").cast("long").alias("units"),
        F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
    )


def revenue_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue cube of category × month with category subtotals and a grand total.

    ``level`` is 2 for a (category, month) cell, 1 for a category subtotal and
    0 for the grand total; one Expand + partial aggregate computes all three.
    """
    joined = with_category(fact, dim_product).select(
        "category", year_month("transaction_date").alias("year_month"), "transaction_qty", "revenue"
    )
    out = joined.rollup("category", "year_month").agg(
        F.grouping_id().alias("gid"),
        F.sum("transaction_qty").cast("long").alias("units"),
        _exact_sum("revenue").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return out.select(
        level.cast("int").alias("level"), "category", "year_month", "units", "revenue"
    )


def weighted_price_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Average price paid per unit in each category, weighted by units sold."""
    joined = with_category(fact, dim_product).where(
        F.col("revenue").isNotNull() & (F.col("transaction_qty") > 0)
    )
    out = joined.groupBy("category").agg(
        F.sum("transaction_qty").cast("long").alias("units"),
        F.sum("revenue").alias("revenue_total"),
    )
    return out.select(
        "category",
        "units",
        round_mean_half_away(F.col("revenue_total"), F.col("units")).alias("avg_paid_price"),
    )


def category_mix_by_store(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each category's revenue and share of its store's revenue."""
    joined = with_category(fact, dim_product).where(F.col("revenue").isNotNull())
    per_cat = joined.groupBy("store_id", "category").agg(_exact_sum("revenue").alias("rev"))
    total = F.sum("rev").over(Window.partitionBy("store_id"))
    return per_cat.select(
        "store_id",
        "category",
        F.col("rev").cast("double").alias("revenue"),
        F.when(total != 0, F.col("rev").cast("double") / total.cast("double")).alias("share"),
    )


def top_products_by_store(
    fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` best-selling product names per store location label."""
    stores = dim_store.select("store_id", F.col("store_location").alias("store"))
    names = dim_product.select("product_id", F.col("product_detail").alias("product"))
    # Added up first, so that only totals are joined.
    sold = fact.groupBy("store_id", "product_id").agg(F.sum("transaction_qty").alias("transaction_qty"))
    joined = sold.join(stores, "store_id").join(names, "product_id")
    units = joined.groupBy("store", "product").agg(
        F.sum("transaction_qty").cast("long").alias("units")
    )
    w = Window.partitionBy("store").orderBy(F.desc_nulls_last("units"), F.asc("product"))
    ranked = units.withColumn("product_rank", F.row_number().over(w))
    return ranked.where(F.col("product_rank") <= k).select(
        "store", "product", "units", F.col("product_rank").cast("int")
    )


def _previous_month(ym: F.Column) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), -1), "yyyy-MM")


def store_rank_by_month(by_store_month: DataFrame) -> DataFrame:
    """Rank store labels by revenue within each month; ties share a rank."""
    w = Window.partitionBy("year_month").orderBy(F.desc_nulls_last("total_revenue"))
    return by_store_month.select(
        "store", "year_month", "total_revenue", F.rank().over(w).cast("int").alias("revenue_rank")
    )


def revenue_growth_by_store(by_store_month: DataFrame) -> DataFrame:
    """Month-over-month revenue change per store label (calendar months)."""
    w = Window.partitionBy("store").orderBy("year_month")
    prev_month = F.lag("year_month").over(w)
    prev_rev = F.lag("total_revenue").over(w)
    out = by_store_month.select(
        "store",
        "year_month",
        "total_revenue",
        F.when(prev_month == _previous_month(F.col("year_month")), prev_rev).alias("prev_revenue"),
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("total_revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return out.withColumn("growth", growth)


def sales_anomalies(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue is more than ``threshold`` standard deviations off.

    Mean and population standard deviation are taken per store over its days
    with revenue; a store whose days all have the same revenue has none.
    """
    days = daily.where(F.col("revenue").isNotNull()).select(
        "store_id", "sale_date", F.col("revenue").cast("double").alias("revenue")
    )
    w = Window.partitionBy("store_id")
    stats = days.select(
        "*",
        F.avg("revenue").over(w).alias("mean_revenue"),
        F.stddev_pop("revenue").over(w).alias("sd"),
    )
    out = stats.where(
        (F.col("sd") > 0)
        & (F.abs(F.col("revenue") - F.col("mean_revenue")) > F.lit(threshold) * F.col("sd"))
    )
    return out.select(
        "store_id",
        "sale_date",
        "revenue",
        "mean_revenue",
        ((F.col("revenue") - F.col("mean_revenue")) / F.col("sd")).alias("z"),
    )


def inactive_stores(dim_store: DataFrame, fact: DataFrame) -> DataFrame:
    """Store ids of the store dimension with no sale at all, with their smallest label."""
    stores = dim_store.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.min("store_location").alias("store_location")
    )
    # Reduce the sales to their distinct store ids (a partial aggregate) before the
    # anti join, so neither side of the join is the size of the fact.
    selling = fact.select("store_id").distinct()
    return stores.join(selling, "store_id", "left_anti")


def shared_labels(dim_store: DataFrame) -> DataFrame:
    """Store location labels held by two or more distinct store ids."""
    out = dim_store.where(F.col("store_id").isNotNull()).groupBy("store_location").agg(
        F.countDistinct("store_id").alias("stores")
    )
    return out.where(F.col("stores") >= 2)


def rating_vs_revenue(by_store_month: DataFrame, by_review_month: DataFrame) -> DataFrame:
    """Monthly revenue and monthly mean rating side by side per store label."""
    rev = by_store_month.where(F.col("year_month").isNotNull())
    rat = by_review_month.where(F.col("year_month").isNotNull())
    out = rev.join(rat, ["store", "year_month"], "full")
    return out.select("store", "year_month", "total_revenue", "avg_rating")


def refund_rate_by_store(fact: DataFrame) -> DataFrame:
    """Refund lines (negative quantity) per store id and UTC month, with their share and value.

    ``fact`` has each line once, at the price in force when it was sold.

    ``refunded_revenue`` is the exact sum of the refund lines' revenue (a
    negative amount), NULL when none of them has a price.
    """
    refund = F.col("transaction_qty") < 0
    out = fact.groupBy("store_id", year_month("transaction_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(refund).alias("refund_lines"),
        F.sum(F.when(refund, F.col("revenue"))).cast(MONEY).alias("refunded_revenue"),
    )
    return out.select(
        "store_id",
        "year_month",
        "lines",
        "refund_lines",
        (F.col("refund_lines") / F.col("lines")).alias("refund_share"),
        "refunded_revenue",
    )


def price_change_impact(fact: DataFrame, versions: DataFrame, days: int = 14) -> DataFrame:
    """Units of a product sold in the ``days`` days before and after each price change.

    ``fact`` has each sale line once. A product's first price is no change.

    ``versions`` are the price intervals of ``price_history``. Sales are first
    reduced to units per product and UTC day, then range-joined to the
    versions on product id with the day inside [change day - days, change
    day + days): an equi-join on the product plus a range filter, over
    inputs bounded by products × days, never a pairing of raw sales.
    """
    daily = fact.groupBy(
        F.col("product_id").alias("sold_product"),
        F.to_date("transaction_date").alias("sale_date"),
    ).agg(F.sum("transaction_qty").alias("units"))
    w = Window.partitionBy("product_id").orderBy("valid_from", "unit_price")
    changes = versions.select(
        "product_id",
        "unit_price",
        "valid_from",
        F.lag("unit_price").over(w).alias("prev_price"),
        F.to_date("valid_from").alias("change_date"),
    ).where("prev_price is not null")
    near = (
        (F.col("sold_product") == F.col("product_id"))
        & (F.col("sale_date") >= F.date_sub("change_date", days))
        & (F.col("sale_date") < F.date_add("change_date", days))
    )
    # A version with no sale near its change keeps its row, with zero units.
    joined = changes.join(daily, near, "left")
    before = F.when(F.col("sale_date") < F.col("change_date"), F.col("units"))
    after = F.when(F.col("sale_date") >= F.col("change_date"), F.col("units"))
    out = joined.groupBy("product_id", "unit_price", "valid_from", "prev_price").agg(
        F.coalesce(F.sum(before), F.lit(0)).cast("long").alias("units_before"),
        F.coalesce(F.sum(after), F.lit(0)).cast("long").alias("units_after"),
    )
    return out.withColumn("units_change", F.col("units_after") - F.col("units_before"))


def payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Receipts whose paid total differs from their sold total, or that have only one of the two.

    ``lines`` has each sale line once. Both sides are added up per receipt
    before they are joined; a total without any amount is NULL.
    """
    sold = lines.groupBy("transaction_id").agg(F.sum("revenue").cast(MONEY).alias("sold_total"),
                                               F.lit(True).alias("sold"))
    paid = payments.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.sum("amount").cast(MONEY).alias("paid_total"), F.lit(True).alias("paid"))
    status = (F.when(F.col("paid").isNull(), "no_payment").when(F.col("sold").isNull(), "no_sale")
              .when(~F.col("sold_total").eqNullSafe(F.col("paid_total")), "differs"))
    return (sold.join(paid, "transaction_id", "full").withColumn("status", status).where("status is not null")
            .select("transaction_id", "status", "sold_total", "paid_total",
                    (F.col("paid_total") - F.col("sold_total")).cast(MONEY).alias("difference")))
