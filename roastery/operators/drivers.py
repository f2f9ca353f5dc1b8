"""What changed a store's revenue from one month to the next: prices, quantities, or the range of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.times import year_month
from roastery.schemas import MONEY


def revenue_drivers(sales: DataFrame) -> DataFrame:
    """Per store and month that follows a month with sales: revenue, added and dropped products, and two indices.

    Products with units above 0 in both months are common. quantity_index
    values this month's units of these at last month's prices, against last
    month's amount; price_index compares this month's amount with that value.
    Both are NULL without common products. All other amounts of this month
    are ``added_revenue``, those of last month ``dropped_revenue``.

    A month's totals are also counted as "last month" of the next one, so the
    two months of a product meet in one grouping, without a join.
    """
    monthly = (sales.where("revenue is not null")
               .groupBy("store_id", "product_id", F.trunc("transaction_date", "month").alias("month"))
               .agg(F.sum("transaction_qty").alias("units"), F.sum("revenue").alias("amount")))
    now = monthly.select("store_id", "product_id", "month", F.struct("units", "amount").alias("now"), F.lit(None).alias("last"))
    last = monthly.select("store_id", "product_id", F.add_months("month", 1).alias("month"), F.lit(None).alias("now"),
                          F.struct("units", "amount").alias("last"))
    pairs = (now.unionByName(last).groupBy("store_id", "month", "product_id")
             .agg(F.max("now").alias("now"), F.max("last").alias("last")))
    common = F.coalesce((F.col("now.units") > 0) & (F.col("last.units") > 0), F.lit(False))
    # This month's units at last month's mean price, to 15 places.
    at_old_prices = ((F.col("now.units") * F.col("last.amount")).cast("decimal(20,2)")
                     / F.col("last.units").cast("decimal(12,0)"))

    def total(amount: str, where: F.Column) -> F.Column:
        return F.sum(F.when(where, F.col(amount)))

    sums = pairs.groupBy("store_id", "month").agg(
        F.sum("now.amount").alias("revenue"), F.sum("last.amount").alias("prev_revenue"),
        total("now.amount", ~common).alias("added"), total("last.amount", ~common).alias("dropped"),
        total("now.amount", common).alias("common_now"), total("last.amount", common).alias("common_last"),
        F.sum(F.when(common, at_old_prices)).alias("at_old"),
    ).where("revenue is not null and prev_revenue is not null")

    def ratio(a: str, b: str) -> F.Column:
        return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))

    return sums.select(
        "store_id", year_month("month").alias("year_month"),
        *(F.coalesce(c, F.lit(0)).cast(MONEY).alias(name) for c, name in (
            ("revenue", "revenue"), ("prev_revenue", "prev_revenue"), ("added", "added_revenue"), ("dropped", "dropped_revenue"))),
        ratio("at_old", "common_last").alias("quantity_index"), ratio("common_now", "at_old").alias("price_index"))
